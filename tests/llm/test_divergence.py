"""Source divergence against plain arithmetic over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from furrow.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, rank int"


@pytest.fixture(scope="module")
def documents(spark):
    """Two languages with uneven sources, one language without common terms, missing values and a repeated row."""
    chance = random.Random(8)
    words = ["été", "Été", "Seed", "seed", "a1b", *["".join(chance.choices("abcdeé", k=3)) for _ in range(80)]]
    rows = [(i, " ".join(chance.choices(words, [1 / (k + 1) for k in range(len(words))], k=chance.randint(0, 60))),
             chance.choice(["en", "fr", None]), chance.choice(["s1", "s1", "s2", "s3", None]), "x", 1) for i in range(150)]
    rows += [(200, "one", "xx", "s1", "x", 1), (201, None, "xx", "s2", "x", 1), (202, "", "en", "empty", "x", 1), rows[0],
             (203, "seed " * 30_000, "en", "long", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def plain(documents, top: int) -> list[tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    used, present, found = defaultdict(Counter), defaultdict(Counter), []
    for row in documents.collect():
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").translate(lower))
        used[row.lang or "", row.source or ""].update(words)
        present[row.lang or ""].update(set(words))
    for lang in {lang for lang, _ in used}:
        terms = [t for t, n in present[lang].items() if n >= 3]
        counts = {source: c for (of, source), c in used.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in terms) + len(terms)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in terms}

        share, usual = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in terms), other) for other, q in share.items() if other != source]
            own = [(-((p[t] - usual[t]) ** 2 // usual[t]), t) for t in terms if counts[source][t] and p[t] > usual[t]]
            for part, items in (("pair", pairs), ("term", own)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[:top if part == "term" else None]
                found += [(lang, source, part, item, -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def test_divergence_matches_plain_arithmetic(spark, documents, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    assert sorted(map(tuple, divergence.source_divergence(documents, top_terms=9).collect())) == plain(documents, 9)
    assert divergence.source_divergence(documents.limit(0)).collect() == []


def test_shares_of_huge_counts_are_exact():
    total = 8 * 10 ** 15
    for count in (0, 12345, 10 ** 12 + 7, total - 1):
        assert divergence.share(count, total) == 1 + 10 ** 9 * (count + 1) // total
