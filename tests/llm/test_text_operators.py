"""Text operators against brute force, on small made-up rows with missing, empty and repeated ones."""

from __future__ import annotations

import random
import shutil
import subprocess
import sys
import textwrap
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from furrow.llm import (collection_index, decontamination, embeddings, language_model, licenses, mixing, near_duplicates, pages,
                        quality, repeats, toxicity)
from furrow.llm.words import words_of

DOCS = "doc_id long, text string, score string"


def made_up_words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefghij", k=chance.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, shared passages and odd rows; ``score`` clashes with result names."""
    base = [" ".join(made_up_words(i, 120)) for i in range(12)]
    near = base[0].split()
    near[60] = "changed"
    texts = [*base, base[0], " ".join(near), base[1] + " " + base[2], None, "", "short text", "é" * 300, "x" * 400]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(3, base[3], "old"), (None, base[4], "old")]
    return spark.createDataFrame(rows, DOCS)


def test_sorted_suffixes_match_sorting():
    chance = random.Random(5)
    for _ in range(100):
        strings = [bytes(chance.choices(b"ab\x00", k=chance.randint(0, 9))) for _ in range(chance.randint(1, 7))]
        owner, offset, common = collection_index.sorted_suffixes(strings)
        found = [(strings[i][j:], i) for i, j in zip(owner, offset, strict=True)]
        assert found == sorted((s[j:], i) for i, s in enumerate(strings) for j in range(len(s) + 1))
        for at in range(1, len(found)):
            a, b = found[at - 1][0], found[at][0]
            assert common[at] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_repeats_match_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "INDEX_STRINGS", 5)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    seen: dict[bytes, tuple] = {}
    rows = {r.doc_id: r.text for r in documents.where("doc_id IS NOT NULL").collect()}
    for doc, text in sorted(rows.items()):
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc, i)) != (doc, i):
                keep[i:i + 100] = False
        assert (got[doc].n_bytes, got[doc].n_removed) == (len(data), int((~keep).sum()))
        assert bytes(got[doc].kept) == bytes(np.frombuffer(data, np.uint8)[keep])
    assert got[None].n_removed == 0
    assert repeats.without_repeats(documents.limit(0)).collect() == []


def test_repeated_windows_without_sorting_every_column_again():
    # Made-up runs: four strings each around one anchor, which differ at one place before or behind it.
    chance = random.Random(9)
    strings, ahead = [], []
    for _ in range(500):
        text = bytes(chance.choices(b"abcdefghij", k=163))
        for at in (5, 30, 120, 160):
            strings.append(text[:at] + b"-" + text[at + 1:])
            ahead.append(64)
    where = [(i, 0) for i in range(len(strings))]

    def seconds(work) -> float:
        start = time.process_time()
        work()
        return time.process_time() - start

    def sort_columns():
        symbols = np.frombuffer(b"".join(strings), np.uint8).astype(np.int16)
        for column in range(1, 164):
            np.argsort(symbols[:column * len(strings)], kind="stable")

    assert min(seconds(lambda: repeats.repeated_windows(strings, ahead, where)) for _ in range(3)) < 3 * min(
        seconds(sort_columns) for _ in range(3))
    found = repeats.repeated_windows(strings, ahead, where)
    seen: dict[bytes, int] = {}
    first = {(i, j): seen.setdefault(s[j:j + 100], i) for i, s in enumerate(strings) for j in range(64)}
    assert {(i, j): f for i, j, f in zip(found[0].tolist(), found[1].tolist(), found[4].tolist(), strict=True)} == first


def test_cut_characters_leave_the_other_text(spark):
    # Made-up texts share a passage between letters of one lead byte (é, è) and of one last byte (é, ĩ).
    passage = " ".join(made_up_words(50, 40))
    rows = [(1, f"first é{passage}é end"), (2, f"second ĩ{passage}è end"), (3, None)]
    got = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "second  end", 3: None}


def test_near_duplicates_match_brute_force(documents):
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(documents).collect()}
    sets = {r.doc_id: near_duplicates.weighted_elements(near_duplicates.shingles(words_of(r.text)))
            for r in documents.where("doc_id IS NOT NULL").collect()}
    for a in sets:
        for b in sets:
            if len(sets[a]) and len(sets[b]) and near_duplicates.similarity(sets[a], sets[b]) >= 0.8:
                assert got[a] == got[b]
    assert got[0] == got[12] == got[13] == 0 and got[15] == 15 and got[16] == 16 and got[None] is None
    assert near_duplicates.drop_near_duplicates(documents).where("doc_id IN (12, 13)").count() == 0


def test_one_row_of_each_text_stays(spark):
    # Made-up texts: 1 comes twice, 2 holds a near copy of 1 and a text of its own, 3 and rows without an id have no group.
    first, own = (" ".join(made_up_words(i, 120)) for i in (60, 61))
    rows = [(1, first), (1, first), (2, first + " more"), (2, own), (3, ""), (3, ""), (4, ""), (None, own), (None, own)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (2, own), (3, ""), (4, ""), (None, own), (None, own)], key=str)


def test_benchmark_windows_match_brute_force(spark, documents):
    text = {r.doc_id: r.text for r in documents.collect()}
    items = [(7, " ".join(text[5].upper().split()[20:40])), (8, "Short, TEXT!"), (9, None), (10, ""), (None, "x"), (8, "Short, TEXT!")]
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"), pattern_bytes=20)
    got = {r.doc_id: r for r in found.collect()}
    assert [tuple(s) for s in got[5].hit_spans] == [(20, 40)] and got[5].hit_items == [7]
    assert got[17].hit_items == [8] and got[15].n_words == 0 and got[6].hit_spans == []
    kept = decontamination.drop_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == documents.columns and kept.where("doc_id IN (5, 17)").count() == 0 and kept.count() == documents.count() - 2


def test_toxicity_finds_unseen_forms(spark):
    # Made-up insults share a beginning; held-out texts use endings that no example has.
    chance = random.Random(1)
    texts = [(i, " ".join(made_up_words(i, 30) + (["zzkrul" + "".join(chance.choices("abc", k=3))] if i % 4 == 0 else []))) for i in range(240)]
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(200, 240)) and got[900] < 0.5 and got[901] < 0.5
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.fit_toxicity(docs, labels.limit(0)).terms == []


def test_additive_model_learns_single_and_paired_effects():
    chance = np.random.default_rng(0)
    rows = chance.uniform(size=(4000, len(quality.FEATURES)))
    labels = ((rows[:, 0] > 0.6) ^ ((rows[:, 1] > 0.5) & (rows[:, 2] > 0.5))).astype(float)
    model = quality.fit_additive_model(rows[:3000], labels[:3000], rounds=60)
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.8
    assert quality.text_features(None) == quality.text_features("")


def test_language_model_probabilities(spark, documents):
    got = {r.doc_id: r for r in language_model.score_texts(documents, states=2).collect()}
    assert (got[15].n_tokens, got[16].n_tokens, got[17].n_tokens) == (1, 1, 3)
    assert all(r.n_known == r.n_tokens and np.isfinite(r.score) for r in got.values())
    # The scaled recursion equals the sum over all state paths.
    model = language_model.HiddenMarkovModel(np.zeros(0, np.int64), np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.4, 0.6]]),
                                             np.array([[0.5, 0.2], [0.5, 0.8]]))
    state = model.start * model.emission[0]
    for c in (1, 1, 0):
        state = (state @ model.transition) * model.emission[c]
    assert np.isclose(model.log_probability(np.array([1, 0, 1, 1, 0]), np.array([1, 4]))[1], np.log10(state.sum()))


def test_raking_meets_its_targets(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 30), ("b", "y", 70)], "s string, l string, tokens long")
    got = mixing.rake(cells, {"s": {"a": 1.0, "b": 3.0}, "l": {"x": 1.0, "y": 1.0}}).collect()
    assert abs(sum(r.weight for r in got if r.s == "a") - 0.25) < 1e-3 and abs(sum(r.weight for r in got if r.l == "x") - 0.5) < 1e-3


def test_raking_goes_on_while_small_cells_grow(spark):
    cells = spark.createDataFrame([("a", "x", 899_000), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 99_000)],
                                  "s string, l string, tokens long")
    targets = {"s": {"a": 0.75, "b": 0.25}, "l": {"x": 0.82, "y": 0.18}}
    got = mixing.rake(cells, targets).collect()
    assert abs(sum(r.weight for r in got if r.s == "a") - 0.75) < 1e-3 and abs(sum(r.weight for r in got if r.l == "x") - 0.82) < 1e-3
    with pytest.warns(UserWarning, match="off by 0.07"):
        mixing.rake(cells.where("(s = 'a') = (l = 'x')"), targets)


def test_mixture_keeps_every_row(spark, documents):
    docs = documents.selectExpr("*", "if(doc_id % 2 = 0, 'a', null) source", "'en' lang")
    got = mixing.mix_documents(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.probability <= 1 for r in got)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_license_spellings(spark):
    full = "Copyright (c) 2020 A. Person\n\n" + licenses.LICENSE_TEXTS["MIT"].upper()
    docs = spark.createDataFrame([(1, full), (2, "Prose.\nreleased under the mit licence"), (3, None), (4, "MIT is a school")], "doc_id long, text string")
    got = {r.doc_id: (r.text_license, r.notices) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3] == got[4] == (None, [])


def test_full_license_texts(spark):
    texts = {k: "\n".join(textwrap.wrap(t, 70)) if k.startswith("BSD") else t for k, t in licenses.LICENSE_TEXTS.items()}
    texts = {k: t.replace("Copyright (c) <year> <owner> ", "Copyright (c) 2020 A. Person\nAll rights reserved.\n") for k, t in texts.items()}
    known = licenses.known_licenses(spark, spark.createDataFrame([("Own", "Made-up terms of use.")], "license string, text string"))
    docs = spark.createDataFrame([*texts.items(), ("Own", "made-up terms of use")], "doc_id string, text string")
    got = {r.doc_id: r.text_license for r in licenses.find_licenses(docs, known).collect()}
    assert got == {k: k for k in [*texts, "Own"]} and {"Apache-2.0", "GPL-3.0", "BSD-3-Clause", "CC0-1.0"} <= got.keys()


def test_vectors_match_brute_force(spark):
    chance = np.random.default_rng(3)
    centre = chance.normal(size=(40, 16))
    rows = np.concatenate([centre, centre[:10] + chance.normal(size=(10, 16)) * 0.05, centre[:1].repeat(5, 0)])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    data = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(data).collect()}
    assert [got[i].n_links for i in range(len(rows))] == links.tolist() and got[50].component_id == 0 and got[902].kept


def test_vectors_around_a_large_group_of_copies(spark):
    chance = np.random.default_rng(4)
    hot = chance.normal(size=(1, 32))
    others = chance.normal(size=(400, 32))
    rows = np.concatenate([hot.repeat(300, 0), hot + chance.normal(size=(100, 32)) * 0.3, others, others[:100] + chance.normal(size=(100, 32)) * 0.3])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    data = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(data).collect()}
    assert sum(got.values()) >= 0.999 * links.sum() and [got[i] for i in range(300)] == links[:300].tolist()


def test_equally_near_pivots_are_taken_by_number():
    pivots = np.eye(40)
    assert (embeddings.nearest_pivots(pivots[30:31], pivots) == [[30, *range(7)]]).all()
    assert len(embeddings.spaced_pivots(np.concatenate([pivots, pivots[:1].repeat(600, 0)]))) == 40


def test_main_text(spark):
    shared = "<div>one two three four five six</div>"
    html = [f"<nav>menu</nav><article><h1>T &amp; t{i}</h1><p>a <b>b</b>\n c<p>d<aside>no</aside></article><footer>f</footer>" for i in range(2)]
    html += [f"{shared}<div>own words {i}</div><script>x</script>" for i in range(4)] + [None, ""]
    docs = spark.createDataFrame([(i, "http://h.example/x", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.main_text(docs).collect()}
    assert got[0] == "T & t0\n\na b c\n\nd" and got[6] == got[7] == ""
    assert all(str(i) in got[i + 2] and "three" not in got[i + 2] for i in range(4))


def test_unmarked_articles_stay_whole(spark, monkeypatch):
    # Made-up articles share a phrase; a notice is on every page and a banner on 3 of 30, spread over parts of the host.
    monkeypatch.setattr(pages, "HOST_PAGES", 5)
    notice, banner = (" ".join(made_up_words(i, 25)) for i in (70, 71))
    articles = [" ".join([*made_up_words(100 + i, 80), "at the end of the day", *made_up_words(200 + i, 80)]) for i in range(30)]
    rows = [(i, "http://h.example/", f"<p>{notice}</p><p>{a}</p>" + f"<p>{banner}</p>" * (i % 10 == 0)) for i, a in enumerate(articles)]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(articles))


def test_doubtful_names_and_comments_in_articles(spark):
    # Made-up pages: one article with headings whose names hold suspicious words, a reader comment and a notice on every page.
    pages_of = "<article><h2 id='related-work'>Related work {0}</h2><p class='notice-period'>Three months {0}.</p><p>Text {0}.</p>" \
               "<div class='cookie-bar'>We keep biscuits for all readers of this lovely site, so please say yes.</div>" \
               "<article class='comment'><p>First!</p></article></article><article class='comment'>Second!</article>"
    rows = [(i, "http://h.example/x", pages_of.format(i)) for i in range(30)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Related work {i}\n\nThree months {i}.\n\nText {i}." for i in range(30)}


def test_text_inside_articles_counts_as_repeated(spark, monkeypatch):
    # Made-up pages: a sentence stands in every article, and only one page names it as a notice.
    sentence = " ".join(made_up_words(5, 20))
    rows = [(i, "http://h.example/x", f"<article><p{' class=site-notice' * (i == 7)}>{sentence}</p><p>Text {i}.</p></article>") for i in range(30)]
    for size in (2000, 5):
        monkeypatch.setattr(pages, "HOST_PAGES", size)
        got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert got == {i: f"Text {i}." if i == 7 else f"{sentence}\n\nText {i}." for i in range(30)}


@pytest.mark.parametrize("piece", ["<a", "<!", "<a '", "<div>", "</p>", "<p class=", "<!--", "&amp", "<b \"'"])
def test_broken_markup_takes_time_in_proportion(piece):
    began = time.monotonic()
    pages.page_blocks(piece * (1_000_000 // len(piece)))
    pages.page_blocks("<div>" * 100_000 + "</span>" * 100_000)
    assert time.monotonic() - began < 20


def test_license_texts_are_read_from_a_zip(tmp_path):
    root = Path(licenses.__file__).parents[2]
    archive = shutil.make_archive(str(tmp_path / "library"), "zip", root, "furrow")
    code = "import sys; sys.path.insert(0, sys.argv[1]); from furrow.llm import licenses; print(licenses.__file__, len(licenses.LICENSE_TEXTS))"
    shown = subprocess.run([sys.executable, "-c", code, archive], cwd=tmp_path, capture_output=True, text=True, check=True).stdout.split()
    assert shown == [f"{archive}/furrow/llm/licenses.py", str(len(licenses.LICENSE_TEXTS))]


def test_scores_do_not_depend_on_partitions(spark):
    texts = [(i, " ".join(made_up_words(i % 40, 30 + i))) for i in range(150)]
    one, four = ({r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string").repartition(n)).collect()}
                 for n in (1, 4))
    assert one == pytest.approx(four, rel=1e-6)


def test_pieces_of_long_texts_take_little_memory():
    classes = np.arange(2_000_000, dtype=np.int32)
    tracemalloc.start()
    counted = sum(int((lengths - lead).sum()) for _, lengths, lead in language_model._pieces(classes, np.array([1, 1_999_999])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == len(classes) and peak < classes.nbytes


def test_a_file_holds_one_chunk_of_texts(spark, documents, monkeypatch):
    kept, saved = {}, language_model.saved
    monkeypatch.setattr(language_model, "saved", lambda s, frame, name, **o: kept.setdefault(name, saved(s, frame, name, **o)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        language_model.score_texts(documents.coalesce(1))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    chunks = kept["chunks"]
    assert len(chunks.inputFiles()) >= chunks.count() > 1
