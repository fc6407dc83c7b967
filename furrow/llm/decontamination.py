"""Finding benchmark passages in training documents with Wu-Manber multi-pattern search over words.

A pattern is a window of consecutive benchmark words. The shift table tells
how far the search may jump when it reads a block of two words; a block that
ends some pattern has shift 0 and leads to the patterns of its bucket, which
are compared directly. Patterns of one length share a table, as the length of
the shortest pattern limits every jump.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import free_name, with_python_columns
from furrow.llm.words import words_of

WINDOW_WORDS = 10
#: Benchmark text that one search holds; a larger benchmark is searched for in several passes. The tables take about
#: a hundred times as much memory, in each Python worker.
PATTERN_BYTES = 2 << 20


class WordSearch:
    """Wu-Manber tables for patterns of ``length`` words each."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[int]]):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = {}
        self.items = patterns
        for pattern in patterns:
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            self.bucket.setdefault(pattern[-self.block:], {}).setdefault(pattern[0], []).append(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Start of each occurrence and the items that hold the pattern, from left to right."""
        length, block, jump, shift = self.length, self.block, self.jump, self.shift.get
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift(key, jump)
            if step:
                end += step
                continue
            start = end - length
            for pattern in self.bucket[key].get(words[start], ()):
                if all(a == b for a, b in zip(pattern, words[start:end], strict=True)):
                    yield start, self.items[pattern]
            end += 1


def build_searches(items: list[tuple[int, str | None]], window: int = WINDOW_WORDS) -> list[WordSearch]:
    """One search for each pattern length; items shorter than the window are one pattern, empty ones none."""
    patterns: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
    known: dict[bytes, bytes] = {}  # each word is held once
    for item, text in items:
        words = [known.setdefault(word, word) for word in words_of(text)]
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            held = patterns[length][tuple(words[start:start + length])]
            if item not in held:
                held.append(item)
    return [WordSearch(length, dict(found)) for length, found in sorted(patterns.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping or touching ones joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, size: int) -> Iterator[list[tuple[int, str | None]]]:
    block, held = [], 0
    for item, text in benchmark.select(id_column, text_column).where(F.col(id_column).isNotNull()).toLocalIterator():
        block.append((item, text))
        held += len(text or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            window: int = WINDOW_WORDS, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns: ``n_words``, ``hit_spans`` (word ranges inside occurring
    windows, joined where they touch) and ``hit_items`` (items with such
    windows, ascending). The benchmark is the query set: it is read in blocks
    of ``pattern_bytes``, each searched for in all documents. Missing and
    empty texts have no words and no hits; repeated documents are searched
    one by one; benchmark rows without an id are ignored, repeated ones count
    once; an empty benchmark hits nothing. Other columns pass through, except
    that existing columns with the new names are replaced.
    """
    sc = documents.sparkSession.sparkContext
    spans, items = free_name(documents, "_spans"), free_name(documents, "_items")
    found = documents.withColumns({spans: F.expr("cast(array() as array<struct<start: int, end: int>>)"),
                                   items: F.expr("cast(array() as array<bigint>)")})
    blocks = _blocks(benchmark, item_column, item_text_column, pattern_bytes)
    for block in chain([next(blocks, [])], blocks):
        tables = sc.broadcast(build_searches(block, window))

        def search(texts, old_spans, old_items, tables=tables):
            counts, all_spans, all_items = [], [], []
            for text, known_spans, known_items in zip(texts, old_spans, old_items, strict=True):
                words = words_of(text)
                hits = [(s["start"], s["end"]) for s in known_spans]
                held = set(known_items)
                for table in tables.value:
                    for start, owners in table.find(words):
                        hits.append((start, start + table.length))
                        held.update(owners)
                counts.append(len(words))
                all_spans.append([{"start": a, "end": b} for a, b in merge_spans(hits)])
                all_items.append(sorted(held))
            return counts, all_spans, all_items

        found = with_python_columns(
            found, [text_column, spans, items],
            f"n_words long, {spans} array<struct<start: int, end: int>>, {items} array<bigint>", search)
    kept = [F.col(f"`{c}`") for c in found.columns if c not in (spans, items) and c.lower() not in ("hit_spans", "hit_items")]
    return found.select(*kept, F.col(spans).alias("hit_spans"), F.col(items).alias("hit_items"))


def hit_words() -> Column:
    """Number of words inside ``hit_spans``."""
    return F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options) -> DataFrame:
    """Documents without any benchmark passage; all their columns stay as they are."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    found = find_benchmark_passages(rows, benchmark, text_column="text", **options)
    return found.where(F.size("hit_spans") == 0).select("row.*")
