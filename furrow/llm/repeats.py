"""Removing passages that repeat earlier text, byte for byte, across a whole collection.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document of smaller id, or earlier in the same document.

1. Every such string (a window) has an anchor: its piece of ``ANCHOR`` bytes
   with the smallest hash. Equal windows have equal anchors, and neighbouring
   windows mostly share one, so a few rows per hundred bytes describe a text.
2. Rows are sorted by anchor. Runs of windows that equal an earlier run are
   repeats at once; anchors seen once are dropped.
3. Where one anchor lies in different runs, the first copy of each goes into a
   Burrows-Wheeler transform with common prefixes, built column by column.
   Suffixes that share ``LENGTH`` bytes are equal windows. As every window
   there holds its whole anchor, an anchor counts as one symbol, and what
   follows the anchors is put in order by a transform of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import bounded, free_name, saved, with_python_columns
from furrow.llm.collection_index import sorted_suffixes, sorted_symbols
from furrow.llm.decontamination import merge_spans

LENGTH = 100
ANCHOR = 36
#: Texts are cut into slices of so many bytes, which overlap so that no window is lost.
SLICE = 1 << 20
#: Strings in one transform; an anchor with more different runs is spread over several.
INDEX_STRINGS = 2000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 21) - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class AnchorFinder:
    """Runs of windows that share an anchor, for many texts at once."""

    def __init__(self, length: int = LENGTH, anchor: int = ANCHOR):
        self.length, self.anchor = length, anchor
        self.value = _mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        n = SLICE + length + 1
        self.power = np.cumprod(np.full(n, _STEP))
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        self.inverse = np.cumprod(np.full(n, inverse))

    def runs(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor hash, run hash, first window, number of windows and the anchor's distance from the first window, of each run.

        ``data`` holds texts one after the other, each up to its place in ``ends``.
        """
        found = [self._slice(data, ends, at) for at in range(0, max(len(data) - self.length + 1, 0), SLICE)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5

    def _slice(self, data: np.ndarray, ends: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        part = data[at:at + SLICE + self.length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(self.value[part] * self.power[:len(part)], out=sums[1:])
        pieces = _mix((sums[self.anchor:] - sums[:-self.anchor]) * self.inverse[:len(sums) - self.anchor])
        least = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
        span, width = 1, self.length - self.anchor + 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        place = (least & _PLACE).astype(np.int64)
        starts = np.arange(len(place))
        text = np.searchsorted(ends, starts + at, side="right")
        inside = starts + at + self.length <= ends[text]
        first = np.ones(len(place), bool)
        first[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
        run = np.flatnonzero(first & inside)
        # A run ends where the next begins or where its text has no further window.
        stop = np.append(np.flatnonzero(first)[1:], len(place))[np.searchsorted(np.flatnonzero(first), run)]
        stop = np.minimum(stop, ends[text[run]] - self.length + 1 - at)
        n = stop - run
        content = _mix((sums[stop + self.length - 1] - sums[run]) * self.inverse[run] + n.astype(np.uint64) * _STEP)
        return pieces[place[run]].view(np.int64), content.view(np.int64), run + at, n, place[run] - run


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = AnchorFinder()
    for batch in bounded(batches, size=4 << 20):
        ids = batch.column(0).to_numpy()
        texts = [t.encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        anchor, content, start, n, ahead = finder.runs(np.frombuffer(b"".join(texts), np.uint8), ends)
        text = np.searchsorted(ends, start, side="right")
        begins = ends - [len(t) for t in texts]
        columns = (anchor, content, ids[text], start - begins[text], n.astype(np.int32), ahead.astype(np.int8))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "content", "id", "start", "n", "ahead"])


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, content, id and start: later copies of a run, and first copies that share an anchor."""
    last = None  # anchor, content, and the id and start of the content's first copy
    waiting = None  # the first row of the anchor at hand, while all its rows have one content
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, content, ids, start = (batch.column(i).to_numpy() for i in range(4))
        same_anchor, same = np.zeros(len(anchor), bool), np.zeros(len(anchor), bool)
        same_anchor[1:] = anchor[1:] == anchor[:-1]
        same[1:] = same_anchor[1:] & (content[1:] == content[:-1])
        if last is not None:
            same_anchor[0] = anchor[0] == last[0]
            same[0] = same_anchor[0] and content[0] == last[1]
        rows = np.arange(len(anchor))
        lead = np.maximum.accumulate(np.where(same, -1, rows))
        lead_id, lead_start = ids[lead], start[lead]
        if last is not None:
            lead_id[lead < 0], lead_start[lead < 0] = last[2], last[3]
        copies = same & ((ids != lead_id) | (start != lead_start))

        other = ~same & same_anchor
        group = np.maximum.accumulate(np.where(same_anchor, -1, rows))
        heads = np.unique(group[other])
        if len(heads) and heads[0] < 0:
            heads = heads[1:]
            if waiting is not None:
                yield waiting
                waiting = None
        if group[-1] >= 0:
            head = int(group[-1])
            waiting = None if head in heads[-1:] else pa.RecordBatch.from_arrays(
                [*batch.slice(head, 1).columns, pa.array([False])], names=[*batch.schema.names, "copy"])
        last = anchor[-1], content[-1], lead_id[-1], lead_start[-1]

        keep = copies | other
        keep[heads] = True
        chosen = np.flatnonzero(keep)
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(chosen)).columns, pa.array(copies[chosen])],
                                         names=[*batch.schema.names, "copy"])


def _sorted_around_anchors(strings: list[bytes], ahead: list[int]) -> tuple[np.ndarray, ...]:
    """String, offset and common prefix of all suffixes that begin at or before their string's anchor, or just behind it.

    An anchor counts as one symbol, in common prefixes too.
    """
    # What follows the anchors: whole strings in order, and the least common prefix between neighbours.
    owner, offset, common = sorted_suffixes([s[a + ANCHOR:] for s, a in zip(strings, ahead, strict=True)])
    whole = np.flatnonzero(offset == 0)
    order = owner[whole]
    share = np.minimum.reduceat(common[:whole[-1] + 1], np.append(0, whole[:-1] + 1))

    numbers: dict[bytes, int] = {}
    anchors = [numbers.setdefault(strings[i][ahead[i]:ahead[i] + ANCHOR], 256 + len(numbers)) for i in order]
    lengths = np.array(ahead, np.int64)[order] + 1
    symbols = np.frombuffer(b"".join(strings[i][:ahead[i] + 1] for i in order), np.uint8).astype(np.int64)
    symbols[np.cumsum(lengths) - 1] = anchors
    owner, offset, common = sorted_symbols(symbols, lengths, share)
    return order[owner], offset, common


def repeated_windows(strings: list[bytes], ahead: list[int], where: list[tuple[int, int]]) -> tuple[np.ndarray, ...]:
    """String, offset and first occurrence of every window of ``strings``; equal windows have the same first occurrence.

    ``ahead`` is the number of bytes before each string's anchor, and ``where`` the id and start of each string, ascending.
    """
    owner, offset, common = _sorted_around_anchors(strings, ahead)
    long = np.array([len(s) for s in strings])[owner] - offset >= LENGTH
    long &= offset <= np.array(ahead)[owner]
    kind = np.cumsum(common < LENGTH - ANCHOR + 1)[long]
    owner, offset = owner[long], offset[long]
    place = owner.astype(np.int64) << 32 | offset
    order = np.lexsort((place, kind))
    kind, place = kind[order], place[order]
    new = np.concatenate([[True], kind[1:] != kind[:-1]])[:len(kind)]
    first = place[new][np.cumsum(new) - 1]
    ids, starts = (np.array([w[i] for w in where], np.int64) for i in (0, 1))
    unpack = lambda p: (ids[p >> 32], starts[p >> 32] + (p & 0xFFFFFFFF))
    return place >> 32, place & 0xFFFFFFFF, *unpack(place), *unpack(first)


def _joined(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive starts within one id: id, first start and number of starts."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], (starts[last] - starts[first] + 1 if len(first) else first)


def _index(rows: list[dict], spread: bool) -> pa.RecordBatch:
    """Windows of the rows that repeat an earlier one of them; of a spread anchor also the first of each window, with its digest."""
    rows.sort(key=lambda r: (r["id"], r["start"]))
    strings = [r["data"] for r in rows]
    owner, offset, ids, starts, first_ids, first_starts = repeated_windows(
        strings, [r["ahead"] for r in rows], [(r["id"], r["start"]) for r in rows])
    repeat = (ids != first_ids) | (starts != first_starts)
    out = [x.tolist() for x in _joined(ids[repeat], starts[repeat])]
    out.append([None] * len(out[0]))
    if spread:
        for i in np.flatnonzero(~repeat):
            window = strings[owner[i]][offset[i]:offset[i] + LENGTH]
            for column, value in zip(out, (int(ids[i]), int(starts[i]), 1, sha256(window).digest()), strict=True):
                column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
        out, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], names=["id", "start", "n", "window"])


def _index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index runs that come sorted by anchor: whole anchors together, an anchor of very many runs in parts."""
    held: list[dict] = []
    group: list[dict] = []
    spread = False
    for batch in bounded(batches):
        for row in batch.to_pylist():
            if group and row["anchor"] != group[0]["anchor"]:
                if spread:
                    yield _index(group, True)
                else:
                    held += group
                    if len(held) >= INDEX_STRINGS:
                        yield _index(held, False)
                        held = []
                group, spread = [], False
            elif len(group) >= INDEX_STRINGS:
                yield _index(group, True)
                group, spread = [], True
            group.append(row)
    if spread:
        yield _index(group, True)
    else:
        held += group
    if held:
        yield _index(held, False)


def _cut(texts, runs):
    out = []
    for text, wanted in zip(texts, runs, strict=True):
        data = text.encode("utf-8", "surrogatepass") if text and wanted else b""
        out.append([{"anchor": r["anchor"], "start": r["start"], "ahead": r["ahead"],
                     "data": data[r["start"]:r["start"] + r["n"] + LENGTH - 1]}
                    for r in wanted or [] if r["start"] + r["n"] + LENGTH - 1 <= len(data)])
    return (out,)


def _remove(texts, runs, whole_characters=False):
    sizes, removed, spans, kept = [], [], [], []
    for text, wanted in zip(texts, runs, strict=True):
        data = (text or "").encode("utf-8", "surrogatepass")
        pieces, at, n = [], 0, 0
        for start, end in merge_spans([(r["start"], min(r["start"] + r["n"] + LENGTH - 1, len(data))) for r in wanted or []]):
            if start < end:
                pieces.append(data[at:start])
                at, n = end, n + 1
        pieces.append(data[at:])
        if whole_characters and n:
            # Each piece by itself: halves from both sides of a cut could make another character.
            pieces = [p.decode("utf-8", "ignore").encode() for p in pieces]
        rest = b"".join(pieces)
        sizes.append(len(data))
        removed.append(len(data) - len(rest))
        spans.append(n)
        kept.append(rest)
    return sizes, removed, spans, kept


def remove_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes that stay of each text, and drop the text.

    Missing texts are empty. Rows without an id keep their bytes and repeat
    nothing. Rows of one id are versions of one document: equal places in them
    do not repeat each other, and what goes from one goes from all. With
    ``whole_characters`` the rest of a character that is cut in two goes as
    well. Existing columns with the new names are replaced.
    """
    spark = documents.sparkSession
    new = ("n_bytes", "n_removed", "n_spans", "kept")
    documents = documents.drop(*[c for c in documents.columns if c.lower() in new and c not in (id_column, text_column)])
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    anchors = texts.mapInArrow(_anchors, "anchor long, content long, id long, start long, n int, ahead byte")
    found = saved(spark, anchors.repartition("anchor").sortWithinPartitions("anchor", "content", "id", "start").mapInArrow(
        _repeated_runs, "anchor long, content long, id long, start long, n int, ahead byte, copy boolean"), "repeats")

    key, runs, cut = free_name(documents, "_id"), free_name(documents, "_runs"), free_name(documents, "_cut")
    rows = documents.withColumn(key, F.col(id_column).cast("long"))
    firsts = found.where(~F.col("copy")).groupBy(F.col("id").alias(key)).agg(
        F.collect_list(F.struct("anchor", "start", "n", "ahead")).alias(runs))
    strings = with_python_columns(rows.join(firsts, key, "left"), [text_column, runs],
                                  f"{cut} array<struct<anchor: bigint, start: bigint, ahead: tinyint, data: binary>>", _cut,
                                  drop=tuple(c for c in [*documents.columns, runs]))
    strings = strings.select(F.col(key).alias("id"), F.explode(cut).alias("run")).select("id", "run.*")
    indexed = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _index_runs, "id long, start long, n long, window binary")
    indexed = saved(spark, indexed, "windows")
    spread = indexed.where(F.col("window").isNotNull())
    earliest = spread.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"))
    later = spread.join(earliest, "window").where(F.struct("id", "start") != F.col("first"))

    removed = (found.where("copy").select("id", "start", F.col("n").cast("long").alias("n"))
               .unionByName(indexed.where(F.col("window").isNull()).select("id", "start", "n"))
               .unionByName(later.select("id", "start", "n")))
    removed = removed.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("start", "n")).alias(runs))
    return with_python_columns(rows.join(removed, key, "left"), [text_column, runs],
                               "n_bytes long, n_removed long, n_spans long, kept binary", partial(_remove, whole_characters=whole_characters),
                               drop=(text_column, runs, key))


def without_repeats(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their text; a character that is cut in two goes as well."""
    row = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct("*").alias("row"))
    kept = remove_repeats(row, id_column="id", whole_characters=True)
    text = F.when(F.col(f"row.{text_column}").isNull(), None).otherwise(F.col("kept").cast("string"))
    return kept.select(*[text.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in documents.columns])
