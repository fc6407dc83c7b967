"""How far the vocabulary of each source lies from that of the other sources of its language.

A term-major index lists, for each term, the sources that use it. Every task
takes a part of the index and walks it source by source: the terms of a source
are scattered into one dense row with a place for every other source, so pairs
of sources are never listed term by term. Terms that a source does not use
have a small share all the same; the row starts from that baseline and is
corrected where a source does use the term.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.batches import bounded, saved

#: A term belongs to a language from so many of its documents on.
MIN_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Terms that a task counts before it hands them on, and index entries that it walks together.
HELD_TERMS = 300_000
BLOCK_ENTRIES = 200_000

_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in the texts of one source, summed over many texts."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64()),
                pa.array([documents[term] for term in counts], pa.int64())], names=["lang", "source", "term", "n", "documents"])
        held.clear()

    for batch in bounded(batches):
        for lang, source, text in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            words = _TERM.findall(text.lower())
            counts, documents = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(counts)
            counts.update(words)
            documents.update(set(words))
            size += len(counts)
            if size > HELD_TERMS:
                yield from rows()
                size = 0
    yield from rows()


def share(count: np.ndarray | int, total: np.ndarray | int) -> np.ndarray:
    """One more than the whole billionths that ``count + 1`` is of ``total``, by long division so that nothing overflows."""
    rest, found = np.asarray(count, np.int64) + 1, 0
    for _ in range(3):
        found = found * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return found + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared distance of two shares in units of the second one."""
    return (p - q) ** 2 // q


@dataclass
class Language:
    """Sources of a language in order, with the occurrences of the kept terms in each and in all, and how many terms are kept."""

    sources: list[str]
    occurrences: np.ndarray
    terms: int


def divergence_rows(language: Language, source: np.ndarray, term: np.ndarray, n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each source, its distance to every source of the language over the terms of one block.

    ``source``, ``term`` and ``n`` are the entries of the block, ordered by
    term; terms are numbered from 0 without gaps.
    """
    totals = language.occurrences + language.terms
    unused = share(0, totals)
    used = share(n, totals[source])
    begin = np.searchsorted(term, np.arange(term[-1] + 2))
    by_source = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[by_source], np.arange(len(totals) + 1))
    # Terms that a source uses equally often have one share, so the other sources meet them together.
    levels, times = np.unique(np.stack([source, used]), axis=1, return_counts=True)
    peer, level = levels
    for row in range(len(totals)):
        own = by_source[bounds[row]:bounds[row + 1]]
        nothing = excess(unused[row], unused)
        found = (len(begin) - 1) * nothing
        np.add.at(found, peer, times * (excess(unused[row], level) - nothing[peer]))
        for mine, repeated in zip(*np.unique(used[own], return_counts=True), strict=True):
            found += repeated * (excess(mine, unused) - nothing)
        sizes = begin[term[own] + 1] - begin[term[own]]
        shared = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - begin[term[own]], sizes)
        mine, theirs, other = np.repeat(used[own], sizes), used[shared], source[shared]
        np.add.at(found, other, excess(mine, theirs) - excess(mine, unused[other]) - excess(unused[row], theirs) + nothing[other])
        yield row, found


def _walk(languages: dict[str, Language], top_terms: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between sources over parts of the index, and the terms that each part's sources use most beyond their language."""
    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(table.column("lang")).to_pylist():
            language = languages[lang]
            part = table.filter(pc.equal(table.column("lang"), lang)).sort_by("term").combine_chunks()
            uses = part.column("uses").combine_chunks()
            flat = uses.flatten()
            source = pc.index_in(flat.field("source"), value_set=pa.array(language.sources, pa.string())).to_numpy().astype(np.int64)
            n, term = flat.field("n").to_numpy(), pc.list_parent_indices(uses).to_numpy().astype(np.int64)
            for row, found in divergence_rows(language, source, term, n):
                others = np.arange(len(found)) != row
                yield rows(lang, language.sources[row], "pair", pa.array(language.sources, pa.string()).filter(pa.array(others)), found[others])
            usual = share(part.column("n").to_numpy(), language.occurrences.sum() + language.terms)[term]
            used = share(n, (language.occurrences + language.terms)[source])
            value = excess(used, usual)
            order = np.lexsort((term, -value, source))
            order = order[(used > usual)[order]]
            rank = np.arange(len(order)) - np.searchsorted(source[order], source[order])
            order = order[rank < top_terms]
            for row in np.unique(source[order]):
                best = order[source[order] == row]
                yield rows(lang, language.sources[row], "term", part.column("term").take(pa.array(term[best])).combine_chunks(), value[best])

    def rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([lang] * len(items), pa.string()), pa.array([source] * len(items), pa.string()),
            pa.array([part] * len(items), pa.string()), items, pa.array(values, pa.int64())],
            names=["lang", "source", "part", "item", "value"])

    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += pc.sum(pc.list_value_length(batch.column("uses"))).as_py() or 0
        if entries >= BLOCK_ENTRIES:
            yield from block(pa.Table.from_batches(held))
            held, entries = [], 0
    if entries:
        yield from block(pa.Table.from_batches(held))


def source_divergence(documents: DataFrame, *, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of each language, the other sources by distance and the terms it uses more than its language.

    Returns ``lang``, ``source``, ``part`` ('pair' or 'term'), ``item`` (the
    other source or the term), ``value`` and ``rank``. A term counts if it is
    in ``min_documents`` documents of its language. Shares are in whole
    billionths with one added occurrence per term, distances are squared
    differences over the share compared with; all of it in whole numbers.

    Missing languages, sources and texts are empty ones, and repeated rows
    count again. A source without terms is compared like any other; a language
    without kept terms has distances of 0. Ties go by item. Other columns are
    ignored; an empty table gives no rows. The list of sources is held in the
    driver and in each task: it is the square root of the pairs returned.
    """
    spark = documents.sparkSession
    texts = documents.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(name) for c, name in (
        (lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    counts = texts.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n long, documents long")
    index = (counts.select("lang", "source", F.col("term").cast("string").alias("term"), "n", "documents").repartition("lang", "term")
             .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("n").alias("n"),
                                          F.sum("documents").alias("documents"))
             .where(F.col("documents") >= min_documents).drop("documents"))
    index = saved(spark, index, "term-index")

    kept = {r["lang"]: r["n"] for r in index.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    sums = index.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").orderBy("lang", "source").collect()
    languages = {lang: Language([r["source"] for r in groups if r["lang"] == lang],
                                np.array([r["n"] or 0 for r in groups if r["lang"] == lang], np.int64), kept.get(lang, 0))
                 for lang in {r["lang"] for r in groups}}
    held = spark.sparkContext.broadcast(languages)

    found = index.mapInArrow(lambda batches: _walk(held.value, top_terms, batches),
                             "lang string, source string, part string, item string, value long")
    found = saved(spark, found.groupBy("lang", "source", "part", "item").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value")), "divergences")
    alike = spark.createDataFrame([(lang, s) for lang, x in languages.items() if not x.terms for s in x.sources], "lang string, source string")
    others = alike.join(alike.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = found.where("part = 'pair'").unionByName(others.select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # A rank limit of its own lets each task drop lower terms before they meet.
    terms = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(terms)
