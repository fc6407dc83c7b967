"""Near-duplicate documents by weighted MinHash signatures made from hashed darts.

A document is a weighted set: its runs of five words, each weighing as often
as it occurs. Every unit of weight of an element is a region at which darts
arrive as a Poisson process that depends on the element alone; each dart has a
rank and falls on one of the signature's coordinates. A coordinate keeps the
dart of lowest rank, so two documents agree there with the probability of
their weighted Jaccard similarity, and the work is in proportion to the
elements plus the darts.

Bands of coordinates find candidates. Links are confirmed by the exact
similarity of the weighted sets.
"""

from __future__ import annotations

import math
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import free_name, saved, with_python_columns
from furrow.llm.components import connected_components
from furrow.llm.words import words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_SIZE = 5
#: Candidate groups are compared in blocks of so many documents.
GROUP_BLOCK = 1000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of all runs of ``size`` words, repeats included; shorter texts are one run, empty ones none."""
    hashed = np.fromiter(map(crc32, words), np.uint64, len(words))
    if not len(hashed):
        return hashed
    size = min(size, len(hashed))
    runs = np.zeros(len(hashed) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + hashed[i:len(hashed) - size + 1 + i] + _MIX)
    runs.sort()
    return runs


def weighted_elements(runs: np.ndarray) -> np.ndarray:
    """One distinct hash for each unit of weight: the first, second, ... occurrence of each sorted run."""
    if not len(runs):
        return runs
    first = np.concatenate([[True], runs[1:] != runs[:-1]])
    if first.all():
        return runs
    starts = np.flatnonzero(first)
    layer = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    return np.sort(np.where(layer, mix(runs + layer.astype(np.uint64) * _MIX), runs))


def dart_signatures(sets: list[np.ndarray], size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One row for each set: for each coordinate the hash of the earliest dart over the set's units of weight."""
    signatures = np.zeros((len(sets), size), np.uint64)
    todo = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    spread = math.log(size) + 2
    while len(todo):
        counts = np.array([len(sets[i]) for i in todo])
        height = size * spread / counts
        state, owner = np.concatenate([sets[i] for i in todo]), np.repeat(np.arange(len(todo)), counts)
        rank = np.zeros(len(state))
        darts, earliest = np.zeros(len(todo) * size, np.uint64), np.full(len(todo) * size, np.inf)
        while len(state):
            # The next dart of each region comes after an exponential gap.
            state = mix(state + _MIX)
            rank = rank - np.log(((state >> np.uint64(11)) + np.uint64(1)).astype(float) / float(1 << 53))
            near = rank < height[owner]
            state, rank, owner = state[near], rank[near], owner[near]
            dart = mix(state)
            place = owner * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place, rank)
            first = earliest[place] == rank
            darts[place[first]] = dart[first]
        complete = np.isfinite(earliest).reshape(-1, size).all(axis=1)
        signatures[todo[complete]] = darts.reshape(-1, size)[complete]
        todo = todo[~complete]
        spread *= 2
    return signatures


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One hash for each band of each signature."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(signatures.shape[1] // bands):
        keys = mix(keys + signatures.reshape(len(signatures), bands, -1)[:, :, i] + _MIX)
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays of distinct elements."""
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return shared / max(len(a) + len(b) - shared, 1)


def _describe(texts):
    words = [words_of(t) for t in texts]
    keys = band_keys(dart_signatures([weighted_elements(shingles(w)) for w in words]))
    return ([blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in words],
            [k if w else [] for k, w in zip(keys.tolist(), words, strict=True)])


def _elements(texts):
    return ([weighted_elements(shingles(words_of(t))).tobytes() for t in texts],)


def _link_group(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that join the components of a candidate group, between its outside documents and one block of all of them.

    An inverted list from elements to documents gives what an outside document
    shares with all others at once.
    """
    rows = rows.sort_values(["doc", "outside"], ascending=[True, False]).drop_duplicates(["doc", "elements"])
    ids, labels = rows["doc"].to_numpy(), rows["component"].to_numpy().copy()
    sets = [np.frombuffer(x, np.uint64) for x in rows["elements"]]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(code, kind="stable")]
    counts = np.bincount(code)
    starts = np.cumsum(counts) - counts
    found = []
    for i in np.flatnonzero(rows["outside"]):
        own = code[ends[i] - sizes[i]:ends[i]]
        n = counts[own]
        lists = np.arange(n.sum()) + np.repeat(starts[own] - np.cumsum(n) + n, n)
        shared = np.bincount(holders[lists], minlength=len(ids))
        similar = shared / (sizes + sizes[i] - shared) >= threshold
        for j in np.flatnonzero(similar & (labels != labels[i])):
            if labels[j] != labels[i]:
                found.append((ids[i], ids[j]))
                labels[labels == labels[i]] = labels[j]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """The group of each document: columns ``id_column``, ``group_id`` and ``kept``.

    Documents are linked when their word sequences are equal or their runs of
    five words have a weighted Jaccard similarity of ``threshold`` or more;
    groups are what links connect, named by their smallest id, which is the
    one kept. Documents without words, and those without an id, form no
    groups. Rows of one id count as one document if they agree; an id with
    several texts belongs to the groups of all of them.

    Equal texts are one node from the start. Each band's candidates are first
    compared with the smallest of them. Where this leaves a group in several
    components, the documents outside its largest component are compared with
    all of the group.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = saved(spark, with_python_columns(
        source.where(F.col("id").isNotNull()), ["text"], "digest binary, bands array<bigint>", _describe, drop=("text",)), "bands")

    copies = saved(spark, described.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("doc"), F.min("bands").alias("bands")), "texts")
    banded = copies.select("doc", F.posexplode("bands").alias("band", "key"))
    groups = banded.groupBy("band", "key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    candidates = saved(spark, banded.join(groups.select("band", "key", "first"), ["band", "key"]), "candidates")

    docs = candidates.select("doc").distinct()
    texts = saved(spark, with_python_columns(
        source.join(docs, source["id"] == docs["doc"], "left_semi"), ["text"], "elements binary", _elements, drop=("text",))
        .select(F.col("id").alias("doc"), "elements").distinct(), "elements")
    pairs = candidates.where("doc <> first").select("doc", "first").distinct()
    compared = (pairs.join(texts, "doc")
                .join(texts.select(F.col("doc").alias("first"), F.col("elements").alias("other")), "first"))
    links = saved(spark, with_python_columns(
        compared, ["elements", "other"], "similarity double",
        lambda a, b: ([similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b, strict=True)],),
        drop=("elements", "other")).where(F.col("similarity") >= threshold).select(F.col("doc").alias("a"), F.col("first").alias("b")),
        "links")
    components = connected_components(links)

    # Groups of candidates that still lie in several components.
    labelled = candidates.join(components, candidates["doc"] == components["node"], "left").select(
        "band", "key", "doc", F.coalesce("component", "doc").alias("component"))
    held = labelled.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
    mixed = held.groupBy("band", "key").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where(F.col("n") > F.col("main.n"))
    blocks = lambda n: F.ceil(n / GROUP_BLOCK).cast("int")
    block = lambda n: F.pmod(F.xxhash64("doc"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    members = labelled.join(mixed.select("band", "key", F.col("main.component").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("xs"),
                                         blocks(F.col("n")).alias("ys")), ["band", "key"])
    outside = members.where(F.col("component") != F.col("main")).select(
        "band", "key", block(F.col("xs")).alias("x"), every(F.col("ys")).alias("y"), "doc", "component", F.lit(True).alias("outside"))
    spread = outside.unionByName(members.select(
        "band", "key", every(F.col("xs")).alias("x"), block(F.col("ys")).alias("y"), "doc", "component", F.lit(False).alias("outside")))
    more = spread.join(texts, "doc").groupBy("band", "key", "x", "y").applyInPandas(
        lambda rows: _link_group(rows, threshold), "a bigint, b bigint")
    # Rows that share an id join the texts they hold.
    same = described.where(F.col("digest").isNotNull()).join(copies.select("digest", "doc"), "digest").where("id <> doc")
    components = saved(spark, connected_components(
        links.unionByName(more).unionByName(same.select(F.col("id").alias("a"), F.col("doc").alias("b")))), "components")

    ids = source.select("id").distinct()
    group = F.coalesce("component", "id")
    return ids.join(components, ids["id"] == components["node"], "left").select(
        F.col("id").alias(id_column), group.alias("group_id"), (F.col("id").eqNullSafe(group)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                         threshold: float = SIMILARITY) -> DataFrame:
    """One document of each group, that of smallest id, with its own columns.

    Each text of an id is a document of its own here. Of repeated rows of one
    id and text one stays, also without words; rows without an id all stay.
    """
    spark = documents.sparkSession
    key, n = free_name(documents, "_key"), free_name(documents, "_n")
    rows = documents.withColumn(key, F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column, text_column)))
    held = rows.where(F.col(key).isNotNull())
    groups = near_duplicates(held, id_column=key, text_column=text_column, threshold=threshold)
    counts = held.groupBy(key).agg(F.min(id_column).alias("id"), F.count("*").alias(n))
    chosen = groups.join(counts, key).groupBy("group_id").agg(F.min(F.struct("id", key, n)).alias("first"))
    chosen = saved(spark, chosen.select(f"first.{key}", f"first.{n}"), "chosen")
    single = held.join(chosen.where(F.col(n) == 1), key, "left_semi")
    repeated = held.join(chosen.where(F.col(n) > 1), key, "left_semi").dropDuplicates([key])
    return rows.where(F.col(key).isNull()).unionByName(single).unionByName(repeated).select(
        *[F.col(f"`{c}`") for c in documents.columns])
