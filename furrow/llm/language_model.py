"""A hidden Markov language model: latent states emit word classes, classes emit words.

The frequent words are classes of their own; the others share classes by
their endings. Baum-Welch learns start, transition and emission probabilities
of the states: tasks count expectations over their part of the corpus and
Spark sums them. A text's probability is the forward recursion over its
classes times the probability of each word within its class.

Texts are read once and kept as numbers in chunks, each with its own list of
words. Word counts over the corpus are summed by word and sent back to the
chunks that hold the word, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.llm.batches import bounded, saved

STATES = 8
#: Frequent words with a class of their own, and classes that the others share.
FREQUENT_WORDS = 2000
ENDINGS = 1024
#: Expectations are counted over pieces of so many tokens, so many pieces side by side.
PIECE = 64
PIECES = 1024
#: A piece from within a text first reads so many tokens before it, which settles the state that it starts in.
LEAD = 8
#: Rounds of Baum-Welch, each over all training texts.
ROUNDS = 4
#: Bytes of text in a chunk, beyond a single text.
CHUNK_BYTES = 16 << 20

_TOKEN = re.compile(rb"[^\x20\x09-\x0D]+")
_END = b"\n"  # ends every text and cannot be a word


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as word numbers, each with its own words: their hash, ending and count in training texts."""
    for batch in bounded(batches, rows=1 << 30, size=CHUNK_BYTES):
        number: dict[bytes, int] = {}
        sizes, tokens, trained = [], [], []
        train = batch.column(1).to_pylist()
        for text, learn in zip(batch.column(2), train, strict=True):
            words = _TOKEN.findall((text.as_py() or "").encode("utf-8", "surrogatepass").lower())
            words.append(_END)
            ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words))
            sizes.append(len(ids))
            tokens.append(ids)
            if learn:
                trained.append(ids)
        count = np.bincount(np.concatenate(trained), minlength=len(number)) if trained else np.zeros(len(number), np.int64)
        hashes = np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in number), np.int64)
        endings = np.fromiter((crc32(w[-3:]) % ENDINGS for w in number), np.int32, len(number))
        yield pa.RecordBatch.from_arrays([
            pa.array([uuid4().int >> 65]), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
            pa.array([train], pa.list_(pa.bool_())), pa.array([sizes], pa.list_(pa.int32())),
            pa.array([np.concatenate(tokens).tobytes()], pa.binary()), pa.array([hashes.tobytes()], pa.binary()),
            pa.array([endings.tobytes()], pa.binary()), pa.array([count.astype(np.int64).tobytes()], pa.binary())],
            names=["chunk", "ids", "train", "sizes", "tokens", "hashes", "endings", "counts"])


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, rows=1):
        for row in batch.to_pylist():
            hashes = np.frombuffer(row["hashes"], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(hashes), row["chunk"])), pa.array(hashes), pa.array(np.frombuffer(row["endings"], np.int32)),
                pa.array(np.frombuffer(row["counts"], np.int64))], names=["chunk", "word", "ending", "n"])


@dataclass
class HiddenMarkovModel:
    frequent: np.ndarray  # sorted hashes of the words with a class of their own
    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray  # classes by states

    def classes(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, hashes), max(len(self.frequent) - 1, 0))
        known = self.frequent[at] == hashes if len(self.frequent) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.frequent) + endings).astype(np.int32)

    def log_probability(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 probability of each class sequence, by the scaled forward recursion over all of them side by side."""
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
        total, state = np.zeros(len(sizes)), np.tile(self.start, (len(sizes), 1))
        active = len(sizes)
        for t in range(int(lengths[0]) if len(sizes) else 0):
            while lengths[active - 1] <= t:
                active -= 1
            state = state[:active] if t == 0 else state[:active] @ self.transition
            state = state * self.emission[classes[starts[:active] + t]]
            scale = state.sum(axis=1)
            total[:active] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(sizes))
        out[order] = total
        return out

    def expectations(self, pieces: np.ndarray, lengths: np.ndarray, lead: np.ndarray) -> tuple[np.ndarray, ...]:
        """Expected starts, transitions and emissions over rows of classes, by the forward-backward recursion.

        The first ``lead`` classes of a row only lead up to the others: another row counts them.
        """
        rows, width = pieces.shape
        seen = np.arange(width) < lengths[:, None]
        counted = seen & (np.arange(width) >= lead[:, None])
        likely = np.where(seen[:, :, None], self.emission[pieces], 1.0)
        share = likely.mean(axis=2, keepdims=True)
        likely = likely / share
        forward = np.empty_like(likely)
        state = self.start * likely[:, 0]
        scales = np.empty((rows, width))
        for t in range(width):
            if t:
                state = (forward[:, t - 1] @ self.transition) * likely[:, t]
            scales[:, t] = state.sum(axis=1)
            forward[:, t] = state / scales[:, t, None]
        backward = np.ones((rows, len(self.start)))
        moves = np.zeros_like(self.transition)
        posterior = np.empty_like(forward)
        posterior[:, -1] = forward[:, -1]
        for t in range(width - 1, 0, -1):
            ahead = likely[:, t] * backward / scales[:, t, None]
            live = counted[:, t]
            moves += forward[live, t - 1].T @ ahead[live]
            backward = ahead @ self.transition.T
            posterior[:, t - 1] = forward[:, t - 1] * backward
        posterior /= posterior.sum(axis=2, keepdims=True)
        flat = pieces[counted]
        emitted = np.stack([np.bincount(flat, posterior[:, :, k][counted], len(self.emission)) for k in range(len(self.start))], axis=1)
        return posterior[lead == 0, 0].sum(axis=0), moves * self.transition, emitted


def _pieces(classes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Sequences cut into rows of ``PIECE`` classes after up to ``LEAD`` before them: rows, their lengths and their leads.

    They come ``PIECES`` at a time, as all rows together take several times the memory of the sequences.
    """
    parts = -(-sizes // PIECE)
    begins = np.repeat(np.cumsum(sizes) - sizes, parts)
    within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * PIECE
    lead = np.where(within > 0, LEAD, 0)
    lengths = np.minimum(np.repeat(sizes, parts) - within, PIECE) + lead
    first = begins + within - lead
    for at in range(0, len(first), PIECES):
        part = slice(at, at + PIECES)
        places = np.minimum(first[part, None] + np.arange(PIECE + LEAD), max(len(classes) - 1, 0))
        yield classes[places], lengths[part], lead[part]


def _round(chunks: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One Baum-Welch round over the training texts."""
    held = chunks.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def count(batches):
        model, total = held.value, None
        for batch in bounded(batches, rows=1):
            train, sizes, *packed = (column[0] for column in batch.columns)
            used, sizes = (x.values.to_numpy(zero_copy_only=False) for x in (train, sizes))
            if not used.any():
                continue
            tokens, hashes, endings = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, (np.int32, np.int64, np.int32), strict=True))
            kinds = model.classes(hashes, endings)[tokens[np.repeat(used, sizes)]]
            for part in _pieces(kinds, sizes[used].astype(np.int64)):
                found = np.concatenate([x.ravel() for x in model.expectations(*part)])
                total = found if total is None else total + found
        if total is not None:
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

    sums = np.zeros(states + states ** 2 + model.emission.size)
    summed = (chunks.select("train", "sizes", "tokens", "hashes", "endings").mapInArrow(count, "place long, n double")
              .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    sums[summed.column("place").to_numpy()] = summed.column("n").to_numpy()
    start, moves, emitted = np.split(sums, [states, states + states ** 2])
    moves, emitted = moves.reshape(states, states) + 0.1, emitted.reshape(-1, states) + 0.01
    return HiddenMarkovModel(model.frequent, (start + 0.1) / (start + 0.1).sum(), moves / moves.sum(axis=1, keepdims=True),
                             emitted / emitted.sum(axis=0))


def score_texts(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                train_column: str | None = None, states: int = STATES) -> DataFrame:
    """Train on the texts marked in ``train_column`` (all without it) and score every text.

    Returns ``id_column``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies)
    and ``score``, both log10 probabilities of the whole text with its end.
    Missing and empty texts consist of the end alone; repeated rows are scored
    one by one; without training texts all words are unknown.
    """
    spark = documents.sparkSession
    train = F.coalesce(F.col(train_column), F.lit(False)) if train_column else F.lit(True)
    # With a file for each chunk, a task that reads them does not hold several at once.
    chunks = saved(spark, documents.select(F.col(id_column).cast("long").alias("id"), train.alias("train"), F.col(text_column).alias("text"))
                   .mapInArrow(_encode, "chunk long, ids array<bigint>, train array<boolean>, sizes array<int>, tokens binary, "
                                        "hashes binary, endings binary, counts binary"), "chunks", maxRecordsPerFile=1)

    same = Window.partitionBy("word")
    words = saved(spark, chunks.select("chunk", "hashes", "endings", "counts").mapInArrow(
        _chunk_words, "chunk long, word long, ending int, n long").select(
        "chunk", "word", "ending", F.sum("n").over(same).alias("total"),
        (F.col("chunk") == F.min("chunk").over(same)).alias("first")), "words")
    trained = words.where(F.col("first") & (F.col("total") > 0))
    frequent = trained.orderBy(F.desc("total"), "word").limit(FREQUENT_WORDS).select("word", "total").collect()
    hashes = np.array([r["word"] for r in frequent], np.int64)
    order = np.argsort(hashes)
    hashes, top_counts = hashes[order], np.array([r["total"] for r in frequent], float)[order]
    endings = trained.groupBy("ending").agg(F.sum("total").alias("n"), F.count("*").alias("words")).collect()
    total, distinct = sum(r["n"] for r in endings), sum(r["words"] for r in endings)
    class_counts, class_words = np.zeros(len(hashes) + ENDINGS), np.zeros(len(hashes) + ENDINGS)
    for r in endings:
        class_counts[len(hashes) + r["ending"]], class_words[len(hashes) + r["ending"]] = r["n"], r["words"]
    if frequent:
        top = spark.createDataFrame([(r["word"],) for r in frequent], "word long")
        for r in trained.join(F.broadcast(top), "word").groupBy("ending").agg(F.sum("total").alias("n"), F.count("*").alias("words")).collect():
            class_counts[len(hashes) + r["ending"]] -= r["n"]
            class_words[len(hashes) + r["ending"]] -= r["words"]
    class_counts[:len(hashes)], class_words[:len(hashes)] = top_counts, 1

    chance = np.random.default_rng(0)
    emission = (class_counts[:, None] + 0.5) * chance.uniform(0.5, 1.5, (len(class_counts), states))
    stay = 0.9 if states > 1 else 1.0
    transition = np.full((states, states), (1 - stay) / max(states - 1, 1))
    np.fill_diagonal(transition, stay)
    model = HiddenMarkovModel(hashes, np.full(states, 1 / states), transition, emission / emission.sum(axis=0))
    if total:
        for _ in range(ROUNDS):
            model = _round(chunks, model)

    held = spark.sparkContext.broadcast((model, class_counts, class_words))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        model, class_counts, class_words = held.value
        row = left.to_pylist()[0]
        hashes = np.frombuffer(row["hashes"], np.int64)
        known, counts = (right.column(c).to_numpy() for c in ("word", "total"))
        order = np.argsort(known)
        count = counts[order][np.searchsorted(known[order], hashes)].astype(float)
        kinds = model.classes(hashes, np.frombuffer(row["endings"], np.int32))
        base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
        within = np.log10((count + 0.5) / (class_counts[kinds] + 0.5 * (class_words[kinds] + 1)))
        tokens, sizes = np.frombuffer(row["tokens"], np.int32), np.array(row["sizes"], np.int64)
        starts = np.cumsum(sizes) - sizes
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "n_tokens": sizes, "n_known": np.add.reduceat((count > 0)[tokens].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[tokens], starts),
            "score": model.log_probability(kinds[tokens], sizes) + np.add.reduceat(within[tokens], starts)})

    scored = chunks.select("chunk", "ids", "sizes", "tokens", "hashes", "endings").groupBy("chunk").cogroup(
        words.select("chunk", "word", "total").groupBy("chunk")).applyInArrow(
        score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
                         "base_score", "score")
