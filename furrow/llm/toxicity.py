"""Toxicity by nearest labelled examples under TF-IDF cosine.

Terms are words and word beginnings whose presence goes with the toxic label;
beginnings catch inflected forms. Each example is a sparse vector of its
terms. Equal vectors are one entry that counts its examples, so an index of
many documents stays small and ties cost nothing. Entries are stored as
inverted lists cut into blocks; the largest weight of each term in each block
bounds the cosines there, so most blocks are never opened, and the neighbours
found are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.batches import bounded, saved, with_python_columns
from furrow.llm.training import MAX_EXAMPLES, labelled_examples
from furrow.llm.words import words_of

#: Lengths of the word beginnings that count as terms, in characters.
STEMS = (4, 5, 6)
MAX_TERMS = 4000
#: A term needs this chi-squared value, and so many toxic examples, to be used.
MIN_CHI_SQUARED = 30.0
MIN_TOXIC_EXAMPLES = 5
NEIGHBOURS = 15
BLOCK = 1024
#: Weight of the base rate in a vote, in examples.
PRIOR_VOTES = 0.5


def terms_of(word: str) -> Iterator[str]:
    """The word itself and its beginnings, marked with a trailing hyphen."""
    yield word
    for n in STEMS:
        if len(word) > n:
            yield word[:n] + "-"


def text_words(text: str | None) -> list[str]:
    return [w.decode("utf-8", "replace") for w in words_of(text)]


class TermFinder:
    """Counts known terms in texts; each distinct word is looked up once in a task."""

    CACHE = 200_000

    def __init__(self, terms: Iterable[str]):
        self.numbers = {t: i for i, t in enumerate(terms)}
        self.known: dict[bytes, tuple[int, ...]] = {}

    def _look_up(self, word: bytes) -> tuple[int, ...]:
        if len(self.known) >= self.CACHE:
            self.known.clear()
        text = word.decode("utf-8", "replace")
        found = self.known[word] = tuple(self.numbers[t] for t in terms_of(text) if t in self.numbers)
        return found

    def count(self, text: str | None) -> dict[int, int]:
        counts: Counter[int] = Counter()
        known = self.known
        for word in words_of(text):
            found = known.get(word)
            if found is None:
                found = self._look_up(word)
            if found:
                counts.update(found)
        return counts


@dataclass
class ExampleIndex:
    """Distinct example vectors in blocked inverted lists."""

    votes: np.ndarray  # examples of each entry
    toxic: np.ndarray  # toxic ones among them
    evidence: list[int]  # smallest document id of each entry
    base_rate: float
    ids: dict[int, np.ndarray] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    starts: dict[int, np.ndarray] = field(default_factory=dict)
    block_max: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, vectors: list[dict[int, float]], votes, toxic, evidence, base_rate: float) -> ExampleIndex:
        index = cls(np.asarray(votes, float), np.asarray(toxic, float), list(evidence), base_rate)
        lists: dict[int, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((i, weight))
        edges = np.arange(0, len(vectors) + BLOCK, BLOCK)
        for term, postings in lists.items():
            ids, weights = np.array([p[0] for p in postings]), np.array([p[1] for p in postings])
            index.ids[term], index.weights[term] = ids, weights
            index.starts[term] = np.searchsorted(ids, edges)
            top = np.zeros(len(edges) - 1)
            np.maximum.at(top, ids // BLOCK, weights)
            index.block_max[term] = top
        return index

    def nearest(self, vector: dict[int, float], neighbours: int) -> list[tuple[int, float]]:
        """The entries of highest cosine that hold ``neighbours`` examples together, best first; ties by entry."""
        query = [(t, w) for t, w in vector.items() if t in self.ids]
        if not query:
            return []
        bound = sum(w * self.block_max[t] for t, w in query)
        entries, cosines, floor = np.zeros(0, np.int64), np.zeros(0), 1e-9
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] < floor - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for t, w in query:
                a, b = self.starts[t][block:block + 2]
                scores[self.ids[t][a:b] - block * BLOCK] += w * self.weights[t][a:b]
            found = np.flatnonzero(scores >= floor - 1e-12)
            entries, cosines = np.append(entries, found + block * BLOCK), np.append(cosines, scores[found])
            order = np.lexsort((entries, -cosines))
            cut = int(np.searchsorted(np.cumsum(self.votes[entries[order]]), neighbours))
            if cut < len(order):
                order = order[:cut + 1]
                floor = cosines[order[-1]]
            entries, cosines = entries[order], cosines[order]
        return list(zip(entries.tolist(), cosines.tolist(), strict=True))


def unit(counts: dict[int, int], idf: np.ndarray) -> dict[int, float]:
    """TF-IDF weights scaled to length 1."""
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in sorted(counts.items())}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in weights.items()} if norm else {}


@dataclass
class ToxicityModel:
    terms: list[str]
    idf: np.ndarray
    index: ExampleIndex
    no_terms_rate: float  # share of toxic examples among those without any term

    def scorer(self, neighbours: int = NEIGHBOURS):
        """A function from a list of texts to scores and evidence."""
        finder, seen = TermFinder(self.terms), {}

        def vote(counts: dict[int, int]) -> tuple[float, list[dict]]:
            found = self.index.nearest(unit(counts, self.idf), neighbours)
            if not found:
                return self.no_terms_rate, []
            at, near = np.array([i for i, _ in found]), np.minimum([s for _, s in found], 1.0)
            weight = near ** 2
            total = weight @ self.index.votes[at] + PRIOR_VOTES
            score = (weight @ self.index.toxic[at] + PRIOR_VOTES * self.index.base_rate) / total
            return float(score), [
                {"id": self.index.evidence[i], "cosine": float(s), "toxic_share": float(self.index.toxic[i] / self.index.votes[i])}
                for i, s in zip(at[:3], near[:3], strict=True)]

        def score(texts):
            out = []
            for text in texts:
                counts = finder.count(text)
                key = tuple(sorted(counts.items()))
                if key not in seen:
                    if len(seen) >= 50_000:
                        seen.clear()
                    seen[key] = vote(counts)
                out.append(seen[key])
            return [s for s, _ in out], [e for _, e in out]

        return score


def _term_statistics(examples: DataFrame) -> DataFrame:
    """For each term, the examples and the toxic examples that hold it."""
    def run(batches):
        for batch in bounded(batches, size=32 << 20):
            held: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held[label].update({t for w in set(text_words(text)) for t in terms_of(w)})
            # Terms seen with one label only still need their counts from other batches.
            terms = list(held[0].keys() | held[1].keys())
            yield pa.RecordBatch.from_arrays([
                pa.array(terms, pa.string()), pa.array([held[0][t] for t in terms], pa.int64()),
                pa.array([held[1][t] for t in terms], pa.int64())], names=["term", "clean", "toxic"])

    return (examples.select("text", "label").mapInArrow(run, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _document_frequencies(documents: DataFrame, text_column: str, terms: list[str]) -> tuple[int, dict[int, int]]:
    """Number of documents, and of those holding each term, over all documents."""
    def run(batches):
        finder, held, n = TermFinder(terms), Counter(), 0
        for batch in bounded(batches):
            for text in batch.column(0).to_pylist():
                held.update(finder.count(text).keys())
                n += 1
        rows = [(-1, n), *held.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], names=["term", "n"])

    counts = dict(documents.select(text_column).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.pop(-1, 0), counts


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, label_column: str = "toxic", id_column: str = "doc_id",
                 text_column: str = "text", max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Choose terms, count them in all documents and index the labelled examples (``max_examples`` at most).

    Without labelled rows the model scores everything 0; with one label only
    it scores everything by that label's rate.
    """
    spark = documents.sparkSession
    examples = saved(spark, labelled_examples(documents, labels, label_column, id_column=id_column,
                                              text_column=text_column, max_examples=max_examples), "examples")
    totals = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    n = max(clean + toxic, 1)
    a, b, c, d = F.col("toxic"), F.col("clean"), toxic - F.col("toxic"), clean - F.col("clean")
    chi = n * F.pow(a * d - b * c, 2.0) / F.greatest((a + b) * (c + d) * float(max(toxic, 1)) * float(max(clean, 1)), F.lit(1.0))
    chosen = (_term_statistics(examples).where((a >= MIN_TOXIC_EXAMPLES) & (a * clean > b * toxic))
              .withColumn("chi", chi).where(F.col("chi") >= MIN_CHI_SQUARED)
              .orderBy(F.desc("chi"), "term").limit(MAX_TERMS).select("term").collect())
    terms = sorted(r["term"] for r in chosen)
    size, held = _document_frequencies(documents, text_column, terms)
    idf = np.array([math.log((size + 1) / (held.get(i, 0) + 0.5)) for i in range(len(terms))])

    vectors = with_python_columns(
        examples.select("id", "label", "text"), ["text"], "counts map<int, int>", None, drop=("text",),
        setup=lambda: (lambda finder: lambda texts: ([list(finder.count(t).items()) for t in texts],))(TermFinder(terms)))
    entries: dict[tuple, list] = {}
    for row in vectors.toLocalIterator():
        entry = entries.setdefault(tuple(sorted(row["counts"].items())), [0, 0, row["id"]])
        entry[0] += 1
        entry[1] += row["label"]
        entry[2] = min(entry[2], row["id"])
    without = entries.pop((), [0, 0, None])
    keys = sorted(entries)
    base = toxic / n
    index = ExampleIndex.build([unit(dict(k), idf) for k in keys], *zip(*[entries[k] for k in keys], strict=True), base) \
        if keys else ExampleIndex.build([], [], [], [], base)
    return ToxicityModel(terms, idf, index, (without[1] + PRIOR_VOTES * base) / (without[0] + PRIOR_VOTES))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text_column: str = "text",
                   drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` (up to three nearest examples) to each document.

    Missing and empty texts hold no term and take the rate of such examples.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    return with_python_columns(documents, [text_column],
                               "score double, evidence array<struct<id: bigint, cosine: double, toxic_share: double>>",
                               None, drop=drop, setup=lambda: held.value.scorer())


def drop_toxic(documents: DataFrame, model: ToxicityModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """Documents that score below ``threshold``; all their columns stay as they are."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return score_toxicity(rows, model, drop=("text",)).where(F.col("score") < threshold).select("row.*")
