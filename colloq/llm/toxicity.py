"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: words and word beginnings that
are much more frequent in toxic ones, weighted by their log odds. Texts are
folded first (case, look-alike letters, digits that stand for letters), then one
Aho-Corasick pass finds all terms. Hits inside an exception phrase do not count.
The score is a logistic function of the summed weights and of their density.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_DOCUMENTS = 4_000  # at most so many of either label are learned from
TERM_LENGTHS = range(4, 13)  # letters of word beginnings that can become terms
LEAST_SUPPORT = 4
LEAST_WEIGHT = 2.0
LARGEST_LEXICON = 5_000
GAIN = 0.5  # weight by which a longer term has to exceed a beginning that is a term

# Letters that look like Latin ones, and digits used in place of letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ɡ": "g", "н": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l",
    "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
}
# Harmless phrases that contain an insult.
EXCEPTIONS = ("clown fish", "clown school", "sore loser", "trash bag", "trash bin", "trash can", "trash collection")


class _Folding(dict):
    """Translation table that folds each new character once."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        char = LOOK_ALIKES.get(char, char)
        if unicodedata.category(chr(code)) == "Cf":  # invisible characters inside a word
            char = ""
        elif not char.isalpha():
            char = " "
        self[code] = char
        return char


_folding = _Folding()


def fold(text: str | None) -> list[str]:
    """The folded words of a text."""
    return (text or "").translate(_folding).split()


class Lexicon:
    """Terms with weights, and how their sum becomes a score."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> None:
        self.weights = weights
        self.exceptions = exceptions
        self.slopes = np.zeros(3)
        self._machine = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_machine": None}

    def measure(self, text: str | None) -> tuple[float, float]:
        """Log of the summed weights, and of the weights per hundred words."""
        if self._machine is None:
            self._machine = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self._machine.add_word(f" {term}", (len(term), weight))
            for phrase in self.exceptions:
                self._machine.add_word(f" {' '.join(fold(phrase))} ", (len(phrase), None))
            self._machine.make_automaton()
        words = fold(text)
        if not words or not len(self._machine):
            return 0.0, 0.0
        hits: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self._machine.iter(f" {' '.join(words)} "):
            if weight is None:
                excused.append((end - length - 1, end))
            else:
                hits[end - length] = max(weight, hits.get(end - length, 0.0))
        excused.sort()
        starts, ends = [a for a, _ in excused], list(accumulate((b for _, b in excused), max, initial=0))
        total = sum(w for at, w in hits.items() if ends[bisect_right(starts, at)] <= at)
        return float(np.log1p(total)), float(np.log1p(100 * total / len(words)))

    def score(self, text: str | None) -> float:
        a, b = self.measure(text)
        return float(1 / (1 + np.exp(-(self.slopes @ (1.0, a, b)))))

    def fit(self, measures: np.ndarray, toxic: np.ndarray, strength: float = 1e-3) -> None:
        """Logistic regression by Newton's method."""
        x = np.column_stack([np.ones(len(measures)), measures])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.slopes, -30, 30)))
            gradient = x.T @ (p - toxic) / len(x) + strength * self.slopes
            curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + strength * np.eye(3)
            step = np.linalg.solve(curve, gradient)
            self.slopes = self.slopes - step
            if np.abs(step).max() < 1e-8:
                break


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label in which each word beginning occurs."""
    found: dict[int, Counter] = defaultdict(Counter)
    for batch in batches:
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            found[toxic].update({w[:n] for w in set(fold(text)) for n in TERM_LENGTHS if n <= len(w)})
    for toxic, terms in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(terms)), pa.array([toxic] * len(terms), pa.int32()), pa.array(list(terms.values()), pa.int64())],
            ["term", "toxic", "texts"])


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon from the documents that ``labels`` (doc_id, toxic 0 or 1) names.

    At most LABELLED_DOCUMENTS of either label are used, chosen by hash. Null
    labels and ids are skipped; a document with both labels counts as toxic.
    Without documents of both labels the lexicon is empty and scores are 0.
    """
    known = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
              for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        lexicon = Lexicon({}, ())
        lexicon.slopes = np.array([-30.0, 0, 0])
        return lexicon
    texts = {k: F.sum(F.when(F.col("toxic") == k, F.col("texts")).otherwise(0)) for k in sizes}
    weight = F.log((texts[1] + 0.5) / (sizes[1] + 1)) - F.log((texts[0] + 0.5) / (sizes[0] + 1))
    terms = (
        sample.mapInArrow(_beginnings, "term string, toxic int, texts long")
        .groupBy("term").agg(texts[1].alias("support"), weight.alias("weight"))
        .where((F.col("support") >= LEAST_SUPPORT) & (F.col("weight") >= LEAST_WEIGHT))
        .orderBy(F.desc(F.col("weight") * F.log1p("support")), "term").limit(LARGEST_LEXICON).collect())
    weights: dict[str, float] = {}
    for r in sorted(terms, key=lambda r: (len(r.term), r.term)):
        shorter = max((weights.get(r.term[:n], 0.0) for n in range(len(r.term))), default=0.0)
        if r.weight >= shorter + GAIN:
            weights[r.term] = r.weight
    lexicon = Lexicon(weights)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [lexicon.measure(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), *(pa.array([r[k] for r in rows], pa.float64()) for k in (0, 1))],
                ["toxic", "total", "density"])

    found = np.array(sample.mapInArrow(measured, "toxic int, total double, density double").collect(), float)
    lexicon.fit(found[:, 1:], found[:, 0])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score) for each row; the score of a null or empty text is that of one without hits."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones by id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
