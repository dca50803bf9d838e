"""Language identification with character language models.

One interpolated Kneser-Ney model of order 4 per language, estimated from the
n-gram counts of all training texts. A model is a set of sorted arrays of packed
n-grams with their counts. A text gets the language with the least mean
cross-entropy; it is rejected when that is higher than texts of the language
have by their own statistics.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.session import materialize

ORDER = 4
DISCOUNT = 0.75
COUNTED_TOGETHER = 4_000_000
SCORED_TOGETHER = 2_000_000
REJECT_DEVIATIONS = 6.0
CORRELATED = 8  # neighbouring characters that count as one observation
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of each 16-bit character; all else is a space."""
    table = np.full(65_536, 32, np.uint64)
    for c in range(65_536):
        if unicodedata.category(chr(c))[0] == "L":
            table[c] = ord(chr(c).lower()[0]) & 0xFFFF
    return table


def _letter_codes(text: str) -> np.ndarray:
    """Letters of a text between spaces. Letters beyond 16 bits share codes, but never that of the space."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[points & 0xFFFF]
    for k in np.flatnonzero(points > 0xFFFF):
        code = points[k] & 0xFFFF
        codes[k] = (33 if code == 32 else code) if chr(points[k]).isalpha() else 32
    return codes


def _grams(codes: np.ndarray) -> np.ndarray:
    """The packed n-gram that ends at each character."""
    padded = np.concatenate((np.full(ORDER - 1, 32, np.uint64), codes))
    grams = np.zeros(len(codes), np.uint64)
    for k in range(ORDER):
        grams = grams << np.uint64(16) | padded[k : k + len(codes)]
    return grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language over the texts a task holds at a time."""
    held: dict[str, list[np.ndarray]] = defaultdict(list)
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, grams in held.items():
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(values)), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "uses"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held[lang].append(_grams(_letter_codes(text)))
            size += len(text)
            if size >= COUNTED_TOGETHER:
                yield from counted()
                held.clear()
                size = 0
    yield from counted()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams and counts of each language in a batch as two byte strings."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        which = langs.indices.to_numpy()
        grams, uses = (batch.column(c).to_numpy() for c in ("gram", "uses"))
        names = langs.dictionary
        yield pa.RecordBatch.from_arrays(
            [names, *(pa.array([values[which == k].tobytes() for k in range(len(names))], pa.binary())
                      for values in (grams, uses))], ["lang", "grams", "uses"])


class KneserNey:
    """Interpolated model over packed n-grams; order k - 1 counts distinct left neighbours."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.levels = []
        for order in range(ORDER, 0, -1):
            contexts, first = np.unique(grams >> np.uint64(16), return_index=True)
            totals = np.add.reduceat(counts, first)
            kinds = np.diff(np.append(first, len(grams)))
            self.levels.append((grams, counts, contexts, totals, kinds))
            shorter = grams & np.uint64((1 << 16 * (order - 1)) - 1)
            grams, counts = np.unique(shorter, return_counts=True)

    def probability(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        """Probability of each n-gram's last character after the others."""
        if level == ORDER:
            return np.full(len(grams), 1 / 65_536)
        known, counts, contexts, totals, kinds = self.levels[level]
        lower = self.probability(grams & np.uint64((1 << 16 * (ORDER - level - 1)) - 1), level + 1)

        def find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return [np.where(keys[at] == wanted, v[at], 0) for v in values]

        (uses,) = find(known, grams, counts)
        total, kind = find(contexts, grams >> np.uint64(16), totals, kinds)
        mixed = (np.maximum(uses - DISCOUNT, 0) + DISCOUNT * kind * lower) / np.maximum(total, 1)
        return np.where(total > 0, mixed, lower)


class LanguageModels:
    """Models of several languages with their costs for all known n-grams side by side."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.names = sorted(counts)
        self.models = [KneserNey(*counts[name]) for name in self.names]
        self.known = np.unique(np.concatenate([counts[name][0] for name in self.names])) if counts else None
        if counts:
            self.costs = self.cost(self.known)
            own = [self.cost(counts[name][0])[:, k] for k, name in enumerate(self.names)]
            uses = [counts[name][1] for name in self.names]
            self.usual = np.array([np.average(c, weights=w) for c, w in zip(own, uses)])
            self.spread = np.sqrt([np.average((c - m) ** 2, weights=w) for c, w, m in zip(own, uses, self.usual)])

    def cost(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log(m.probability(grams)) for m in self.models], axis=1).astype(np.float32)

    def identify(self, texts: list[str | None]) -> Iterator[tuple[str, float, bool]]:
        """(language, share of the likelihood, whether it is accepted) for each text."""
        codes = [_letter_codes(t or "") for t in texts]
        grams = _grams(np.concatenate([x for c in codes for x in (c, np.full(ORDER - 1, 32, np.uint64))]))
        if self.names:
            at = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
            costs = self.costs[at]
            new = np.flatnonzero(self.known[at] != grams)
            costs[new] = self.cost(grams[new])
        low = 0
        for c in codes:
            n = int((c != 32).sum())
            high = low + len(c)
            if n and self.names:
                heard = np.flatnonzero(c != 32) + low
                mean = costs[heard].mean(axis=0, dtype=np.float64) if n < len(c) else costs[low:high].mean(axis=0, dtype=np.float64)
                best = int(mean.argmin())
                share = 1 / np.exp((mean[best] - mean) * n / CORRELATED).sum()
                limit = self.usual[best] + REJECT_DEVIATIONS * self.spread[best] * np.sqrt(CORRELATED / n)
                yield self.names[best], float(share), bool(mean[best] <= limit)
            else:
                yield UNKNOWN, 0.0, False
            low = high + ORDER - 1


def learn_languages(texts: DataFrame) -> LanguageModels:
    """Models from all rows of ``texts`` with a non-null ``lang`` and ``text``.

    A model keeps every n-gram of its language, so that rare ones still count as
    neighbours of shorter n-grams. All models together have to fit in memory.
    """
    counts = materialize(
        texts.where("lang is not null and text is not null").select("lang", "text")
        .mapInArrow(_count, "lang string, gram long, uses long")
        .groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        .mapInArrow(_pack, "lang string, grams binary, uses binary"))
    parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    for row in counts.toLocalIterator():
        parts[row.lang].append((np.frombuffer(row.grams, np.uint64), np.frombuffer(row.uses, np.int64)))
    models = {}
    for lang, found in parts.items():
        grams, uses = map(np.concatenate, zip(*found))
        order = np.argsort(grams)
        models[lang] = grams[order], uses[order]
    return LanguageModels(models)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for each row of ``docs``.

    A text that is null or has no letter gets ``und``. ``score`` is the share of
    the likelihood that the language holds among all; ``accepted`` is false for
    texts unlike any training language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, held, size = [], [], 0
            for text in texts:
                held.append(text)
                size += len(text or "")
                if size >= SCORED_TOGETHER:
                    found += shared.value.identify(held)
                    held, size = [], 0
            if held:
                found += shared.value.identify(held)
            lang, score, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them by id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    return identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
