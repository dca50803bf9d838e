"""Benchmark passages in documents, also with some words changed.

Word sequences are embedded by a random walk: each step emits the current word,
and a random function of step and word decides whether to move on. Sequences at
a small edit distance then agree in most places. Several hash tables sample a
few places each; windows of a document that share a key with a window of an
item are candidates, and the edit distance decides.

Windows start at every word and are short beside the item, so that each alignment
has many of them and edits cannot spoil all. Items of few words use runs of
three words read whole: with a fifth of the words edited, one such run is left.
Items of fewer than seven words are found where they stand word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.shingles import mix, word_hashes
from colloq.llm.tables import join_counted
from colloq.session import materialize

RUN, WALK = 3, 8  # words of a window: read whole, and walked
SIZES = 1, 2, RUN, WALK  # items of one or two words are a window of their own
LEAST_WALKED = 16  # words of the shortest item that is searched by walks
TABLES = 16
SAMPLED = 5  # places of the walk in a key
LEAST_EDITED = 7  # words of the shortest item that is found with edits
ITEMS_TOGETHER = 20_000
SEARCHED_TOGETHER = 2_000_000
COMPARED_TOGETHER = 2_000_000

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
_UNSPACED = re.compile(
    "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
_RANDOM = np.random.default_rng(7)
_STEPS = _RANDOM.integers(1, 2**63, max(SIZES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = {  # the last place is always read, as it lies furthest into the window
    **{size: [np.arange(size)] for size in SIZES if size != WALK},
    WALK: [np.append(np.sort(_RANDOM.choice(WALK - 1, SAMPLED - 1, replace=False)), WALK - 1) for _ in range(TABLES)]}


def text_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words: runs of letters and digits, in lower case.

    In scripts without spaces each character is a word.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return word_hashes(text.encode("utf-8", "replace"), _BREAKS)[0]


def window_keys(words: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Keys of the windows of ``size`` words at ``starts``, one array per table."""
    at, seen = starts.copy(), []
    for step in range(size):
        word = words[at]
        seen.append(word)
        at += 1 if size != WALK else ((word * _STEPS[step]) >> np.uint64(63)).astype(np.int64)
    for table, places in enumerate(_PLACES[size]):
        key = np.full(len(starts), table * len(SIZES) + SIZES.index(size), np.uint64)
        for place in places:
            key = key * np.uint64(0x9E3779B97F4A7C15) + seen[place]
        yield mix(key)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least word edits that turn ``item`` into some part of ``text``, and where that part ends."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate(([k], best)) - steps) + steps
    return int(row.min()), int(row.argmin())


class ItemIndex:
    """Sorted window keys of benchmark items."""

    def __init__(self, items: list[tuple[int, np.ndarray]], percent: int, least_words: int = 1) -> None:
        self.items = [(item, words, len(words) * (100 - percent) // 100 if len(words) >= LEAST_EDITED else 0)
                      for item, words in items if len(words) >= max(1, least_words)]
        keys, owners, offsets = [], [], []
        self.sizes = set()
        for k, (_, words, _) in enumerate(self.items):
            size = WALK if len(words) >= LEAST_WALKED else min(RUN, len(words))
            self.sizes.add(size)
            starts = np.arange(len(words) - size + 1 if len(words) >= LEAST_EDITED else 1)
            for table in window_keys(words, starts, size):
                keys.append(table)
                owners.append(np.full(len(starts), k))
                offsets.append(starts)
        keys, owners, offsets = (np.concatenate([np.zeros(0, np.uint64), *x]).astype(t) for x, t in (
            (keys, np.uint64), (owners, np.int64), (offsets, np.int64))) if keys else [np.zeros(0, np.uint64)] * 3
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.offsets = keys[order], owners[order], offsets[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.keys >> np.uint64(42)] = True

    def _likely(self, words: np.ndarray, found: np.ndarray) -> Iterator[list[int]]:
        """The distinct columns of ``found`` (item, start, text) with enough words of the item around them."""
        owners, places, texts = found[:, np.lexsort(found[::-1])]
        new = np.ones(len(owners), bool)
        new[1:] = (np.diff(owners) != 0) | (np.diff(places) != 0) | (np.diff(texts) != 0)
        owners, places, texts = owners[new], places[new], texts[new]
        bounds = np.searchsorted(owners, np.arange(len(self.items) + 1))
        for owner in np.unique(owners):
            _, wanted, most = self.items[owner]
            known, times = np.unique(wanted, return_counts=True)
            near = np.arange(-most, len(wanted) + most)
            step = max(1, COMPARED_TOGETHER // len(near))
            for low in range(bounds[owner], bounds[owner + 1], step):
                part = slice(low, min(low + step, bounds[owner + 1]))
                around = words[np.clip(places[part, None] + near, 0, len(words) - 1)]
                at = np.minimum(np.searchsorted(known, around), len(known) - 1)
                same = known[at] == around
                many = np.flatnonzero(np.count_nonzero(same, axis=1) >= len(wanted) - most)
                row, column = np.nonzero(same[many])
                present = np.zeros((len(many), len(known)), bool)
                present[row, at[many[row], column]] = True
                for k in many[present @ times >= len(wanted) - most] + low:
                    yield [int(owner), int(places[k]), int(texts[k])]

    def search(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edits) of the best match of each item found in a text."""
        words = np.concatenate([x for t in texts for x in (t, np.zeros(max(SIZES), np.uint64))])
        lengths = np.array([len(t) for t in texts])
        bounds = np.concatenate(([0], np.cumsum(lengths + max(SIZES))))
        inside = np.repeat(np.arange(len(texts)), lengths)
        starts = np.arange(len(inside)) + max(SIZES) * inside
        found = [np.zeros((3, 0), np.int64)]
        for size in sorted(self.sizes):
            for keys in window_keys(words, starts, size):
                hit = np.flatnonzero(self.maybe[keys >> np.uint64(42)])
                low, high = (np.searchsorted(self.keys, keys[hit], side) for side in ("left", "right"))
                many = high - low
                at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
                window = np.repeat(hit, many)
                found.append(np.stack((self.owners[at], starts[window] - self.offsets[at], inside[window])))
        candidates = self._likely(words, np.concatenate(found, axis=1))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for owner, start, text in candidates:  # an item that a text cuts off starts before the text
            item, wanted, most = self.items[owner]
            low, high = max(start - most, bounds[text]), min(start + len(wanted) + most, bounds[text] + lengths[text])
            if best.get((text, item), (most + 1, 0))[0] == 0:
                continue
            near = words[low:high]
            if start >= bounds[text] and np.array_equal(words[start : start + len(wanted)], wanted):
                found = 0, start - bounds[text]
            elif np.isin(wanted, near).sum() < len(wanted) - most:
                continue
            else:
                edits, end = edit_distance(wanted, near)
                found = edits, max(0, low + end - len(wanted) - bounds[text])
            if found[0] <= most:
                best[text, item] = min(found, best.get((text, item), found))
        for (text, item), (edits, first) in sorted(best.items()):
            yield text, item, int(first), edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, first_word, edits): benchmark items found in documents.

    An item matches where at most 100 - ``percent`` of its words have to be
    inserted, deleted or changed; case and punctuation are ignored. One row per
    text and item, for its best place. ``benchmark`` has item_id and text. Items
    of fewer than LEAST_EDITED words have to stand in a document word for word;
    those of fewer than ``least_words`` words, or of none, match nothing. Items
    are searched in blocks of a fixed size against all documents.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text")
    blocks = -(-items.count() // ITEMS_TOGETHER) or 1
    schema = "doc_id long, item_id long, first_word long, edits long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r.item_id, text_words(r.text)) for r in part], percent, least_words))

        def rows(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                at = 0
                while at < len(texts):
                    held, size, first = [], 0, at
                    while at < len(texts) and size < SEARCHED_TOGETHER:
                        held.append(text_words(texts[at]))
                        size += len(texts[at] or "")
                        at += 1
                    matches = np.array(list(index.value.search(held)), np.int64).reshape(-1, 4)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(matches[:, 0] + first)),
                         *(pa.array(matches[:, k]) for k in (1, 2, 3))], ["doc_id", "item_id", "first_word", "edits"])

        if index.value.items:
            found = found.union(docs.select("doc_id", "text").mapInArrow(rows, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80, least_words: int = LEAST_EDITED) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found.

    Items of fewer than ``least_words`` words, such as a one-word answer, stand
    in many documents by chance and remove none.
    """
    found = find_benchmark_passages(docs, benchmark, percent, least_words).select("doc_id").where("doc_id is not null")
    return join_counted(docs, materialize(found.distinct()), "doc_id", "left_anti")


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return find_benchmark_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
