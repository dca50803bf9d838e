"""Byte-level BPE encoding and decoding with a vocabulary file of merge ranks.

A pre-token is merged with a queue over merge ranks: one bucket of linked-list
positions per rank, found through a two-level bitmap. The lowest set bit names
the next rank, and positions whose pair has changed since are skipped. The work
per merge does not depend on the length, so very long pre-tokens stay cheap.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 1_000_000  # encoded pre-tokens a Python worker remembers before it starts anew
BATCH_CHARS = 2_000_000
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def split_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """The pre-token pattern for texts with characters up to ``last``.

    Contractions; letters, numbers or other signs with at most one space in
    front; white space, of which the last one before a word is left to it.
    """
    def members(major: str) -> str:
        codes = np.array([unicodedata.category(chr(c))[0] == major for c in range(last + 1)])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], codes, [False])).astype(np.int8)))
        return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))

    letters, numbers, white = members("L"), members("N"), WHITE_SPACE
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
        f"|[{white}]+(?![^{white}])|[{white}]+")


class ByteBpe(dict):
    """Encoder and decoder; as a dict it remembers pre-tokens and their packed ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.get)
        size = max(ranks.values(), default=-1) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        due = [ranks.get(piece[at : at + 2]) for at in range(n - 1)] + [None, None]
        buckets: dict[int, list[int]] = {}  # positions by rank, leftmost first
        leaves: dict[int, int] = {}  # a bit for each filled bucket, 64 to a leaf
        root = 0  # a bit for each leaf in use
        waiting = [(rank, at) for at, rank in enumerate(due) if rank is not None]
        while waiting or root:
            for rank, at in waiting:
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    high = rank >> 6
                    leaves[high] = leaves.get(high, 0) | 1 << (rank & 63)
                    root |= 1 << high
            waiting = []
            high = (root & -root).bit_length() - 1
            leaf = leaves[high]
            rank = high << 6 | (leaf & -leaf).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[high] = leaf = leaf & leaf - 1
                if not leaf:
                    root &= root - 1
            if due[at] != rank:  # the pair has changed since
                continue
            gone = after[at]
            due[gone] = None
            after[at] = middle = after[gone]
            before[middle] = at
            for left, middle in ((at, middle), (before[at], at)):
                if left >= 0:
                    due[left] = rank = ranks.get(piece[left : after[middle]]) if middle < n else None
                    if rank is not None:
                        waiting.append((rank, left))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = np.array(self.merge(piece.encode("utf-8", "replace")), np.int32).tobytes()
        if len(piece) < 64:
            self[piece] = packed
        return packed

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text has none. Special tokens are ordinary text."""
        text = text or ""
        narrow = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        pieces = split_pattern(0xFFFF if narrow else sys.maxunicode).findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoder(ranks: tuple) -> ByteBpe:
    return ByteBpe(dict(ranks))


def shared_encoder(spark: SparkSession, path: str):
    """A function that gives a task its worker's encoder for the rank file at ``path``."""
    ranks = spark.sparkContext.broadcast(tuple(read_ranks(path).items()))
    return lambda: _encoder(ranks.value)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): token ids of each ``text`` and the bytes they decode to.

    ``path`` names the rank file on the driver. One row per input row, whatever
    the ids; a null text counts as empty.
    """
    encoder = shared_encoder(docs.sparkSession, path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            at = 0
            while at < len(texts):
                ids, size, first = [], 0, at
                while at < len(texts) and size < BATCH_CHARS:
                    ids.append(bpe.encode(texts[at]))
                    size += len(texts[at] or "")
                    at += 1
                ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, at - first),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([bpe.decode(x) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>, decoded binary")


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(docs, rank_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
