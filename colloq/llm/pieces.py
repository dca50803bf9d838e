"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece replaces spaces by a mark and splits the whole text at once. Where
no piece of the vocabulary has a mark behind another character, no piece crosses
from one word into the next marked one. Each word with its marks can then be
split alone: a task splits every distinct one once, and the ids are joined back
by the words' positions in the texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
WORDS = re.compile(f"[ {MARK}]+[^ {MARK}]*")
BATCH_CHARS = 2_000_000  # texts are encoded together up to about this size
TABLE_CHARS = 30_000_000  # a task's table starts anew beyond this size
ROW_CHARS = 100  # what an entry takes besides its word


class WordPieces:
    """Encoder and decoder that splits each distinct marked word once."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(k) for k in range(self.library.get_piece_size()))
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) or self.library.encode("  a") == self.library.encode("a"):
            raise ValueError("the model's pieces cross words, or it changes white space")
        self.table: dict[str, bytes] = {}
        self.size = 0

    def _add(self, words: list[str]) -> None:
        """Split new words. The library puts one mark in front, so a word leaves out its first."""
        found = self.library.encode([w[1:] for w in words], num_threads=1)
        alone = [self.library.piece_to_id(MARK)]
        for word, ids in zip(words, found):
            self.table[word] = np.array(ids if len(word) > 1 else alone, np.int32).tobytes()
            self.size += len(word) + ROW_CHARS

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; a null or empty text has none."""
        split = [WORDS.findall(" " + t) if t else [] for t in texts]
        if self.size > TABLE_CHARS:
            self.table, self.size = {}, 0
        self._add(list(set().union(*split) - self.table.keys()))
        ids = self.table.__getitem__
        return [np.frombuffer(b"".join(map(ids, words)), np.int32) for words in split]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The texts that ids stand for."""
        return [self.library.decode(x.tolist()) if len(x) else "" for x in ids]


@cache
def _encoder(model: bytes) -> WordPieces:
    return WordPieces(model)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded): piece ids of each ``text`` and the text they decode to.

    ``path`` names the model file on the driver. One row per input row, whatever
    the ids; a null text counts as empty. There are no begin or end ids, and the
    names of control pieces are ordinary text.
    """
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            blocks = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                ids = encoder.encode(texts[low:high])
                ends = np.cumsum([0] + [len(x) for x in ids]).astype(np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(encoder.decode(ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, ids array<int>, decoded string")


def model_file(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_documents(docs, model_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
