"""Token counts of the parts of a document.

A document is encoded once, as a whole. Token ends and part ends are offsets in
the same text, so an interval join of two sorted lists attributes every token.
A token that crosses a boundary goes to the part in which it starts, in which it
ends, or that holds most of its characters (the earlier part on a tie).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.bpe import ByteBpe, rank_file, shared_encoder

RULES = ("start", "end", "most")


def attribute(bpe: ByteBpe, parts: list[str | None], rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each part, and how many tokens cross a boundary."""
    text = "".join(p or "" for p in parts)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    token_ends = np.cumsum(bpe.lengths[bpe.encode(text)])
    character = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))  # characters begun before each byte
    starts, ends = np.concatenate(([0], token_ends[:-1])), token_ends
    first = np.maximum(character[starts + 1] - 1, 0) if len(ends) else starts[:0]
    last = character[ends]  # a token with part of a character counts as holding all of it
    part_ends = np.cumsum([len(p or "") for p in parts])
    low = np.searchsorted(part_ends, first, "right")
    high = np.searchsorted(part_ends, last - 1, "right")
    owner = {"start": low, "end": high}.get(rule)
    if owner is None:
        owner = low.copy()
        for k in np.flatnonzero(low < high):
            cuts = np.clip(np.concatenate(([first[k]], part_ends[low[k] : high[k] + 1])), first[k], last[k])
            owner[k] = low[k] + np.argmax(np.diff(cuts))
    return np.bincount(owner, minlength=len(parts)), int((low < high).sum())


def count_part_tokens(docs: DataFrame, path: str, rule: str = "start") -> DataFrame:
    """(doc_id, n_tokens, n_crossing, part_tokens) for documents made of ``parts``.

    ``parts`` is an array of strings, such as fields or sections, whose
    concatenation is the document. part_tokens has one count per part and adds up
    to n_tokens; null and empty parts have 0, a null array counts as empty.
    ``path`` names the rank file. One row per input row.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    encoder = shared_encoder(docs.sparkSession, path)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder()
        for batch in batches:
            found = [attribute(bpe, parts.as_py() or [], rule) for parts in batch.column("parts")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([int(n.sum()) for n, _ in found], pa.int64()),
                 pa.array([c for _, c in found], pa.int64()), pa.array([n for n, _ in found], pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_crossing", "part_tokens"])

    return docs.select("doc_id", "parts").mapInArrow(
        rows, "doc_id long, n_tokens long, n_crossing long, part_tokens array<long>")


def document_line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document; a line includes its line feed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    lines = F.split(F.coalesce("text", F.lit("")), r"(?<=\n)")
    return count_part_tokens(docs.select("doc_id", lines.alias("parts")), rank_file())
