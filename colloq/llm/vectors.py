"""Vector compression by product quantization, with codebooks learned by Ball k-means.

Vectors become whole numbers and are cut into parts. Each part position has a
codebook; a vector's code names the nearest entry for every part.

A part keeps the entry it had. The entry's ball has the radius of its farthest
part; only entries whose centre is less than two radii away can be neighbours.
Parts inside half the distance to the nearest neighbour (the stable core) need no
further comparison. Around the core, half the distance to the second, third, ...
neighbour bounds rings, and a part is compared with the neighbours whose ring it
has reached. All of it is done in whole numbers, so the result equals that of a
full comparison, ties included.

A round reads the vectors with their codes, writes them with the new codes, and
adds one row of sums per task; only those sums, of the codebooks' size, reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.tables import join_counted
from colloq.session import materialize

LARGEST = 2**27 - 1  # components are held to this size, so that squared distances fit 64 bits


@dataclass(frozen=True)
class Codes:
    """Compressed vectors and the codebooks (part, entry, component) that they refer to."""

    rows: DataFrame
    codebooks: np.ndarray


def nearest_entries(parts: np.ndarray, start: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part and its squared distance; ties go to the lower index.

    ``parts`` is (vector, part, component), ``books`` (part, entry, component) and
    ``start`` (vector, part) any entry for each part: the nearer, the less work.
    """
    places = np.arange(books.shape[0])
    gaps = ((books[:, :, None] - books[:, None]) ** 2).sum(axis=3)  # between entries, squared
    best = start.astype(np.int64)
    error = ((parts - books[places, best]) ** 2).sum(axis=2)
    radius = np.zeros(books.shape[:2], np.int64)
    np.maximum.at(radius, (np.broadcast_to(places, best.shape), best), error)
    by_gap = np.argsort(gaps + (np.eye(books.shape[1], dtype=np.int64) * -1), axis=2, kind="stable")[:, :, 1:]
    rings = np.take_along_axis(gaps, by_gap, 2)
    # A neighbour at gap g can be as near as the own entry only from a distance of g / 2 on.
    neighbours = (rings <= 4 * radius[:, :, None]).sum(axis=2)
    own, reach = best.copy(), 4 * error
    rows, at = np.nonzero(neighbours[places, own] > 0)
    for ring in range(by_gap.shape[2]):
        entry = own[rows, at]
        inside = (neighbours[at, entry] > ring) & (rings[at, entry, ring] <= reach[rows, at])
        rows, at, entry = rows[inside], at[inside], entry[inside]
        if not len(rows):
            break
        other = by_gap[at, entry, ring]
        distance = ((parts[rows, at] - books[at, other]) ** 2).sum(axis=1)
        known = error[rows, at]
        better = (distance < known) | ((distance == known) & (other < best[rows, at]))
        best[rows[better], at[better]] = other[better]
        error[rows[better], at[better]] = distance[better]
    return best, error


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64).reshape(len(column), parts, -1)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with the codes for ``books``, and for each task a row with its sums and counts per entry."""
    parts, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        names = ["vec_id", "label", "parts", "codes", "error", "totals"]
        for batch in batches:
            if not batch.num_rows:
                continue
            data = _matrix(batch.column("parts"), parts)
            start = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
            codes, error = nearest_entries(data, start, books)
            counted = np.concatenate([data, np.ones((*data.shape[:2], 1), np.int64)], axis=2)
            np.add.at(totals, (np.broadcast_to(np.arange(parts), codes.shape), codes), counted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("parts"),
                 pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                 pa.array(error.sum(axis=1)), pa.nulls(len(batch), pa.list_(pa.int64()))], names)
        if totals.any():
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*none, pa.array([totals.ravel()], pa.list_(pa.int64()))], names)

    return rows.select("vec_id", "label", "parts", "codes").mapInArrow(
        assign, "vec_id long, label long, parts binary, codes binary, error long, totals array<long>")


def _moved(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the floor of its parts' mean."""
    sums = (
        assigned.where("totals is not null").select(F.posexplode("totals"))
        .groupBy("pos").agg(F.sum("col").alias("total")).collect())
    totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    totals[[r.pos for r in sums]] = [r.total for r in sums]
    totals = totals.reshape(*books.shape[:2], -1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def whole_numbers(vectors: DataFrame, scale: int, parts: int) -> DataFrame:
    """(vec_id, label, parts, codes): scaled components, rounded down, of every complete vector.

    Rows are left out if their vector is null or has a null, infinite or undefined
    component. Empty vectors have nothing to compress and are left out too.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            data = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int32).tobytes()
            ends = 4 * np.cumsum([0, *batch.column("n").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                 pa.array([bytes(parts)] * len(batch), pa.binary())], ["vec_id", "label", "parts", "codes"])

    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.size("vector").alias("n"))
        .where(F.col("vector").isNotNull() & (F.col("n") > 0)).where(finite)
        .mapInArrow(convert, "vec_id long, label long, parts binary, codes binary"))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codes:
    """Codes of all complete ``vectors`` (vec_id, label, vector) for codebooks learned from all of them.

    Codebooks start from the vectors with the smallest vec_id (equal ids: by
    content), of which there may be fewer than ``entries``. rows has vec_id, label,
    codes (a byte per part) and error, the squared distances summed over the parts.
    All vectors have one length, a multiple of ``parts``; others are an error.
    """
    whole = materialize(whole_numbers(vectors, scale, parts))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()
    if not first:
        return Codes(whole.select("vec_id", "label", "codes", F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64))
    size = len(first[0].parts)
    if size % (4 * parts) or not whole.where(F.octet_length("parts") != size).isEmpty():
        raise ValueError(f"vectors need one length, a multiple of {parts}")
    books = np.stack([np.frombuffer(r.parts, np.int32).reshape(parts, -1) for r in first], axis=1).astype(np.int64)
    state = whole
    for _ in range(rounds):
        assigned = materialize(_assign(state, books))
        books = _moved(assigned, books)
        state = assigned.where("totals is null")
    return Codes(_assign(state, books).where("totals is null").select("vec_id", "label", "codes", "error"), books)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every complete vector of the ``embeddings`` table, and the error of each label."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = compress(table.select("vec_id", "label", F.col("embedding").alias("vector")))
    digest = sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = materialize(found.rows.withColumn("group", F.coalesce(F.col("label").cast("string"), F.lit("none"))))
    errors = materialize(rows.groupBy("group").agg(F.sum("error").alias("label_error")))
    return join_counted(rows, errors, "group").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
