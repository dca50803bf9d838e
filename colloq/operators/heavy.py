"""Word pairs that carry a given share of a bucket's occurrences, found without
shuffling a count of every pair.

Each task keeps a bounded number of counters per bucket. When there are more,
the largest count that has to go is taken off all of them, and the task notes
how much a pair may have lost. The summaries of all tasks simply add up, since
a pair's losses do too. Pairs that may still reach the share are few, at most
twice as many as could reach it, and only those are counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloq.operators.counts import PAIR
from colloq.session import join_sized, materialize

FOLDED_ROWS = 100_000  # rows a task takes in, at least, before it prunes its counters


class PairSummary:
    """The counters of one task: rows of (bucket, w1, w2, held)."""

    def __init__(self, counters: int) -> None:
        self.counters = counters
        self.held: pa.Table | None = None
        self.seen: Counter[int] = Counter()
        self.lost: Counter[int] = Counter()

    def add(self, rows: pa.Table) -> None:
        """Take in rows of (bucket, w1, w2, held)."""
        for bucket in rows.group_by("bucket").aggregate([("held", "sum")]).to_pylist():
            self.seen[bucket["bucket"]] += bucket["held_sum"]
        both = pa.concat_tables([self.held, rows]) if self.held else rows
        summed = both.group_by(["bucket", *PAIR]).aggregate([("held", "sum")])
        buckets, counts = summed["bucket"].to_numpy(), summed["held_sum"].to_numpy()
        left = counts.copy()
        kept = np.ones(len(counts), bool)
        for bucket, size in zip(*np.unique(buckets, return_counts=True)):
            if size > self.counters:
                own = buckets == bucket
                cut = np.partition(counts[own], -self.counters - 1)[-self.counters - 1]
                self.lost[int(bucket)] += int(cut)
                left[own] -= cut
                kept[own] = left[own] > 0
        self.held = pa.table({
            "bucket": summed["bucket"], **{w: summed[w] for w in PAIR}, "held": pa.array(left)}).filter(pa.array(kept))

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The counters, and per bucket a row without words that tells all it saw and the most a pair lost."""
        if self.held is not None:
            none = pa.nulls(len(self.held), pa.int64())
            yield from self.held.append_column("lost", none).append_column("seen", none).to_batches()
            buckets = sorted(self.seen)
            words = pa.nulls(len(buckets), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets, pa.int32()), words, words, pa.nulls(len(buckets), pa.int64()),
                 pa.array([self.lost[b] for b in buckets], pa.int64()), pa.array([self.seen[b] for b in buckets], pa.int64())],
                ["bucket", *PAIR, "held", "lost", "seen"])


def summarize_pairs(rows: DataFrame, counters: int) -> DataFrame:
    """Summaries of all tasks over rows of (bucket, w1, w2, held): at most ``counters`` pairs a task and bucket."""

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = PairSummary(counters), [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= max(FOLDED_ROWS, len(summary.held or ())):
                summary.add(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            summary.add(pa.Table.from_batches(waiting))
        yield from summary.rows()

    return rows.mapInArrow(summaries, "bucket int, w1 string, w2 string, held long, lost long, seen long")


def likely_heavy_pairs(rows: DataFrame, share: float, bucket: str = "decade") -> DataFrame:
    """(bucket, w1, w2, n): every pair with at least ``share`` of its bucket's n
    occurrences, and some others with at least half of that."""
    taken = rows.where(F.col(bucket).isNotNull()).select(F.col(bucket).alias("bucket"), *PAIR, F.col("match_count").alias("held"))
    found = materialize(summarize_pairs(taken, math.ceil(2 / share)))
    totals = found.where("seen is not null").groupBy("bucket").agg(F.sum("lost").alias("lost"), F.sum("seen").alias("n"))
    held = found.where("seen is null").groupBy("bucket", *PAIR).agg(F.sum("held").alias("held"))
    return join_sized(held, totals, "bucket").where(
        F.col("held") + F.col("lost") >= F.lit(share) * F.col("n")).select(F.col("bucket").alias(bucket), *PAIR, "n")


def heavy_pairs(rows: DataFrame, share: float, bucket: str = "decade") -> DataFrame:
    """(bucket, w1, w2, c12, n) of the pairs with at least ``share`` of their
    bucket's occurrences, with exact counts.

    ``rows`` are cleaned two-word rows. They are read twice; the only counts
    that are shuffled are those of the likely pairs.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must lie in (0, 1], got {share}")
    likely = likely_heavy_pairs(rows, share, bucket)
    counted = join_sized(rows.select(bucket, *PAIR, "match_count"), likely, [bucket, *PAIR])
    return counted.groupBy(bucket, *PAIR, "n").agg(F.sum("match_count").cast("bigint").alias("c12")).where(
        F.col("c12") >= F.lit(share) * F.col("n")).select(bucket, *PAIR, "c12", "n")
