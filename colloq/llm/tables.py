"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloq.session import materialize

BROADCAST_ROWS = 1_000_000  # rows of a few numbers that a join may broadcast (tens of MB at most)


def join_counted(rows: DataFrame, narrow: DataFrame, on: str | list[str], how: str = "left",
                 most: int = BROADCAST_ROWS) -> DataFrame:
    """Join wide ``rows`` with a stored table of narrow rows.

    The narrow table is counted; a bounded one is broadcast, so texts are not
    shuffled, and a larger one is joined by shuffle. The result is the same.
    """
    return rows.join(F.broadcast(narrow) if narrow.count() <= most else narrow, on, how)


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) within their group and ``n``, the group's size.

    A group may hold most rows: rows are dealt by range over the whole key, each
    task numbers its own, and one count per task and group says how many rows of
    the group lie in earlier tasks.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = materialize(dealt.withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    spans = dealt.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tasks = Window.partitionBy(group).orderBy("_task")
    offsets = materialize(spans.select(
        group, "_task", (F.sum("_rows").over(tasks) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("n")))
    return join_counted(dealt, offsets, [group, "_task"]).withColumn(
        "place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")
