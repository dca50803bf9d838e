"""Selection: NPMI thresholds, ordering and per-bucket top lists.

Ranking orders by npmi rounded to 9 decimals descending, then ``w1`` and
``w2`` ascending by code point (Spark's binary string order). Top lists use a
``row_number``/``rank`` window with a literal limit, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each task forwards at most
``n`` rows per bucket, so a large bucket never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloq.functions.scoring import ranking_score
from colloq.operators.scores import bucket_npmi_sums
from colloq.params import Thresholds
from colloq.session import join_sized, materialize


PRE_CUT_ROWS = 1_000


def filter_max_npmi(scored: DataFrame, max_npmi: float) -> DataFrame:
    """Keep ``npmi < max_npmi``, strictly; NULL scores are dropped."""
    return scored.where(F.col("npmi") < F.lit(max_npmi))


def filter_min_npmi(scored: DataFrame, min_npmi: float) -> DataFrame:
    """Keep ``npmi >= min_npmi``, inclusive."""
    return scored.where(F.col("npmi") >= F.lit(min_npmi))


def with_bucket_sum(scored: DataFrame, bucket: str = "decade") -> DataFrame:
    """Attach the bucket's NPMI sum, taken over all scored pairs."""
    return join_sized(scored, bucket_npmi_sums(scored, bucket), bucket, "left")


def filter_relative_npmi(scored: DataFrame, rel_min_npmi: float, bucket: str = "decade") -> DataFrame:
    """Keep ``npmi >= rel_min_npmi * S``. The product is compared, so a zero or
    negative sum admits scores at or above it and a NULL sum admits none."""
    summed = with_bucket_sum(scored, bucket)
    return summed.where(F.col("npmi") >= F.lit(rel_min_npmi) * F.col("npmi_sum")).drop("npmi_sum")


def keep_rule(thresholds: Thresholds, npmi: Column | None = None, npmi_sum: Column | None = None) -> Column:
    npmi = F.col("npmi") if npmi is None else npmi
    npmi_sum = F.col("npmi_sum") if npmi_sum is None else npmi_sum
    return (npmi < F.lit(thresholds.max_npmi)) & (
        (npmi >= F.lit(thresholds.min_npmi)) | (npmi >= F.lit(thresholds.rel_min_npmi) * npmi_sum)
    )


def filter_collocations(scored: DataFrame, thresholds: Thresholds = Thresholds(),
                        bucket: str = "decade") -> DataFrame:
    """The whole keep rule in one pass. The sum is taken before any row is
    dropped, so this is not the three single filters chained."""
    summed = with_bucket_sum(scored, bucket)
    # A NULL outcome drops the row; the rule stays a plain conjunction so that
    # ``npmi < max_npmi`` reaches the stored table's scan as a pushed filter.
    return summed.where(keep_rule(thresholds)).drop("npmi_sum")


def rank_order(bucket_first: bool = False, bucket: str = "decade") -> list[Column]:
    order = [ranking_score(F.col("npmi")).desc(), F.col("w1").asc(), F.col("w2").asc()]
    return ([F.col(bucket).asc()] if bucket_first else []) + order


def top_n_per_bucket(kept: DataFrame, n: int, bucket: str = "decade",
                     order: list[Column] | None = None, rank_name: str = "rank") -> DataFrame:
    """At most ``n`` rows per bucket, cutting through ties, numbered 1..n.

    Spark cuts a window's rows before the shuffle only up to PRE_CUT_ROWS; longer
    lists in rank order are numbered by range, so no task sorts a whole bucket.
    """
    if n <= 0:
        return kept.withColumn(rank_name, F.lit(None).cast("int")).limit(0)
    if n > PRE_CUT_ROWS and order is None:
        return sort_with_positions(kept, bucket).where(F.col("position") <= n).withColumnRenamed("position", rank_name)
    window = Window.partitionBy(bucket).orderBy(*(order or rank_order()))
    return (
        kept.withColumn(rank_name, F.row_number().over(window))
        .where(F.col(rank_name) <= n)
        .withColumn(rank_name, F.col(rank_name).cast("int"))
    )


def top_n_with_ties(kept: DataFrame, n: int, bucket: str = "decade") -> DataFrame:
    """Every row whose competition rank (1 + rows strictly better) is at most ``n``."""
    window = Window.partitionBy(bucket).orderBy(ranking_score(F.col("npmi")).desc())
    return (
        kept.withColumn("rank", F.rank().over(window))
        .where(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def global_top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole table in ``order``, numbered 1..n.

    The limit is taken first (per-task top-n, then a merge of at most
    n rows per task), and only those rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_in_order(rows: DataFrame, bucket: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``position`` 1, 2, ... within their bucket, in ``order``.

    A bucket may hold most rows, so no window is partitioned by bucket alone:
    rows are range-partitioned over the full sort key (balanced by sampling),
    each task numbers its own rows, and a small per-task, per-bucket count
    table gives each task the number of rows of the same bucket in earlier
    tasks.
    """
    order = [F.col(bucket).asc(), *order]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_task", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()))
    spans = tagged.groupBy(bucket, "_task").agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(bucket).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    positioned = join_sized(tagged, offsets.select(bucket, "_task", "_first", "_before"), [bucket, "_task"])
    return positioned.withColumn("position", F.col("_before") + F.col("_id") - F.col("_first") + 1).drop(
        "_task", "_id", "_first", "_before")


def sort_with_positions(kept: DataFrame, bucket: str = "decade") -> DataFrame:
    """Every kept row with its gap-free ``position`` within its bucket, in rank order."""
    scored = kept.withColumn("_score", ranking_score(F.col("npmi")))
    placed = number_in_order(scored, bucket, [F.col("_score").desc(), F.col("w1").asc(), F.col("w2").asc()])
    return placed.withColumn("position", F.col("position").cast("int")).drop("_score")
