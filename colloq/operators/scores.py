"""Scoring operators: PMI, NPMI and the per-bucket NPMI sum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloq.functions import scoring as S


def with_pmi(counts: DataFrame) -> DataFrame:
    """Add ``p12 = c12 / n`` and ``pmi`` in natural logs."""
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    return counts.withColumn("p12", S.joint_probability(c12, n)).withColumn("pmi", S.pmi(c12, c1, c2, n))


def with_npmi(counts: DataFrame) -> DataFrame:
    """Add ``npmi = -pmi / ln(p12)``; NULL where undefined."""
    if "pmi" not in counts.columns:
        counts = with_pmi(counts)
    return counts.withColumn("npmi", S.npmi(F.col("pmi"), F.col("p12")))


def bucket_npmi_sums(scored: DataFrame, bucket: str = "decade") -> DataFrame:
    """S: the unweighted sum of non-null npmi over every scored pair of a
    bucket, negative scores and scores at the ceiling included; NULL when the
    bucket has no score. Each bucket's sum is its own."""
    return scored.groupBy(bucket).agg(F.sum("npmi").alias("npmi_sum"))
