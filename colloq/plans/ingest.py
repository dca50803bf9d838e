"""Ingest raw shard records into a typed n-gram table and a quarantine table,
and report on shard deliveries.

Ingest is one scan and one write: every raw row is routed by its parse
outcome into ``outcome=typed/decade=<d>`` or ``outcome=quarantine``, so each
row lands in exactly one of the two tables and the corpus is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colloq.functions.records import decade_of
from colloq.operators import records as R
from colloq.plans import duckdb_sql as Q
from colloq.plans.corpus import Corpus
from colloq.session import scratch_path
from colloq.sources.writers import store_table

PROVENANCE = ["record_id", "source_file", "loaded_at"]
TYPED_COLUMNS = PROVENANCE + ["ngram", "year", "match_count", "decade"]
QUARANTINE_COLUMNS = PROVENANCE + ["value", "reason"]

INGEST_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("ngram", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("decade", T.IntegerType()),
])


def routed_records(raw: DataFrame) -> DataFrame:
    """Every raw row once, with ``outcome`` ``typed`` or ``quarantine``.

    Typed rows carry the parsed fields, quarantined rows the raw value and the
    first failed test. The token count is not tested here.
    """
    parsed = R.parse_ngram_records(raw, on_error="keep")
    ok = F.col("reason").isNull()
    return parsed.select(
        *PROVENANCE,
        F.when(ok, F.col("ngram")).alias("ngram"),
        F.when(ok, F.col("year")).alias("year"),
        F.when(ok, F.col("match_count")).alias("match_count"),
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(ok, decade_of(F.col("year"))).alias("decade"),
    )


def ingest_records(raw: DataFrame, path: str) -> None:
    """Write the typed table (partitioned by decade) and the quarantine table
    under ``path`` in one job. An existing folder is refused.

    Rows are rebalanced on (outcome, decade) before the write: small decades
    land in one file each, and a large one is split by size among tasks.
    """
    store_table(routed_records(raw).hint("rebalance", "outcome", "decade"), path, partition_by=["outcome", "decade"])


def _stored(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    """Rows of one outcome; no rows if no record had it."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).where(F.col("outcome") == outcome)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, "typed").select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path, "quarantine").select(*QUARANTINE_COLUMNS)


def _ingest(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "ingest")
    ingest_records(Corpus(spark, data_dir).raw(), path)
    return path


def ngram_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw records and return the typed table as stored."""
    return read_typed(spark, _ingest(spark, data_dir))


def malformed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw records and return the quarantine table as stored."""
    return read_quarantine(spark, _ingest(spark, data_dir))


def shard_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery (source_file, loaded_at): rows, exact repeats, malformed
    rows, and its number among the deliveries of its shard."""
    raw = Corpus(spark, data_dir).raw()
    parsed = R.parse_ngram_records(raw, on_error="keep")
    # Repeats are counted on a 128-bit fingerprint of (record_id, value), two
    # independent 64-bit hashes, so the shuffle carries 16 bytes per row
    # instead of the record text.
    fingerprint = [
        F.xxhash64("record_id", "value").alias("_h1"),
        F.xxhash64(F.lit("colloq"), "value", "record_id").alias("_h2"),
    ]
    per_record = parsed.select("source_file", "loaded_at", *fingerprint, "reason").groupBy(
        "source_file", "loaded_at", "_h1", "_h2"
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).alias("bad"),
    )
    per_delivery = per_record.groupBy("source_file", "loaded_at").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum("bad").cast("bigint").alias("malformed"),
    )
    order = Window.partitionBy("source_file").orderBy("loaded_at")
    return per_delivery.withColumn("delivery_no", F.row_number().over(order).cast("int")).withColumn(
        "redelivery", F.col("delivery_no") > 1
    )


# -- DuckDB statements ------------------------------------------------------

NGRAM_RECORD_INGEST_SQL = Q.statement(Q.PARSED_CTE, """
SELECT record_id, source_file, loaded_at, ngram, year, match_count,
       CAST(floor(year / 10) * 10 AS INTEGER) AS decade
FROM checked WHERE reason IS NULL""")

MALFORMED_RECORD_QUARANTINE_SQL = Q.statement(Q.PARSED_CTE, """
SELECT record_id, source_file, loaded_at, value, reason FROM checked WHERE reason IS NOT NULL""")

SHARD_DELIVERY_REPORT_SQL = Q.statement(Q.PARSED_CTE, """
SELECT source_file, loaded_at, rows, repeated_rows, malformed,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) AS INTEGER) AS delivery_no,
       row_number() OVER (PARTITION BY source_file ORDER BY loaded_at) > 1 AS redelivery
FROM (
  SELECT source_file, loaded_at, count(*) AS rows,
         count(*) - count(DISTINCT (record_id, value)) AS repeated_rows,
         CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS malformed
  FROM checked GROUP BY source_file, loaded_at)""")
