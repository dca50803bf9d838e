"""Readers for the corpus, the stop list, free text and judge verdicts.

Every reader fixes its schema up front; nothing is inferred. Parquet scans
project only the columns a job uses, so column pruning reaches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A raw n-gram record as delivered: its key in the shard file, the record text
# ``ngram TAB year TAB match_count TAB ...``, the shard file and the delivery time.
RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

STOP_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

JUDGMENT_SCHEMA = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("decade", T.IntegerType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("judge", T.StringType()),
    T.StructField("judged_at", T.TimestampType()),
])

RUN_REQUEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("min_npmi", T.DoubleType()),
    T.StructField("rel_min_npmi", T.DoubleType()),
    T.StructField("max_npmi", T.DoubleType()),
    T.StructField("sample_rate", T.DoubleType()),
    T.StructField("top_n", T.IntegerType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that came out as fewer partitions than the cluster
    has cores (a single large row group cannot be split). A no-op at scale."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < cores else df


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw n-gram records stored as Parquet with ``RAW_RECORD_SCHEMA``."""
    return spread(read_table(spark, path, RAW_RECORD_SCHEMA))


def read_stop_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, STOP_LINE_SCHEMA)


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, TEXT_LINE_SCHEMA))


def read_judgments(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, JUDGMENT_SCHEMA)


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, RUN_REQUEST_SCHEMA)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spread(read_table(spark, path, DOCUMENT_SCHEMA))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain UTF-8 text files, one row per line, as column ``value``.

    Lines split at LF, CR LF or CR; the separator is not kept.
    """
    return spark.read.text(path)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The stop list of a UTF-8 text file, one word per line, as a clean set
    ``(word)``: byte-order mark and edge white space removed, blank lines
    ignored, case kept."""
    from colloq.operators.records import load_stop_words

    return load_stop_words(read_text_lines(spark, path), column="value")


def read_ngram_sequencefile(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """A ``SequenceFile<LongWritable, Text>`` corpus as ``(record_id, value)``.

    There is no DataFrame source for SequenceFiles, so rows cross through the
    Python workers once; convert the corpus to Parquet once and read that.
    """
    sc = spark.sparkContext
    rdd = sc.sequenceFile(
        path,
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        minSplits=min_partitions,
    )
    schema = T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ])
    return spark.createDataFrame(rdd, schema)
