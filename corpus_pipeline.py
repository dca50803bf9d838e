"""From raw documents to token ids for training.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns token ids. ``run`` stores every stage's
result, so a later failure does not repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm import bpe, contamination, jaccard, quality, secrets
from colloq.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, quality.trusted_documents(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking secrets in the texts; n_chars follows."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (doc_id, n_tokens, ids)."""
    return bpe.encode_documents(docs, bpe.rank_file()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the ``documents`` table in ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
