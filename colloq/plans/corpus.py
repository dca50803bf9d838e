"""The tables of a corpus folder and the cleaned, counted and scored stages
derived from them.

A folder holds ``ngram_lines``, ``stop_lines``, ``text_lines``,
``pair_judgments``, ``run_requests`` and ``documents`` as Parquet. The expensive
stages (pair counts, scores) are materialized once per ``Corpus`` object so
that every query built from it reuses them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.functions.records import bucket_floor
from colloq.operators import counts as C
from colloq.operators import records as R
from colloq.operators import scores as S
from colloq.params import DEFAULT_SEED
from colloq.session import materialize
from colloq.sources import readers


class Corpus:
    """Lazy access to a corpus folder and its derived stages for one bucket."""

    def __init__(self, spark: SparkSession, data_dir: str, bucket: str = "decade",
                 sample_rate: float = 1.0, seed: int = DEFAULT_SEED):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.bucket = bucket
        self.sample_rate = sample_rate
        self.seed = seed

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    # -- raw tables ---------------------------------------------------------
    def raw(self) -> DataFrame:
        return readers.read_raw_records(self.spark, self.path("ngram_lines"))

    def stop_lines(self) -> DataFrame:
        return readers.read_stop_lines(self.spark, self.path("stop_lines"))

    def text_lines(self) -> DataFrame:
        return readers.read_text_table(self.spark, self.path("text_lines"))

    def judgments(self) -> DataFrame:
        return readers.read_judgments(self.spark, self.path("pair_judgments"))

    def run_requests(self) -> DataFrame:
        return readers.read_run_requests(self.spark, self.path("run_requests"))

    def documents(self) -> DataFrame:
        return readers.read_documents(self.spark, self.path("documents"))

    # -- derived stages -----------------------------------------------------
    def stop_words(self) -> DataFrame:
        return R.load_stop_words(self.stop_lines())

    def bigrams(self) -> DataFrame:
        """Well-formed two-word rows, one per raw row (sampled when asked)."""
        rows = R.bigram_rows(self.raw(), self.sample_rate, self.seed)
        return self._bucketed(rows)

    def clean(self) -> DataFrame:
        """Two-word rows without stop words, before any counting."""
        return R.drop_stop_words(self.bigrams(), self.stop_words())

    @cached_property
    def pairs(self) -> DataFrame:
        """(bucket, w1, w2, c12, records), materialized."""
        return materialize(C.pair_counts(self.clean(), self.bucket, with_records=True))

    @cached_property
    def scored(self) -> DataFrame:
        """(bucket, w1, w2, c12, c1, c2, n, p12, pmi, npmi), materialized."""
        return materialize(S.with_npmi(C.with_all_counts(self.pairs, self.bucket)))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        if self.bucket == "decade":
            return rows
        if self.bucket == "century":
            return rows.withColumn("century", bucket_floor(F.col("year"), 100))
        return rows.withColumn(self.bucket, F.lit(0))
