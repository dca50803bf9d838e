"""Each stage of the collocation job as its own query over a corpus folder.

Every stage is a public function so a run can be inspected, stored or
re-entered at any point: records, stop list, pair counts, marginals, scores,
thresholds and ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.operators import counts as C
from colloq.operators import scores as S
from colloq.operators import selection as SEL
from colloq.params import Thresholds
from colloq.plans import duckdb_sql as Q
from colloq.plans.corpus import Corpus
from colloq.session import materialize, scratch_path
from colloq.sources.writers import write_tsv_per_bucket

K = ["decade", "w1", "w2"]
BIGRAM_COLUMNS = ["record_id", "source_file", "loaded_at", "decade", "w1", "w2", "match_count"]


def bigram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed two-word rows with their decade; malformed and other-length
    records are left out. One row per raw row."""
    return Corpus(spark, data_dir).bigrams().select(*BIGRAM_COLUMNS)


def stop_word_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean stop list: one row per distinct word."""
    return Corpus(spark, data_dir).stop_words()


def stop_word_free_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word rows in which neither word is a stop word, before counting."""
    return Corpus(spark, data_dir).clean().select(*BIGRAM_COLUMNS)


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).pairs.select(*K, "c12")


def decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.bucket_totals(Corpus(spark, data_dir).pairs)


def pair_and_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pair_and_bucket_counts(Corpus(spark, data_dir).pairs.select(*K, "c12"))


def first_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.first_word_counts(Corpus(spark, data_dir).pairs)


def second_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.second_word_counts(Corpus(spark, data_dir).pairs)


def pairs_with_first_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_first_word_count(Corpus(spark, data_dir).pairs.select(*K, "c12")).select(*K, "c12", "c1")


def pairs_with_second_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_second_word_count(Corpus(spark, data_dir).pairs.select(*K, "c12")).select(*K, "c12", "c2")


def pairs_with_decade_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_bucket_total(Corpus(spark, data_dir).pairs.select(*K, "c12")).select(*K, "c12", "n")


def pair_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.pair_count_join(Corpus(spark, data_dir).pairs)


def tagged_count_union(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = Corpus(spark, data_dir).pairs.select(*K, "c12")
    return C.union_tagged_counts(pairs, C.first_word_counts(pairs), C.second_word_counts(pairs))


def pair_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).scored.select(*K, "c12", "c1", "c2", "n", "p12", "pmi")


def pair_npmi(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).scored.select(*K, "c12", "c1", "c2", "n", "npmi")


def decade_npmi_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.bucket_npmi_sums(Corpus(spark, data_dir).scored)


def npmi_ceiling_filter(spark: SparkSession, data_dir: str, max_npmi: float = 0.99999) -> DataFrame:
    return SEL.filter_max_npmi(Corpus(spark, data_dir).scored, max_npmi).select(*K, "npmi")


def npmi_floor_filter(spark: SparkSession, data_dir: str, min_npmi: float = 0.5) -> DataFrame:
    return SEL.filter_min_npmi(Corpus(spark, data_dir).scored, min_npmi).select(*K, "npmi")


def npmi_relative_filter(spark: SparkSession, data_dir: str, rel_min_npmi: float = 2.5e-5) -> DataFrame:
    return SEL.filter_relative_npmi(Corpus(spark, data_dir).scored, rel_min_npmi).select(*K, "npmi")


def collocation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.filter_collocations(Corpus(spark, data_dir).scored, Thresholds()).select(*K, "npmi")


def sorted_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs with their gap-free position within the decade, also written as one text file per decade."""
    ordered = materialize(sort_collocations(Corpus(spark, data_dir).scored))
    write_sorted_collocations(ordered, scratch_path(spark, "sorted"))
    return ordered


def sort_collocations(scored: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """(decade, w1, w2, npmi, position) of the pairs that ``thresholds`` keep."""
    return SEL.sort_with_positions(SEL.filter_collocations(scored, thresholds).select(*K, "npmi")).select(*K, "npmi", "position")


def write_sorted_collocations(sorted_rows: DataFrame, path: str) -> None:
    """Write ``decade TAB w1 TAB w2 TAB npmi`` lines, each decade whole in one
    file and in position order. An existing folder is refused."""
    write_tsv_per_bucket(sorted_rows, path, K + ["npmi"], "decade", [F.col("position")])


# -- DuckDB statements ------------------------------------------------------

_BIGRAM_SELECT = "SELECT record_id, source_file, loaded_at, decade, w1, w2, match_count"

BIGRAM_RECORDS_SQL = Q.statement(Q.BIGRAMS_CTE, _BIGRAM_SELECT + " FROM bigrams")
STOP_WORD_LOAD_SQL = Q.statement(Q.STOP_CTE, "SELECT word FROM stop")
STOP_WORD_FREE_BIGRAMS_SQL = Q.statement(Q.SCORED_CTE, _BIGRAM_SELECT + " FROM clean")
PAIR_COUNTS_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12 FROM pairs")
DECADE_TOTALS_SQL = Q.statement(
    Q.SCORED_CTE, "SELECT decade, CAST(sum(c12) AS BIGINT) AS n FROM pairs GROUP BY decade")
PAIR_AND_DECADE_COUNTS_SQL = Q.statement(Q.SCORED_CTE, """
SELECT decade, w1, w2, false AS is_total, c12 AS total FROM pairs
UNION ALL
SELECT decade, NULL, NULL, true, CAST(sum(c12) AS BIGINT) FROM pairs GROUP BY decade""")
FIRST_WORD_COUNTS_SQL = Q.statement(
    Q.SCORED_CTE, "SELECT decade, w1, CAST(sum(c12) AS BIGINT) AS c1 FROM pairs GROUP BY decade, w1")
SECOND_WORD_COUNTS_SQL = Q.statement(
    Q.SCORED_CTE, "SELECT decade, w2, CAST(sum(c12) AS BIGINT) AS c2 FROM pairs GROUP BY decade, w2")
PAIRS_WITH_FIRST_WORD_COUNT_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, c1 FROM counts")
PAIRS_WITH_SECOND_WORD_COUNT_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, c2 FROM counts")
PAIRS_WITH_DECADE_TOTAL_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, n FROM counts")
PAIR_COUNT_JOIN_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, c1, c2 FROM counts")
TAGGED_COUNT_UNION_SQL = Q.statement(Q.SCORED_CTE, """
SELECT decade, w1, w2, 'BIGRAM_COUNT' AS tag, c12 AS value FROM counts
UNION ALL SELECT decade, w1, w2, 'W1_COUNT', c1 FROM counts
UNION ALL SELECT decade, w1, w2, 'W2_COUNT', c2 FROM counts""")
PAIR_PMI_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, c1, c2, n, p12, pmi FROM scored")
PAIR_NPMI_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, c12, c1, c2, n, npmi FROM scored")
DECADE_NPMI_SUMS_SQL = Q.statement(
    Q.SCORED_CTE, "SELECT decade, sum(npmi) AS npmi_sum FROM scored GROUP BY decade")
NPMI_CEILING_FILTER_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, npmi FROM scored WHERE npmi < 0.99999")
NPMI_FLOOR_FILTER_SQL = Q.statement(Q.SCORED_CTE, "SELECT decade, w1, w2, npmi FROM scored WHERE npmi >= 0.5")
NPMI_RELATIVE_FILTER_SQL = Q.statement(
    Q.SCORED_CTE, "SELECT decade, w1, w2, npmi FROM summed WHERE npmi >= 2.5e-5 * npmi_sum")
COLLOCATION_FILTER_SQL = Q.statement(
    Q.SCORED_CTE, f"SELECT decade, w1, w2, npmi FROM summed WHERE {Q.keep_sql()}")
SORTED_COLLOCATIONS_SQL = Q.statement(Q.SCORED_CTE, f"""
SELECT decade, w1, w2, npmi,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS INTEGER) AS position
FROM summed WHERE {Q.keep_sql()}""")
