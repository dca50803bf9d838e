"""The collocation job: the strongest word pairs of each bucket by NPMI.

    rows  = well-formed two-word records, neither word a stop word
    c12   = sum(match_count) per (bucket, w1, w2)     n  = sum(c12) per bucket
    c1    = sum(c12) per (bucket, w1)                 c2 = sum(c12) per (bucket, w2)
    npmi  = -(ln c12 + ln n - ln c1 - ln c2) / ln(c12 / n)
    S     = sum(npmi) per bucket over all scored pairs
    keep  = npmi < max_npmi AND (npmi >= min_npmi OR npmi >= rel_min_npmi * S)
    out   = the first top_n kept pairs per bucket by round(npmi, 9) desc, w1, w2

Plan shape: one scan and parse of the raw records, two broadcast anti joins
against the stop list, one partially aggregated shuffle into pair counts
(materialized), marginals as aggregates joined back (size-checked
broadcast, otherwise a skew-splittable shuffled join), scores materialized,
the bucket sum broadcast, and a ``WindowGroupLimit`` top-n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.operators import counts as C
from colloq.operators import records as R
from colloq.operators import scores as S
from colloq.operators import selection as SEL
from colloq.params import RunParams, Thresholds
from colloq.plans import duckdb_sql as Q
from colloq.plans.corpus import Corpus
from colloq.session import materialize

OUTPUT = ["w1", "w2", "npmi", "rank"]


def score_rows(clean: DataFrame, bucket: str = "decade") -> DataFrame:
    """Materialized scores of cleaned two-word rows bucketed by ``bucket``."""
    pairs = materialize(C.pair_counts(clean, bucket))
    return materialize(S.with_npmi(C.with_all_counts(pairs, bucket)))


def score_occurrences(clean: DataFrame, bucket: str = "decade") -> DataFrame:
    """The scores of ``score_rows`` for rows that rarely repeat a pair, such as the
    single occurrences of a text. Only the counts are stored."""
    counts = materialize(C.count_pairs_and_words(clean, bucket))
    return S.with_npmi(C.with_bucket_total(counts, bucket))


def select_top(scored: DataFrame, params: RunParams = RunParams(), bucket: str = "decade",
               extra_keep=None) -> DataFrame:
    """Apply the keep rule and cut the first ``top_n`` per bucket."""
    kept = SEL.filter_collocations(scored, params.thresholds, bucket)
    if extra_keep is not None:
        kept = kept.where(extra_keep)
    return SEL.top_n_per_bucket(kept, params.top_n, bucket)


def extract_collocations(raw: DataFrame, stop_lines: DataFrame, params: RunParams = RunParams(),
                         bucket: str = "decade") -> DataFrame:
    """The whole job from raw records and raw stop-list lines.

    Returns (bucket, w1, w2, npmi, rank).
    """
    params.validate()
    rows = R.bigram_rows(raw, params.sample_rate, params.seed)
    clean = R.drop_stop_words(rows, R.load_stop_words(stop_lines))
    scored = score_rows(clean, bucket)
    return select_top(scored, params, bucket).select(bucket, *OUTPUT)


# -- queries over a corpus folder ------------------------------------------

def collocations_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten strongest collocations of each decade at the default thresholds."""
    corpus = Corpus(spark, data_dir)
    return select_top(corpus.scored).select("decade", *OUTPUT)


def sampled_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job on a keyed half sample of the raw records, for cheap trial runs."""
    corpus = Corpus(spark, data_dir, sample_rate=0.5)
    return select_top(corpus.scored, RunParams(sample_rate=0.5)).select("decade", *OUTPUT)


def collocations_by_century(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with centuries in place of decades as the bucket."""
    corpus = Corpus(spark, data_dir, bucket="century")
    return select_top(corpus.scored, bucket="century").select("century", *OUTPUT)


def all_time_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 strongest collocations with all years pooled into one bucket."""
    corpus = Corpus(spark, data_dir, bucket="all_years")
    top = select_top(corpus.scored, RunParams(top_n=100), bucket="all_years")
    return top.select("w1", "w2", "c12", "npmi", "rank")


def collocations_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top collocations counting only pairs seen at least ten times. Rare pairs
    still enter every marginal, total and sum; the floor only removes them
    from selection."""
    corpus = Corpus(spark, data_dir)
    top = select_top(corpus.scored, extra_keep=F.col("c12") >= 10)
    return top.select("decade", "w1", "w2", "c12", "npmi", "rank")


def word_associates(spark: SparkSession, data_dir: str, word: str = "velmar", top_n: int = 20) -> DataFrame:
    """The strongest following words of one first word in each decade, with no
    threshold."""
    corpus = Corpus(spark, data_dir)
    scored = corpus.scored.where((F.col("w1") == word) & F.col("npmi").isNotNull())
    order = [F.round("npmi", 9).desc(), F.col("w2").asc()]
    top = SEL.top_n_per_bucket(scored, top_n, "decade", order)
    return top.select("decade", "w2", "c12", "npmi", "rank")


def top_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring pairs per decade with no threshold."""
    corpus = Corpus(spark, data_dir)
    scored = corpus.scored.where(F.col("npmi").isNotNull())
    return SEL.top_n_per_bucket(scored, 10).select("decade", *OUTPUT)


def top_collocations_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs whose competition rank is at most 10: ties at the cut stay."""
    corpus = Corpus(spark, data_dir)
    kept = SEL.filter_collocations(corpus.scored, Thresholds())
    return SEL.top_n_with_ties(kept, 10).select("decade", *OUTPUT)


# -- DuckDB statements of the same results ----------------------------------

def _top_sql(where: str = "", top_n: int = 10, select: str | None = None, keep: str | None = None) -> str:
    keep = keep or Q.keep_sql()
    select = select or "decade, w1, w2, npmi, CAST(pos AS INTEGER) AS rank"
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS pos
  FROM summed WHERE {keep} {where})
SELECT {select} FROM ranked WHERE pos <= {top_n}"""


COLLOCATIONS_BY_DECADE_SQL = Q.statement(Q.SCORED_CTE, _top_sql())

COLLOCATIONS_MIN_COUNT_SQL = Q.statement(Q.SCORED_CTE, _top_sql(
    where="AND c12 >= 10", select="decade, w1, w2, c12, npmi, CAST(pos AS INTEGER) AS rank"))

TOP_SCORED_PAIRS_SQL = Q.statement(Q.SCORED_CTE, _top_sql(keep="npmi IS NOT NULL"))

TOP_COLLOCATIONS_WITH_TIES_SQL = Q.statement(Q.SCORED_CTE, f"""
ranked AS (
  SELECT *, rank() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC) AS pos
  FROM summed WHERE {Q.keep_sql()})
SELECT decade, w1, w2, npmi, CAST(pos AS INTEGER) AS rank FROM ranked WHERE pos <= 10""")

WORD_ASSOCIATES_SQL = Q.statement(Q.SCORED_CTE, """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w2) AS pos
  FROM scored WHERE w1 = 'velmar' AND npmi IS NOT NULL)
SELECT decade, w2, c12, npmi, CAST(pos AS INTEGER) AS rank FROM ranked WHERE pos <= 20""")


def _rebucketed_sql(bucket_sql: str, top_n: int, select: str) -> str:
    """The scored statement with ``decade`` replaced by another bucket."""
    base = Q.SCORED_CTE.replace("CAST(floor(year / 10) * 10 AS INTEGER) AS decade", f"{bucket_sql} AS decade")
    return Q.statement(base, _top_sql(top_n=top_n, select=select))


COLLOCATIONS_BY_CENTURY_SQL = _rebucketed_sql(
    "CAST(floor(year / 100) * 100 AS INTEGER)", 10,
    "decade AS century, w1, w2, npmi, CAST(pos AS INTEGER) AS rank")

ALL_TIME_COLLOCATIONS_SQL = _rebucketed_sql(
    "0", 100, "w1, w2, c12, npmi, CAST(pos AS INTEGER) AS rank")

SAMPLED_COLLOCATIONS_SQL = Q.statement(Q.SCORED_CTE.replace(
    "WHERE reason IS NULL AND",
    "WHERE reason IS NULL AND CAST('0x' || substr(md5('42|' || ngram || '|' || CAST(year AS VARCHAR)), 1, 8) AS BIGINT)"
    " < 0.5 * 4294967296 AND",
), _top_sql())
