"""Human judgments of word pairs as an evaluation set for the scoring.

Verdicts are reduced to one majority verdict per judged pair and decade, then
set beside the corpus counts and scores: how precise the top lists are, which
absolute floor best separates good from bad pairs, and a classifier learned
from the verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colloq.functions.text import EDGE_SPACE
from colloq.operators import selection as SEL
from colloq.operators.scores import bucket_npmi_sums
from colloq.params import DEFAULT_MAX_NPMI, DEFAULT_REL_MIN_NPMI, Thresholds
from colloq.plans import duckdb_sql as Q
from colloq.plans.collocations import select_top
from colloq.plans.corpus import Corpus
from colloq.session import join_sized

K = ["decade", "w1", "w2"]


def consensus(judgments: DataFrame) -> DataFrame:
    """One majority verdict per (decade, w1, w2).

    Rows with equal ``judgment_id`` count once; verdicts are trimmed and
    lowercased and only ``good`` and ``bad`` count. Equal votes give ``tie``.
    """
    votes = judgments.dropDuplicates(["judgment_id"]).select(
        *K, F.lower(F.regexp_replace(F.col("verdict"), EDGE_SPACE, "")).alias("v")
    ).where(F.col("v").isin("good", "bad"))
    tallied = votes.groupBy(*K).agg(
        F.sum(F.when(F.col("v") == "good", 1).otherwise(0)).cast("bigint").alias("good_votes"),
        F.sum(F.when(F.col("v") == "bad", 1).otherwise(0)).cast("bigint").alias("bad_votes"),
    )
    return tallied.withColumn(
        "verdict",
        F.when(F.col("good_votes") > F.col("bad_votes"), "good")
        .when(F.col("good_votes") < F.col("bad_votes"), "bad")
        .otherwise("tie"),
    )


def judgment_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return consensus(Corpus(spark, data_dir).judgments())


def _judged_scores(corpus: Corpus) -> DataFrame:
    verdicts = consensus(corpus.judgments()).select(*K, "verdict")
    scored = corpus.scored
    kept = SEL.filter_collocations(scored, Thresholds()).select(*K, F.lit(True).alias("kept"))
    top = select_top(scored).select(*K, F.lit(True).alias("in_top"))
    out = (
        verdicts.join(scored.select(*K, "c12", "npmi"), K, "left")
        .join(kept, K, "left")
        .join(top, K, "left")
    )
    return out.select(
        *K, "verdict", "c12", "npmi",
        F.coalesce(F.col("kept"), F.lit(False)).alias("kept"),
        F.coalesce(F.col("in_top"), F.lit(False)).alias("in_top"),
    )


def judged_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consensus row with its corpus counts, score, and whether the job
    keeps it and ranks it among the top ten."""
    return _judged_scores(Corpus(spark, data_dir))


def judged_pair_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decade with a top list: how many top pairs judges call good."""
    corpus = Corpus(spark, data_dir)
    top = select_top(corpus.scored).select(*K)
    verdicts = consensus(corpus.judgments()).select(*K, "verdict")
    joined = top.join(verdicts, K, "left")
    judged = F.col("verdict").isin("good", "bad")
    out = joined.groupBy("decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("top_rows"),
        F.sum(F.when(judged, 1).otherwise(0)).cast("bigint").alias("judged"),
        F.sum(F.when(F.col("verdict") == "good", 1).otherwise(0)).cast("bigint").alias("good"),
    )
    return out.withColumn("precision", F.when(F.col("judged") > 0, F.col("good") / F.col("judged")))


def npmi_floor_from_judgments(spark: SparkSession, data_dir: str, steps: int = 100) -> DataFrame:
    """The absolute NPMI floor that best separates pairs judged good from bad."""
    corpus = Corpus(spark, data_dir)
    judged = _judged_scores(corpus).where(F.col("verdict").isin("good", "bad") & F.col("npmi").isNotNull())
    sums = bucket_npmi_sums(corpus.scored)
    labels = join_sized(judged, sums, "decade", "left").select(
        "npmi", "npmi_sum", (F.col("verdict") == "good").alias("is_good")
    )
    return sweep_floors(labels, steps)


def sweep_floors(labels: DataFrame, steps: int = 100, max_npmi: float = DEFAULT_MAX_NPMI,
                 rel_min_npmi: float = DEFAULT_REL_MIN_NPMI) -> DataFrame:
    """(min_npmi, predicted, true_good, precision, recall, f1, best) of the keep
    rule at each floor t = k / steps, k = 0 .. steps - 1.

    ``labels`` holds (npmi, npmi_sum, is_good). Rather than pairing every label
    with every floor, each label is reduced to the largest floor index that
    still predicts it good (-1 for none); a cumulative sum over that histogram
    of at most ``steps + 1`` rows gives the counts at every floor.
    """
    step = F.lit(float(steps))
    npmi = F.col("npmi")
    k0 = F.greatest(F.lit(-1), F.least(F.lit(steps - 1), F.floor(npmi * step).cast("int")))
    k1 = F.when((k0 >= 0) & (k0.cast("double") / step > npmi), k0 - 1).otherwise(k0)
    k2 = F.when((k1 + 1 <= steps - 1) & ((k1 + 1).cast("double") / step <= npmi), k1 + 1).otherwise(k1)
    below_ceiling = npmi < F.lit(max_npmi)
    relative = F.coalesce(npmi >= F.lit(rel_min_npmi) * F.col("npmi_sum"), F.lit(False))
    last = F.when(~below_ceiling, F.lit(-1)).when(relative, F.lit(steps - 1)).otherwise(k2)

    hist = labels.select(last.alias("k"), "is_good").groupBy("k").agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum(F.when(F.col("is_good"), 1).otherwise(0)).alias("goods"),
    )
    # Floor indexes -1 .. steps - 1; windows over this grid are bounded by steps + 1 rows.
    grid = labels.sparkSession.range(-1, steps).select(F.col("id").cast("int").alias("k"))
    by_floor = Window.orderBy(F.col("k").desc())
    at_or_above = by_floor.rowsBetween(Window.unboundedPreceding, 0)
    whole = by_floor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = grid.join(hist, "k", "left").select(
        "k",
        F.sum(F.coalesce("labels", F.lit(0))).over(at_or_above).cast("bigint").alias("predicted"),
        F.sum(F.coalesce("goods", F.lit(0))).over(at_or_above).cast("bigint").alias("true_good"),
        F.sum(F.coalesce("goods", F.lit(0))).over(whole).cast("bigint").alias("labeled_good"),
    ).where(F.col("k") >= 0)
    precision = F.when(F.col("predicted") > 0, F.col("true_good") / F.col("predicted"))
    recall = F.when(F.col("labeled_good") > 0, F.col("true_good") / F.col("labeled_good"))
    rated = counted.select(
        "k", (F.col("k").cast("double") / step).alias("min_npmi"), "predicted", "true_good",
        precision.alias("precision"), recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    rated = rated.withColumn("f1", F.when(p + r > 0, 2 * p * r / (p + r)))
    best_first = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("k").asc())
    return rated.select(
        "min_npmi", "predicted", "true_good", "precision", "recall", "f1",
        ((F.row_number().over(best_first) == 1) & F.col("f1").isNotNull()).alias("best"),
    )


QUALITY_FEATURES = ["log_c12", "log_c1", "log_c2", "log_n", "pmi", "npmi"]


def quality_features(scored: DataFrame) -> DataFrame:
    """Scored pairs with the model's features: log counts, PMI and NPMI."""
    return scored.where(F.col("npmi").isNotNull()).select(
        *K, "c12", "npmi", "pmi",
        F.log1p("c12").alias("log_c12"), F.log1p("c1").alias("log_c1"),
        F.log1p("c2").alias("log_c2"), F.log1p("n").alias("log_n"),
    )


def fit_quality_model(labeled: DataFrame):
    """Fit a logistic model of ``label`` (1.0 good, 0.0 bad) on the features of
    ``quality_features``; returns a fitted pipeline."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    stages = [
        VectorAssembler(inputCols=QUALITY_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(labeled)


def score_quality(model, features: DataFrame) -> DataFrame:
    """``p_good`` and ``predicted_good`` for every row of ``features``; the
    fitted model is applied as a distributed projection."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        *K, "c12", "npmi",
        F.get(vector_to_array(F.col("probability")), 1).alias("p_good"),
        (F.col("prediction") == 1.0).alias("predicted_good"),
    )


def collocation_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from judge verdicts a classifier of good collocations and score
    every scored pair with it.

    Training rows are pairs with a good or bad consensus and a score. Returns
    (decade, w1, w2, c12, npmi, p_good, predicted_good, verdict).
    """
    corpus = Corpus(spark, data_dir)
    features = quality_features(corpus.scored)
    verdicts = consensus(corpus.judgments()).where(F.col("verdict").isin("good", "bad")).select(*K, "verdict")
    labeled = features.join(verdicts, K).withColumn("label", (F.col("verdict") == "good").cast("double"))
    model = fit_quality_model(labeled)
    return score_quality(model, features).join(verdicts, K, "left")


# -- DuckDB statements ------------------------------------------------------

_CONSENSUS = f"""
judged AS (
  SELECT * FROM pair_judgments QUALIFY row_number() OVER (PARTITION BY judgment_id) = 1),
votes AS (
  SELECT decade, w1, w2, lower(regexp_replace(verdict, '{EDGE_SPACE}', '', 'g')) AS v FROM judged),
consensus AS (
  SELECT decade, w1, w2,
         CAST(count(*) FILTER (WHERE v = 'good') AS BIGINT) AS good_votes,
         CAST(count(*) FILTER (WHERE v = 'bad') AS BIGINT) AS bad_votes,
         CASE WHEN count(*) FILTER (WHERE v = 'good') > count(*) FILTER (WHERE v = 'bad') THEN 'good'
              WHEN count(*) FILTER (WHERE v = 'good') < count(*) FILTER (WHERE v = 'bad') THEN 'bad'
              ELSE 'tie' END AS verdict
  FROM votes WHERE v IN ('good', 'bad') GROUP BY decade, w1, w2)"""

_TOP = f"""
top AS (
  SELECT decade, w1, w2 FROM (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS pos
    FROM summed WHERE {Q.keep_sql()}) WHERE pos <= 10),
judged_scores AS (
  SELECT c.decade, c.w1, c.w2, c.verdict, s.c12, s.npmi, s.npmi_sum,
         coalesce(s.npmi < 0.99999 AND (s.npmi >= 0.5 OR s.npmi >= 0.2 * s.npmi_sum), false) AS kept,
         t.w1 IS NOT NULL AS in_top
  FROM consensus c
  LEFT JOIN summed s ON s.decade = c.decade AND s.w1 = c.w1 AND s.w2 = c.w2
  LEFT JOIN top t ON t.decade = c.decade AND t.w1 = c.w1 AND t.w2 = c.w2)"""

JUDGMENT_CONSENSUS_SQL = Q.statement(_CONSENSUS, "SELECT * FROM consensus")

JUDGED_PAIR_SCORES_SQL = Q.statement(Q.SCORED_CTE + "," + _CONSENSUS + "," + _TOP, """
SELECT decade, w1, w2, verdict, c12, npmi, kept, in_top FROM judged_scores""")

JUDGED_PAIR_PRECISION_SQL = Q.statement(Q.SCORED_CTE + "," + _CONSENSUS + "," + _TOP, """
SELECT decade, top_rows, judged, good, CASE WHEN judged > 0 THEN good / judged END AS precision FROM (
  SELECT t.decade, count(*) AS top_rows,
         count(*) FILTER (WHERE c.verdict IN ('good', 'bad')) AS judged,
         count(*) FILTER (WHERE c.verdict = 'good') AS good
  FROM top t LEFT JOIN consensus c ON c.decade = t.decade AND c.w1 = t.w1 AND c.w2 = t.w2
  GROUP BY t.decade)""")

NPMI_FLOOR_FROM_JUDGMENTS_SQL = Q.statement(Q.SCORED_CTE + "," + _CONSENSUS + "," + _TOP, """
labels AS (SELECT * FROM judged_scores WHERE verdict IN ('good', 'bad') AND npmi IS NOT NULL),
floors AS (SELECT CAST(range AS DOUBLE) / 100 AS t FROM range(0, 100)),
rated AS (
  SELECT f.t AS min_npmi,
         count(l.npmi) FILTER (WHERE l.npmi < 0.99999 AND (l.npmi >= f.t OR l.npmi >= 0.2 * l.npmi_sum)) AS predicted,
         count(l.npmi) FILTER (WHERE l.npmi < 0.99999 AND (l.npmi >= f.t OR l.npmi >= 0.2 * l.npmi_sum)
                               AND l.verdict = 'good') AS true_good,
         (SELECT count(*) FROM labels WHERE verdict = 'good') AS labeled_good
  FROM floors f LEFT JOIN labels l ON true GROUP BY f.t),
pr AS (
  SELECT min_npmi, predicted, true_good,
         CASE WHEN predicted > 0 THEN true_good / predicted END AS precision,
         CASE WHEN labeled_good > 0 THEN true_good / labeled_good END AS recall
  FROM rated),
f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
SELECT min_npmi, CAST(predicted AS BIGINT) AS predicted, CAST(true_good AS BIGINT) AS true_good,
       precision, recall, f1,
       coalesce(row_number() OVER (ORDER BY f1 DESC NULLS LAST, min_npmi) = 1 AND f1 IS NOT NULL, false) AS best
FROM f""")
