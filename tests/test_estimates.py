"""Queries without a fixed result, checked against exact counts, rank bounds,
direct recomputation or held-out accuracy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from colloq.plans import judgments, stages
from colloq.plans.corpus import Corpus
from helpers import data_root


def folders():
    root = data_root()
    found = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        found.append(f"{root}/odd")
    return found


def test_quality_model_learns_a_held_out_rule(spark):
    folder = f"{data_root()}/sf0.001"
    features = judgments.quality_features(Corpus(spark, folder).scored)
    # Made-up labels for the test: a pair is "good" when its score is high and it was seen twice or more.
    labeled = features.withColumn("label", ((F.col("npmi") > 0.7) & (F.col("c12") >= 2)).cast("double"))
    train, held_out = labeled.randomSplit([0.7, 0.3], seed=7)
    model = judgments.fit_quality_model(train)
    scored = judgments.score_quality(model, held_out).join(held_out.select("decade", "w1", "w2", "label"),
                                                           ["decade", "w1", "w2"]).toPandas()
    accuracy = ((scored.predicted_good.astype(float)) == scored.label).mean()
    majority = max(scored.label.mean(), 1 - scored.label.mean())
    assert accuracy >= max(0.85, majority)
    assert scored.p_good.between(0, 1).all()


def test_quality_model_scores_every_scored_pair(spark):
    folder = f"{data_root()}/sf0.001"
    out = judgments.collocation_quality_model(spark, folder)
    scored = stages.pair_npmi(spark, folder).where(F.col("npmi").isNotNull())
    assert out.count() == scored.count()
