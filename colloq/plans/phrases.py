"""Phrases of any length that recur in free text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.functions.text import words
from colloq.plans.corpus import Corpus
from colloq.session import join_sized, materialize

LEAST_OCCURRENCES = 10


def _name(*parts: Column) -> Column:
    """A 128-bit name for a phrase, made of the names of its parts."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *parts).alias("b"))


def _longer(lines: DataFrame, span: int) -> DataFrame:
    """Every phrase of span + 1 to 2 * span words that starts and ends with a frequent one of ``span`` words.

    ``lines`` has line, marks (the names of its words) and starts, the places and
    names of its frequent phrases of ``span`` words in order. Two of them that
    overlap or touch name the phrase that they cover together.
    """
    starts, marks = F.col("starts"), F.col("marks")

    def after(first: Column, k: Column) -> Column:
        reached = F.filter(F.slice(starts, k + 2, span), lambda s: s["at"] <= first["at"] + span)
        return F.transform(reached, lambda s: F.struct(
            first["at"].alias("at"), (s["at"] - first["at"] + span).alias("words"), first["name"].alias("first"), s["name"].alias("last"),
            F.get(marks, first["at"] - 1).alias("before"), F.get(marks, s["at"] + span).alias("after")))

    found = lines.select("line", F.inline(F.flatten(F.transform(starts, after))))
    return found.select("line", "at", "words", _name(F.col("words"), F.col("first"), F.col("last")).alias("name"), "before", "after")


def _frequent(phrases: DataFrame, least: int) -> DataFrame:
    """Phrases that occur at least ``least`` times, with a place, and whether a longer one occurs as often."""
    def alike(side: str) -> Column:
        return (F.count(side) == F.count(F.lit(1))) & (F.min(side) == F.max(side))

    return phrases.groupBy("words", "name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min(F.struct("line", "at")).alias("place"),
        F.coalesce(alike("before") | alike("after"), F.lit(False)).alias("extended")).where(F.col("occurrences") >= least)


def recurring_phrases(lines: DataFrame, least: int = LEAST_OCCURRENCES) -> DataFrame:
    """Phrases of two or more neighboring words of a line (column value) that occur at least ``least`` times.

    A phrase is left out if one more word before or after it gives one that occurs
    as often. Lengths double: frequent phrases of n words name all phrases of up
    to 2n words, so long ones take few rounds, and a place is followed no further
    than the phrases that recur there. Returns (phrase, words, occurrences).
    """
    lines = materialize(lines.select(F.monotonically_increasing_id().alias("line"), words(F.col("value")).alias("text")))
    marks = lines.select("line", F.transform("text", lambda w: _name(w)).alias("marks"))
    places = marks.select("line", F.posexplode("marks").alias("at", "name"))
    frequent = places.groupBy("name").count().where(F.col("count") >= least).select("name")
    span, found = 1, []
    while True:
        starts = (
            join_sized(places.select("line", "at", "name"), frequent, "name", "left_semi")
            .groupBy("line").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("starts"))
            .where(F.size("starts") > 1))
        phrases = _longer(materialize(join_sized(marks, starts, "line")), span)
        found.append(materialize(_frequent(phrases, least)))
        span *= 2
        frequent = found[-1].where(F.col("words") == span).select("name")
        if frequent.isEmpty():
            break
        places = phrases.where(F.col("words") == span)
    chosen = reduce(DataFrame.union, found).where("not extended").select("place.line", "place.at", "words", "occurrences")
    return join_sized(lines, chosen, "line").select(
        F.array_join(F.slice("text", F.col("at") + 1, F.col("words")), " ").alias("phrase"), "words", "occurrences")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of any length that occur at least ten times in the text lines."""
    return recurring_phrases(Corpus(spark, data_dir).text_lines())
