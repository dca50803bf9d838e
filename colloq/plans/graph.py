"""Graphs of kept collocations: word clusters and multiword chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.operators import selection as SEL
from colloq.params import Thresholds
from colloq.plans.corpus import Corpus
from colloq.session import materialize


def connected_components(edges: DataFrame, group: str = "decade") -> DataFrame:
    """(group, node, component) where ``component`` is the smallest node of the
    node's connected component within its group.

    Each node points to its smallest neighbor, or to itself if it is smaller
    than all of them. Pointers are followed to their ends, nodes with the same
    end become one, and only links between different ends go on to the next
    round. So all links are joined once, and later rounds work on what is left.
    """
    rounds: list[DataFrame] = []
    links = materialize(edges.select(group, "src", "dst"))
    while not rounds or not links.isEmpty():
        both = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in (("src", "dst"), ("dst", "src"))])
        ends = materialize(links.select(group, F.inline(both)).groupBy(group, "node").agg(F.min("other").alias("end"))
                           .select(group, "node", F.least("node", "end").alias("end")))
        while True:
            further = ends.select(group, F.col("node").alias("end"), F.col("end").alias("next"))
            followed = materialize(ends.join(further, [group, "end"]).select(group, "node", F.col("next").alias("end"), F.expr("next <> end").alias("moved")))
            ends = followed.drop("moved")
            if followed.where("moved").isEmpty():
                break
        rounds.append(ends)
        for side in ("src", "dst"):  # few links are left for the second side
            links = links.join(ends.withColumnRenamed("node", side), [group, side]).drop(side).withColumnRenamed("end", side).distinct()
        links = materialize(links.where("src <> dst").select(group, "src", "dst"))

    found = rounds.pop()
    while rounds:
        later = found.select(group, F.col("node").alias("end"), F.col("end").alias("last"))
        found = materialize(rounds.pop().join(later, [group, "end"], "left").select(group, "node", F.coalesce("last", "end").alias("end")))
    return found.withColumnRenamed("end", "component")


def collocation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words linked by kept collocations, grouped into connected clusters per
    decade: (decade, word, component, component_size)."""
    kept = SEL.filter_collocations(Corpus(spark, data_dir).scored, Thresholds())
    edges = kept.select("decade", F.col("w1").alias("src"), F.col("w2").alias("dst"))
    comps = connected_components(edges)
    # Stored, so that the join can split a component that holds most of a decade's words.
    sizes = materialize(comps.groupBy("decade", "component").agg(F.count(F.lit(1)).alias("component_size")))
    return comps.join(sizes, ["decade", "component"]).select(
        "decade", F.col("node").alias("word"), "component", "component_size"
    )


def chain_phrases(kept: DataFrame, group: str = "decade") -> DataFrame:
    """Multiword expressions of any length, grown from kept pairs that share a word.

    Two words are linked if each is the other's strongest neighbor on that side
    (ties go to the later word), so a word has at most one link to either side
    and the links form separate chains. A ring is opened at its weakest link.
    The output therefore never exceeds the number of kept pairs.

    Returns (group, phrase, words, score, mean_npmi) for chains of three or more
    words: ``score`` is the weakest link's NPMI, mean_npmi the mean over links.
    """
    pairs = kept.where("w1 <> w2")
    after = pairs.groupBy(group, "w1").agg(F.max(F.struct("npmi", "w2")).alias("best")).select(group, "w1", "best.w2", "best.npmi")
    before = pairs.groupBy(group, "w2").agg(F.max(F.struct("npmi", "w1")).alias("best")).select(group, "best.w1", "w2")
    links = materialize(after.join(before, [group, "w1", "w2"]))
    chains = connected_components(links.select(group, F.col("w1").alias("src"), F.col("w2").alias("dst")), group)
    owned = materialize(links.join(chains.withColumnRenamed("node", "w1"), [group, "w1"]))
    rings = (
        owned.groupBy(group, "component").agg(F.count(F.lit(1)).alias("links"), F.min(F.struct("npmi", "w1"))["w1"].alias("w1"))
        .join(chains.groupBy(group, "component").agg(F.count(F.lit(1)).alias("members")), [group, "component"])
        .where("links = members"))
    links = materialize(owned.join(rings.select(group, "w1"), [group, "w1"], "left_anti"))

    # Each word's place is its number of predecessors; every round doubles the distance looked back.
    back = links.select(group, F.col("w2").alias("node"), F.col("w1").alias("back"), "npmi")
    places = materialize(
        chains.join(back, [group, "node"], "left")
        .withColumn("place", F.when(F.col("back").isNull(), 0).otherwise(1)))
    while not places.where("back is not null").isEmpty():
        earlier = places.select(group, F.col("node").alias("back"), F.col("back").alias("further"), F.col("place").alias("more"))
        places = materialize(places.join(earlier, [group, "back"], "left").select(
            group, "node", "component", F.col("further").alias("back"), "npmi",
            (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")))
    return (
        places.groupBy(group, "component").agg(
            F.sort_array(F.collect_list(F.struct("place", "node"))).alias("chain"),
            F.min("npmi").alias("score"), F.avg("npmi").alias("mean_npmi"))
        .where(F.size("chain") > 2)
        .select(group, F.array_join("chain.node", " ").alias("phrase"), F.size("chain").alias("words"), "score", "mean_npmi"))


def phrase_chaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiword expressions per decade chained from the kept collocations."""
    kept = SEL.filter_collocations(Corpus(spark, data_dir).scored, Thresholds())
    return chain_phrases(kept)
