"""Communities of closely linked words: the likely topics of a decade's collocations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colloq.operators import selection as SEL
from colloq.params import Thresholds
from colloq.plans.corpus import Corpus
from colloq.plans.graph import connected_components
from colloq.session import join_sized, materialize

SLICES = 1_000  # parts by which the communities that want to join one are let in
MOVES = 4  # times that half of the words may change their community


def _numbers(words: DataFrame) -> DataFrame:
    """(name, word): a number for each distinct ``name`` of ``words``, in alphabetical order.

    Links between numbers take little room. The last digits are drawn from the
    name: its slice, and whether it may move in each turn.
    """
    turns = sum(F.pmod(F.xxhash64("name", F.lit(turn)), F.lit(2)) * 2**turn for turn in range(MOVES))
    placed = SEL.number_in_order(words.select(F.lit(0).alias("all"), "name").distinct(), "all", [F.col("name").asc()])
    return materialize(placed.select(
        "name", ((F.col("position") * SLICES + F.pmod(F.xxhash64("name"), F.lit(SLICES))) * 2**MOVES + turns).alias("word")))


def _moves(best: DataFrame, group: str) -> DataFrame:
    """(group, a, into): the communities that join another one in this round.

    ``best`` has the neighbor with which each community gains most. Two that
    choose each other merge. Others that chose the larger of the two join as
    well, as long as those let in before them leave at least nine tenths of their gain.
    """
    back = best.select(group, F.col("a").alias("b"), F.col("b").alias("a"))
    pairs = materialize(
        best.join(back, [group, "a", "b"]).where("db > da or (db = da and b > a)")
        .select(group, F.col("a").alias("first"), "b", F.col("da").alias("before")))
    others = materialize(
        best.join(pairs, [group, "b"]).where("a <> first").withColumn("slice", F.expr(f"a div {2**MOVES} % {SLICES}")))
    so_far = Window.partitionBy(group, "b").orderBy("slice")  # at most SLICES rows each
    let_in = others.groupBy(group, "b", "slice").agg(F.sum("da").alias("ahead")).withColumn("ahead", F.sum("ahead").over(so_far))
    joined = others.join(let_in, [group, "b", "slice"]).where("gain >= 10 * da * (before + ahead - da)")
    return materialize(pairs.select(group, F.col("first").alias("a"), F.col("b").alias("into"))
                       .union(joined.select(group, "a", F.col("b").alias("into"))))


def _degrees(near: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """(group, c, degree): the link ends of each community."""
    return members.join(near.groupBy(group, "word").agg(F.count(F.lit(1)).alias("d")), [group, "word"]).groupBy(
        group, "c").agg(F.sum("d").alias("degree"))


def _links(near: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """(group, word, c, other, links): each word's links by the community they lead to."""
    there = members.select(group, F.col("word").alias("neighbor"), F.col("c").alias("other"))
    return (near.join(there, [group, "neighbor"]).groupBy(group, "word", "other").agg(F.count(F.lit(1)).alias("links"))
            .join(members, [group, "word"]))


def _merge(links: DataFrame, degrees: DataFrame, ends: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """``members`` after all mergers of communities that raise modularity.

    ``links`` has a row (a, b, links) for linked communities, a below b, and
    ``degrees`` (c, degree) the link ends of each. A round joins each side of the
    links once, with the community that it is in now and that one's degree.
    """
    now = materialize(degrees.select(group, "c", F.col("c").alias("into"), "degree"))
    while True:
        for side in "ab":
            links = links.withColumnRenamed(side, "c").join(now, [group, "c"]).drop("c").withColumnsRenamed({"into": side, "degree": f"d{side}"})
        ordered = [F.expr(f"if(a < b, {x}, {y}) as {x}") for x, y in (("a", "b"), ("da", "db"))]
        ordered += [F.expr(f"if(a < b, {y}, {x}) as {y}") for x, y in (("a", "b"), ("da", "db"))]
        links = materialize(links.where("a <> b").select(group, *ordered, "links").groupBy(group, "a", "b").agg(
            F.sum("links").alias("links"), F.max("da").alias("da"), F.max("db").alias("db")))
        gains = join_sized(links, ends, group).withColumn("gain", F.expr("ends * links - da * db")).where("gain > 0")
        edge = lambda a, b: F.struct(F.col(a).alias("a"), F.struct(
            "gain", F.col("a").alias("low"), F.col("b").alias("high"), F.col(b).alias("b"), F.col(f"d{a}").alias("da"), F.col(f"d{b}").alias("db")).alias("e"))
        best = materialize(gains.select(group, F.inline(F.array(edge("a", "b"), edge("b", "a")))).groupBy(group, "a").agg(F.max("e").alias("e"))
                           .select(group, "a", "e.gain", "e.b", "e.da", "e.db"))
        if best.isEmpty():
            return members
        to = _moves(best, group).withColumnsRenamed({"a": "c", "into": "to"})
        members = materialize(members.join(to, [group, "c"], "left").select(group, "word", F.coalesce("to", "c").alias("c")))
        now = now.where("c = into").drop("into").join(to, [group, "c"], "left").withColumn("into", F.coalesce("to", "c")).drop("to")
        sums = now.groupBy(group, "into").agg(F.sum("degree").alias("degree"))
        moved = materialize(now.drop("degree").join(sums, [group, "into"]).select(group, "c", "into", "degree"))
        links, now = links.drop("da", "db"), moved


def _settle(near: DataFrame, ends: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """``members`` after words moved to the community that suits them best.

    Half of the words choose at a time; a group keeps its moves only if they
    raised its modularity. A community may fall apart, so its parts are returned.
    """
    own = materialize(near.groupBy(group, "word").agg(F.count(F.lit(1)).alias("d")))

    def quality(ways: DataFrame, degrees: DataFrame) -> DataFrame:
        inside = ways.where("c = other").groupBy(group).agg(F.sum("links").alias("inside"))
        spread = degrees.groupBy(group).agg(F.sum(F.col("degree") * F.col("degree")).alias("spread"))
        return spread.join(inside, group, "left").join(ends, group).select(
            group, F.expr("ends * coalesce(inside, 0) - spread").alias("quality"))

    old = members
    for turn in range(MOVES + 1):
        ways = materialize(_links(near, members, group))
        degrees = materialize(_degrees(near, members, group))
        if turn == 0:
            before = quality(ways, degrees).withColumnRenamed("quality", "before")
        if turn == MOVES:
            break
        worth = F.expr("ends * links - d * (degree - if(c = other, d, 0))")
        offers = (
            join_sized(ways.join(own, [group, "word"]).join(degrees.withColumnRenamed("c", "other"), [group, "other"]), ends, group)
            .where(F.expr(f"word div {2**turn} % 2 = 0"))
            .groupBy(group, "word", "c", "d").agg(
                F.max(F.when(F.col("c") == F.col("other"), worth)).alias("stay"),
                F.max(F.when(F.col("c") != F.col("other"), F.struct(worth.alias("worth"), F.col("other").alias("into")))).alias("best"))
            .join(degrees, [group, "c"]).where("best.worth > coalesce(stay, -d * (degree - d))").select(group, "word", "best.into"))
        members = materialize(members.join(offers, [group, "word"], "left").select(group, "word", F.coalesce("into", "c").alias("c")))
    better = quality(ways, degrees).join(before, group).where("quality > before").select(group, F.lit(True).alias("better"))
    members = materialize(join_sized(old.join(members.withColumnRenamed("c", "new"), [group, "word"]), better, group, "left")
                          .select(group, "word", F.expr("if(better, new, c)").alias("c")))
    there = members.select(group, F.col("word").alias("neighbor"), F.col("c").alias("other"))
    inner = (near.join(members, [group, "word"]).join(there, [group, "neighbor"]).where("c = other")
             .select(group, F.col("word").alias("src"), F.col("neighbor").alias("dst")))
    parts = connected_components(inner, group).withColumnRenamed("node", "word")
    return materialize(members.join(parts, [group, "word"], "left").select(group, "word", F.coalesce("component", "word").alias("c")))


def link_communities(pairs: DataFrame, group: str = "decade") -> DataFrame:
    """(group, word, community, community_size) for the words of ``pairs`` (group, w1, w2).

    Two different words are linked once, whichever comes first. Communities grow
    by mergers that raise modularity, many of them in each round; then words
    move to the community that suits them best, and mergers go on until none of
    two communities would raise modularity. Each community is connected and
    bears the name of its smallest word. A word that pairs only with itself
    stays alone. All comparisons are between integers, so the order of the rows
    has no effect.
    """
    names = _numbers(pairs.select(F.explode(F.array("w1", "w2")).alias("name")))
    numbered = pairs.select(group, "w1", "w2")
    for side in ("w1", "w2"):
        numbered = join_sized(numbered, names.withColumnRenamed("name", side), side).drop(side).withColumnRenamed("word", f"_{side}")
    numbered = materialize(numbered.select(group, F.least("_w1", "_w2").alias("a"), F.greatest("_w1", "_w2").alias("b")).distinct())
    single = numbered.where("a <> b")
    near = materialize(single.select(group, F.inline(F.array(*[
        F.struct(F.col(x).alias("word"), F.col(y).alias("neighbor")) for x, y in ("ab", "ba")]))))
    ends = materialize(near.groupBy(group).agg(F.count(F.lit(1)).alias("ends")))  # twice the links of a group
    words = materialize(numbered.select(group, F.explode(F.array("a", "b")).alias("word")).distinct().withColumn("c", F.col("word")))
    members = _merge(single.withColumn("links", F.lit(1).cast("bigint")), _degrees(near, words, group), ends, words, group)
    members = _settle(near, ends, members, group)
    between = _links(near, members, group).where("c < other").groupBy(group, F.col("c").alias("a"), F.col("other").alias("b"))
    members = _merge(between.agg(F.sum("links").alias("links")), _degrees(near, members, group), ends, members, group)
    sizes = members.groupBy(group, "c").agg(F.min("word").alias("first"), F.count(F.lit(1)).alias("community_size"))
    found = members.join(materialize(sizes), [group, "c"]).select(group, "word", "first", "community_size")
    found = join_sized(found, names, "word").drop("word").withColumnRenamed("name", "_word")
    return join_sized(found, names.select(F.col("word").alias("first"), F.col("name").alias("community")), "first").select(
        group, F.col("_word").alias("word"), "community", "community_size")


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's words by the community that their kept collocations place them in."""
    return link_communities(SEL.filter_collocations(Corpus(spark, data_dir).scored, Thresholds()))
