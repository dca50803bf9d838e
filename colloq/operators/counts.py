"""Counting operators over cleaned two-word rows.

``bucket`` names the grouping level of every count: ``decade`` for the
standard job, ``century`` or a constant column for coarser runs. All sums are
64-bit. Aggregations run with map-side partial aggregation, so a hot pair or
hot word is combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloq.session import join_sized

PAIR = ["w1", "w2"]


def pair_counts(rows: DataFrame, bucket: str = "decade", with_records: bool = False) -> DataFrame:
    """c12: the sum of ``match_count`` per (bucket, w1, w2). Pairs are ordered.

    Rows without a bucket (a year so early that its decade fits no integer) are left out.

    With ``with_records`` the number of input rows per pair is kept as
    ``records`` in the same aggregation.
    """
    sums = [F.sum("match_count").cast("bigint").alias("c12")]
    if with_records:
        sums.append(F.count(F.lit(1)).cast("bigint").alias("records"))
    return rows.where(F.col(bucket).isNotNull()).groupBy(bucket, *PAIR).agg(*sums)


def bucket_totals(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """n: the sum of c12 per bucket, the total of kept two-word occurrences."""
    return pairs.groupBy(bucket).agg(F.sum("c12").cast("bigint").alias("n"))


def first_word_counts(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """c1: occurrences of a word in first position among kept pairs."""
    return pairs.groupBy(bucket, "w1").agg(F.sum("c12").cast("bigint").alias("c1"))


def second_word_counts(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """c2: occurrences of a word in second position among kept pairs."""
    return pairs.groupBy(bucket, "w2").agg(F.sum("c12").cast("bigint").alias("c2"))


def with_first_word_count(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """Each pair with its first word's c1.

    An aggregate joined back rather than a window: a join on a hot word can be
    split by adaptive skew handling, a window partition cannot.
    """
    return join_sized(pairs, first_word_counts(pairs, bucket), [bucket, "w1"])


def with_second_word_count(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """Each pair with its second word's c2."""
    return join_sized(pairs, second_word_counts(pairs, bucket), [bucket, "w2"])


def with_bucket_total(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """Each pair with its bucket's n; the totals are broadcast when proven small."""
    return join_sized(pairs, bucket_totals(pairs, bucket), bucket)


def join_counts(pairs: DataFrame, firsts: DataFrame, seconds: DataFrame,
                bucket: str = "decade") -> DataFrame:
    """(bucket, w1, w2, c12, c1, c2): inner joins, so no count is invented."""
    joined = join_sized(pairs, firsts, [bucket, "w1"])
    return join_sized(joined, seconds, [bucket, "w2"]).select(bucket, *PAIR, "c12", "c1", "c2")


def pair_count_join(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    return join_counts(pairs, first_word_counts(pairs, bucket), second_word_counts(pairs, bucket), bucket)


def with_all_counts(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """(bucket, w1, w2, c12, c1, c2, n): everything the scores need."""
    joined = pair_count_join(pairs, bucket)
    return join_sized(joined, bucket_totals(pairs, bucket), bucket).select(
        bucket, *PAIR, "c12", "c1", "c2", "n"
    )


def count_pairs_and_words(rows: DataFrame, bucket: str = "decade") -> DataFrame:
    """(bucket, w1, w2, c12, c1, c2) straight from cleaned two-word rows.

    Rows meet by first word, which gives both c12 and c1, and the counted pairs
    then meet by second word for c2. So the pairs are shuffled twice in all;
    counting them first and joining both word counts takes three times. Rows are
    not combined before the first shuffle, so this suits rows that rarely repeat
    a pair.
    """
    def word_total(word: str):
        return F.sum("c12").over(Window.partitionBy(bucket, word)).cast("bigint")

    pairs = pair_counts(rows.repartition(bucket, "w1"), bucket)
    return pairs.withColumn("c1", word_total("w1")).withColumn("c2", word_total("w2"))


def pair_and_bucket_counts(pairs: DataFrame, bucket: str = "decade") -> DataFrame:
    """Pair counts and bucket totals in one table, as the first stage stores
    them: total rows have NULL words and ``is_total`` true."""
    detail = pairs.select(bucket, *PAIR, F.lit(False).alias("is_total"), F.col("c12").alias("total"))
    totals = bucket_totals(pairs, bucket).select(
        bucket,
        F.lit(None).cast("string").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        F.lit(True).alias("is_total"),
        F.col("n").alias("total"),
    )
    return detail.unionByName(totals)


TAGS = ("BIGRAM_COUNT", "W1_COUNT", "W2_COUNT")


def tagged_counts(joined: DataFrame, bucket: str = "decade") -> DataFrame:
    """The three counts of each pair as a long table tagged by count kind."""
    return joined.select(
        bucket, *PAIR,
        F.expr("stack(3, 'BIGRAM_COUNT', c12, 'W1_COUNT', c1, 'W2_COUNT', c2) as (tag, value)"),
    )


def union_tagged_counts(pairs: DataFrame, firsts: DataFrame, seconds: DataFrame,
                        bucket: str = "decade") -> DataFrame:
    """UNION ALL of pair counts, first-word counts and second-word counts, each
    repeated on its pairs and tagged with its kind."""
    with_c1 = join_sized(pairs.select(bucket, *PAIR), firsts, [bucket, "w1"])
    with_c2 = join_sized(pairs.select(bucket, *PAIR), seconds, [bucket, "w2"])
    return (
        pairs.select(bucket, *PAIR, F.lit(TAGS[0]).alias("tag"), F.col("c12").alias("value"))
        .unionByName(with_c1.select(bucket, *PAIR, F.lit(TAGS[1]).alias("tag"), F.col("c1").alias("value")))
        .unionByName(with_c2.select(bucket, *PAIR, F.lit(TAGS[2]).alias("tag"), F.col("c2").alias("value")))
    )


def pivot_tagged_counts(tagged: DataFrame, bucket: str = "decade") -> DataFrame:
    """Back from the long tagged table to (bucket, w1, w2, c12, c1, c2)."""
    wide = tagged.groupBy(bucket, *PAIR).pivot("tag", list(TAGS)).agg(F.sum("value"))
    return wide.select(
        bucket, *PAIR,
        F.col(TAGS[0]).cast("bigint").alias("c12"),
        F.col(TAGS[1]).cast("bigint").alias("c1"),
        F.col(TAGS[2]).cast("bigint").alias("c2"),
    ).where(F.col("c12").isNotNull() & F.col("c1").isNotNull() & F.col("c2").isNotNull())


__all__ = [
    "pair_counts", "bucket_totals", "first_word_counts", "second_word_counts",
    "with_first_word_count", "with_second_word_count", "with_bucket_total",
    "join_counts", "pair_count_join", "with_all_counts", "count_pairs_and_words", "pair_and_bucket_counts",
    "tagged_counts", "union_tagged_counts", "pivot_tagged_counts",
]
