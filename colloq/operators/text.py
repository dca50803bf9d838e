"""Free-text operators: tokens, word counts and two-word counts from text.

A word is a maximal run of characters other than space, tab, LF, CR and form
feed; case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloq.functions.text import neighbor_pairs, words


def tokenize(lines: DataFrame, column: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its 1-based ``position`` in the line."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(words(F.col(column))).alias("_pos", "word")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, count): occurrences of each distinct word, case-sensitive, 64-bit.

    The explode feeds a partially aggregated count, so a frequent word is
    combined inside each task before the shuffle.
    """
    tokens = lines.select(F.explode(words(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def document_year(doc_id: Column) -> Column:
    """The synthetic year of a shared document: 1950 + doc_id mod 60."""
    return (F.lit(1950) + F.pmod(doc_id, F.lit(60))).cast("int")


def ngrams_from_text(docs: DataFrame, text_column: str = "text", year: Column | None = None) -> DataFrame:
    """Two-word counts per year from dated text, the corpus form the
    collocation job reads: (ngram, year, match_count).

    Text is split on LF into lines; neighboring words of one line form a
    pair, joined by one space.
    """
    year = document_year(F.col("doc_id")) if year is None else year
    lines = docs.where(F.col(text_column).isNotNull()).select(
        year.alias("year"), F.explode(F.split(F.col(text_column), "\n")).alias("line")
    )
    grams = lines.select("year", F.explode(neighbor_pairs(words(F.col("line")))).alias("ngram"))
    return grams.groupBy("ngram", "year").agg(F.count(F.lit(1)).cast("bigint").alias("match_count"))


def pairs_from_text(docs: DataFrame, text_column: str = "text", year: Column | None = None) -> DataFrame:
    """Two-word rows (year, w1, w2, match_count = 1 per occurrence) from text,
    without building the joined n-gram string."""
    year = document_year(F.col("doc_id")) if year is None else year
    lines = docs.where(F.col(text_column).isNotNull()).select(
        year.alias("year"), F.explode(F.split(F.col(text_column), "\n")).alias("line")
    )
    tokens = lines.select("year", words(F.col("line")).alias("t"))
    n = F.size("t")
    zipped = F.when(n >= 2, F.arrays_zip(F.slice("t", 1, n - 1).alias("w1"), F.slice("t", 2, n - 1).alias("w2")))
    return tokens.select("year", F.explode(zipped).alias("p")).select(
        "year", F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"), F.lit(1).cast("bigint").alias("match_count")
    )
