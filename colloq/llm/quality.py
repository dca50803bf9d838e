"""Quality rules: text statistics and a hashed n-gram likelihood ratio.

Words and word pairs are hashed into buckets. One multinomial over the buckets
is estimated from trusted documents, one from the whole corpus; a document's
score is the mean log ratio of the two over its n-grams, so long and short
texts compare. Every document is judged by the same fixed threshold. All of it
is DataFrame expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 65_536
TRUSTED_DOCUMENTS = 20_000  # at most so many labelled documents define the target
PRIOR = 20.0  # n-grams of corpus distribution mixed into each bucket of the target
LEAST_SCORE = -0.2
WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _bucket(gram: Column) -> Column:
    return gram.bitwiseAND(F.lit(BUCKETS - 1))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the five counts of STATISTICS for column ``text``, and ``_hashes`` and ``_pairs`` of its words.

    A null text has no words. n_repeat_words counts the words covered by
    five-word windows that occur more than once in the text, by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    windows, order, places = map(F.col, ("_windows", "_order", "_places"))
    nearby = lambda k: F.coalesce(F.get(order, k)["hash"], F.lit(None))
    rows = (
        docs.withColumns({"_words": _words(text), "_lines": lines})
        .withColumn("_hashes", _hashes(F.col("_words")))
        .withColumn("_pairs", F.transform("_hashes", lambda h, k: F.xxhash64(h, F.get("_hashes", k + 1))))
        .withColumn("_windows", F.slice(
            F.transform("_pairs", lambda pair, k: F.xxhash64(pair, F.get("_pairs", k + 2), F.get("_hashes", k + 4))),
            1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))))
        .withColumn("_order", F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("place"))))))
        .withColumn("_places", F.sort_array(F.transform(
            F.filter(order, lambda x, k: F.coalesce(x["hash"] == nearby(k - 1), F.lit(False))
                     | F.coalesce(x["hash"] == nearby(k + 1), F.lit(False))),
            lambda x: x["place"]))))
    repeated = F.aggregate(
        F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return rows.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(repeated, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_order", "_places")


def target_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of target to corpus probability for each bucket.

    The corpus counts cover every n-gram of ``docs``; the target counts those of
    the trusted documents (a table of doc_id, cut to TRUSTED_DOCUMENTS by hash).
    Without trusted documents every ratio is 0.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS).withColumn("good", F.lit(1)))
    words = F.col("words")
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    word, pair = F.xxhash64("at.word"), F.xxhash64(F.xxhash64("at.word"), F.when(F.col("at.next").isNotNull(), F.xxhash64("at.next")))
    counts = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
        .select("good", _words(F.col("text")).alias("words"))
        .select("good", F.explode(F.arrays_zip(words.alias("word"), following.alias("next"))).alias("at"))
        .select("good", F.explode(F.array(_bucket(word), _bucket(pair))).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("corpus"), F.count("good").alias("target")))
    found = {r.bucket: (r.corpus, r.target) for r in counts.collect()}  # one row a bucket
    share = sum(t for _, t in found.values()) / max(1, sum(c for c, _ in found.values()))
    if not share:
        return [0.0] * BUCKETS
    return [
        round(math.log((t + PRIOR * share) / (share * (c + PRIOR))), 4)
        for c, t in (found.get(b, (0, 0)) for b in range(BUCKETS))]


def judge_quality(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed``, ``score`` and ``kept``.

    base_failed: fewer than 10 words, or more than a fifth of them in repeated
    five-word windows. Other documents are kept when their score, the mean log
    ratio of their n-grams, reaches ``least_score``. Rows are neither joined nor
    shuffled for this, so repeated rows and null ids are judged like all others.
    Columns of ``docs`` that have one of the added names are replaced.
    """
    docs = docs.drop(*STATISTICS, "base_failed", "score", "kept")
    ratios = F.from_json(F.lit(json.dumps(target_log_ratios(docs, trusted))), "array<double>")
    rows = with_text_statistics(docs)
    ratio = lambda gram: ratios[_bucket(gram)]
    total = F.aggregate(
        F.zip_with("_hashes", "_pairs", lambda word, pair: ratio(word) + ratio(pair)), F.lit(0.0), lambda s, x: s + x)
    score = F.coalesce(total / F.greatest(2 * F.col("n_words"), F.lit(1)), F.lit(0.0))
    # A filter on the verdict cannot move below a generator, which would make it repeat the word lists.
    judged = rows.select(*docs.columns, F.inline(F.array(F.struct(*STATISTICS, score.alias("score")))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, whatever these are called."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return judge_quality(whole, trusted).where("kept").select("_row.*")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, folder)).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "score")
