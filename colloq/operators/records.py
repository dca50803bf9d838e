"""Record-level operators: parse raw records, keep two-word rows, load and
apply the stop list, sample.

All of these are narrow (no shuffle) except the stop-word anti joins, which
broadcast the stop list after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloq.functions import records as R
from colloq.functions.sampling import in_sample
from colloq.functions.text import clean_stop_line
from colloq.session import sized_side

PROVENANCE = ["record_id", "source_file", "loaded_at"]


def parse_ngram_records(raw: DataFrame, on_error: str = "keep") -> DataFrame:
    """Split ``value`` into ``ngram``, ``year``, ``match_count`` and a ``reason``.

    ``reason`` is NULL for a well-formed record, else ``missing_field``,
    ``bad_year`` or ``bad_count``: the first failed test. Fields after the third
    are ignored. ``on_error`` is ``keep`` (rows stay, with their reason),
    ``drop`` (malformed rows are left out) or ``fail`` (the job fails on one).
    """
    staged = raw.withColumn("_fields", R.record_fields(F.col("value")))
    fields = F.col("_fields")
    typed = R.once_per_row(
        staged,
        ngram=F.get(fields, 0),
        year=R.checked_int(F.get(fields, 1), "int"),
        match_count=R.checked_int(F.get(fields, 2), "bigint"),
        _short=F.coalesce(F.size(fields) < 3, F.lit(True)),
    ).drop("_fields")
    parsed = typed.withColumn(
        "reason",
        F.when(F.col("value").isNull() | F.col("_short"), F.lit(R.MISSING_FIELD))
        .when(F.col("year").isNull(), F.lit(R.BAD_YEAR))
        .when(F.col("match_count").isNull() | (F.col("match_count") < 0), F.lit(R.BAD_COUNT)),
    ).drop("_short")
    if on_error == "drop":
        return parsed.where(F.col("reason").isNull())
    if on_error == "fail":
        return parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed n-gram record: "), F.col("reason"))))
            .cast("string"),
        )
    if on_error != "keep":
        raise ValueError(f"on_error must be keep, drop or fail, not {on_error!r}")
    return parsed


def well_formed_records(raw: DataFrame) -> DataFrame:
    """Typed n-gram rows of every record whose year and count pass, whatever
    its token count: provenance, ``ngram``, ``year``, ``match_count``, ``decade``."""
    parsed = parse_ngram_records(raw, on_error="drop")
    return parsed.select(
        *[c for c in PROVENANCE if c in raw.columns],
        "ngram", "year", "match_count",
        R.decade_of(F.col("year")).alias("decade"),
    )


def malformed_records(raw: DataFrame) -> DataFrame:
    """Raw rows that fail parsing, with the reason."""
    parsed = parse_ngram_records(raw, on_error="keep")
    return parsed.where(F.col("reason").isNotNull()).select(
        *[c for c in PROVENANCE if c in raw.columns], "value", "reason"
    )


def split_bigrams(typed: DataFrame) -> DataFrame:
    """Keep rows whose n-gram is exactly two words and add ``w1``, ``w2``.

    Words are split on runs of space, tab, CR, LF, form feed and vertical tab;
    a leading separator disqualifies the row, a trailing one does not.
    """
    words = R.once_per_row(typed, _words=R.ngram_words(F.col("ngram")))
    return (
        words.where(R.is_two_words(F.col("_words")))
        .withColumn("w1", R.first_word(F.col("_words")))
        .withColumn("w2", R.second_word(F.col("_words")))
        .drop("_words")
    )


def bigram_rows(raw: DataFrame, sample_rate: float = 1.0, seed: int = 42) -> DataFrame:
    """Well-formed two-word records with provenance, ``year``, ``decade``,
    ``w1``, ``w2`` and ``match_count``. One row per raw row."""
    typed = well_formed_records(raw)
    if sample_rate < 1.0:
        typed = sample_records(typed, sample_rate, seed)
    pairs = split_bigrams(typed)
    return pairs.select(
        *[c for c in PROVENANCE if c in raw.columns],
        "year", "decade", "w1", "w2", "match_count",
    )


def bigram_records(raw: DataFrame) -> DataFrame:
    """Typed two-word rows with their decade and provenance, one per raw row."""
    return bigram_rows(raw).select(*PROVENANCE, "decade", "w1", "w2", "match_count")


def sample_records(typed: DataFrame, rate: float, seed: int = 42) -> DataFrame:
    """Keep each record with probability ``rate``, keyed on its n-gram and year,
    so the sample does not depend on partitioning. Counts are not rescaled."""
    if not 0.0 <= rate <= 1.0:
        raise ValueError(f"sample rate must lie in [0, 1], got {rate}")
    if rate >= 1.0:
        return typed
    return typed.where(in_sample(F.col("ngram"), F.col("year"), rate, seed))


def load_stop_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """A clean set of stop words from the raw lines of the stop-list file:
    byte-order mark and edge white space removed, blank lines ignored, one row
    per distinct word. Case and Unicode form are kept."""
    word = clean_stop_line(F.col(column))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def drop_stop_words(bigrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows in which ``w1`` or ``w2`` equals a stop word, exactly.

    Two anti joins, each against the stop list broadcast behind a size check.
    """
    stops = sized_side(stop_words.select("word"))
    first = stops.withColumnRenamed("word", "w1")
    second = stops.withColumnRenamed("word", "w2")
    return bigrams.join(first, "w1", "left_anti").join(second, "w2", "left_anti")


def mark_stop_words(bigrams: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``has_stop_word`` instead of dropping rows, for reports that count both."""
    stops = sized_side(stop_words.select("word"))
    first = stops.select(F.col("word").alias("w1"), F.lit(True).alias("_s1"))
    second = stops.select(F.col("word").alias("w2"), F.lit(True).alias("_s2"))
    return (
        bigrams.join(first, "w1", "left").join(second, "w2", "left")
        .withColumn("has_stop_word", F.coalesce(F.col("_s1"), F.lit(False)) | F.coalesce(F.col("_s2"), F.lit(False)))
        .drop("_s1", "_s2")
    )
