"""Edge records, stop-list hygiene and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from colloq.operators import records as R
from colloq.operators import text as T
from colloq.params import RunParams
from colloq.plans.collocations import extract_collocations

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw_of(spark, values):
    data = [(i, v, "edge.seq", LOADED) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "record_id long, value string, source_file string, loaded_at timestamp")


# (raw value, kept as (w1, w2) or None, quarantine reason or None)
CASES = [
    ("x y\t1987\t3\t2\t1", ("x", "y"), None),
    ("x  y\t1987\t3", ("x", "y"), None),
    ("x y \t1987\t3", ("x", "y"), None),
    (" x y\t1987\t3", None, None),
    ("x \t1987\t3", None, None),
    (" x\t1987\t3", None, None),
    ("x\u00a0y\t1987\t3", None, None),
    ("x\x0by\t1987\t3", ("x", "y"), None),
    ("שלום עולם\t1987\t3", ("שלום", "עולם"), None),
    ("x y\tabc\t3", None, "bad_year"),
    ("x y\t1987", None, "missing_field"),
    ("", None, "missing_field"),
    ("x y\t 1987 \t3", ("x", "y"), None),
    ("x y\t\t1987\t3", None, "bad_year"),
    ("x y\t99999999999\t3", None, "bad_year"),
    ("x y\t1987\t-1", None, "bad_count"),
    ("x y\t1987\t1.5", None, "bad_count"),
    ("x y\t1987\t2147483648", ("x", "y"), None),
    ("x y\t1987\t99999999999999999999", None, "bad_count"),
    ("x y\t1987\t0", ("x", "y"), None),
]


def test_record_parsing(spark):
    raw = raw_of(spark, [c[0] for c in CASES])
    parsed = {r.record_id: r for r in R.parse_ngram_records(raw).collect()}
    pairs = {r.record_id: (r.w1, r.w2) for r in R.bigram_rows(raw).collect()}
    for i, (value, words, reason) in enumerate(CASES):
        assert parsed[i].reason == reason, value
        assert pairs.get(i) == words, value


def test_negative_year_buckets_down(spark):
    rows = R.bigram_rows(raw_of(spark, ["a b\t-5\t1", "a b\t1987\t1"])).collect()
    assert sorted(r.decade for r in rows) == [-10, 1980]


def test_fail_mode_raises_on_malformed(spark):
    raw = raw_of(spark, ["x y\tabc\t3"])
    with pytest.raises(PySparkException):
        R.parse_ngram_records(raw, on_error="fail").collect()


def test_every_row_is_typed_or_quarantined_once(spark):
    raw = raw_of(spark, [c[0] for c in CASES])
    typed = R.well_formed_records(raw).count()
    bad = R.malformed_records(raw).count()
    assert typed + bad == len(CASES)


def test_stop_list_cleaning(spark):
    # Made-up stop-list lines with a byte-order mark, CR LF endings, padding and blanks.
    lines = ["\ufeffthe", "of\r", "  and \t", "", "   ", "The", "of", "\x0bvt\x0b"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string")
    assert sorted(r.word for r in R.load_stop_words(df).collect()) == ["The", "and", "of", "the", "vt"]


def test_stop_words_match_case_sensitively(spark):
    raw = raw_of(spark, ["The y\t1987\t3", "the y\t1987\t3"])
    stops = spark.createDataFrame([(1, "the")], "line_no int, line string")
    kept = R.drop_stop_words(R.bigram_rows(raw), R.load_stop_words(stops)).collect()
    assert [(r.w1, r.w2) for r in kept] == [("The", "y")]


def test_empty_corpus_and_empty_stop_list(spark):
    empty = raw_of(spark, []).limit(0)
    stops = spark.createDataFrame([], "line_no int, line string")
    assert extract_collocations(empty, stops).count() == 0
    raw = raw_of(spark, ["a b\t1987\t3", "c d\t1987\t1", "a d\t1987\t1"])
    assert extract_collocations(raw, stops, RunParams(min_npmi=-1.0)).count() > 0


def test_single_pair_decade_scores_null(spark):
    raw = raw_of(spark, ["a b\t1987\t0"])
    from colloq.plans.collocations import score_rows

    clean = R.bigram_rows(raw)
    assert score_rows(clean).collect()[0].npmi is None


def test_word_tokens(spark):
    # Vertical tab and no-break space are word characters; the rest separate words.
    df = spark.createDataFrame([(1, "a\tb  c\fd\re\x0bf\u00a0g "), (2, "   "), (3, "")], "line_id long, value string")
    tokens = [(r.line_id, r.position, r.word) for r in T.tokenize(df, keep=["line_id"]).orderBy("line_id", "position").collect()]
    assert tokens == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (1, 4, "d"), (1, 5, "e\x0bf\u00a0g")]
    counts = {r.word: r["count"] for r in T.word_count(df).collect()}
    assert counts == {"a": 1, "b": 1, "c": 1, "d": 1, "e\x0bf\u00a0g": 1}


def test_parser_refuses_line_breaks_and_survives_extreme_years(spark):
    from pyspark.sql import functions as F

    from colloq.functions.records import decade_of
    from colloq.operators import records as R

    rows = ["a b\t1987\t3", "a b\t1987\t3\r", "a b\t1987\n\t3", "a b\t-2147483648\t3", "a b\t2147483647\t3", "a b\t2147483648\t3"]
    raw = spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "record_id long, value string")
    parsed = {r.record_id: r for r in R.parse_ngram_records(raw, on_error="keep").selectExpr(
        "*", "year - pmod(year, 1) as same").collect()}
    assert [parsed[k].reason for k in range(6)] == [None, "bad_count", "bad_year", None, None, "bad_year"]
    decades = (
        raw.selectExpr("-2147483648 as year").union(raw.selectExpr("-5 as year"))
        .withColumn("decade", decade_of(F.col("year"))).distinct().collect())
    assert {r.year: r.decade for r in decades} == {-2147483648: None, -5: -10}


def test_ingest_of_one_outcome_only(spark, scratch):
    from colloq.plans import ingest

    columns = "record_id long, value string, source_file string, loaded_at timestamp"
    for name, value, typed in (("clean", "a b\t1987\t3\t1\t1", 1), ("malformed", "nothing", 0)):
        raw = spark.createDataFrame([(1, value, "shard", None)], columns)
        ingest.ingest_records(raw, f"{scratch}/{name}")
        assert ingest.read_typed(spark, f"{scratch}/{name}").count() == typed
        assert ingest.read_quarantine(spark, f"{scratch}/{name}").count() == 1 - typed


def test_long_top_list_is_numbered_like_a_short_one(spark):
    from colloq.operators import selection

    kept = spark.range(3000).selectExpr("1990 as decade", "cast(id as string) as w1", "'x' as w2", "(id % 700) / 1000 as npmi")
    long = selection.top_n_per_bucket(kept, 2000).select("w1", "rank").collect()
    short = {r.w1: r["rank"] for r in selection.top_n_per_bucket(kept, 900).collect()}
    assert len(long) == 2000 and {r.w1: r["rank"] for r in long if r["rank"] <= 900} == short
