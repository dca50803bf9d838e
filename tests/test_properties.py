"""Laws of the scores on generated corpora."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colloq.operators import records as R
from colloq.plans.collocations import extract_collocations, score_rows

WORDS = ["a", "b", "c", "d", "e", "f"]
LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

corpora = st.lists(
    st.tuples(st.sampled_from(WORDS), st.sampled_from(WORDS), st.integers(1980, 1999), st.integers(1, 20)),
    min_size=3, max_size=25,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def raw_of(spark, rows, scale=1, swap=False):
    data = [
        (i, f"{b if swap else a} {a if swap else b}\t{year}\t{count * scale}", "gen.seq", LOADED)
        for i, (a, b, year, count) in enumerate(rows)
    ]
    return spark.createDataFrame(data, "record_id long, value string, source_file string, loaded_at timestamp")


def scores(spark, rows, **kw):
    scored = score_rows(R.bigram_rows(raw_of(spark, rows, **kw))).collect()
    return {(r.decade, r.w1, r.w2): r for r in scored}


@SETTINGS
@given(rows=corpora, scale=st.integers(2, 1000))
def test_scaling_all_counts_keeps_scores(spark, rows, scale):
    base, scaled = scores(spark, rows), scores(spark, rows, scale=scale)
    assert base.keys() == scaled.keys()
    for k, r in base.items():
        s = scaled[k]
        assert (r.npmi is None) == (s.npmi is None)
        if r.npmi is not None:
            assert abs(r.npmi - s.npmi) < 1e-9 and abs(r.pmi - s.pmi) < 1e-9


@SETTINGS
@given(rows=corpora)
def test_swapping_every_pair_keeps_scores(spark, rows):
    base, swapped = scores(spark, rows), scores(spark, rows, swap=True)
    for (decade, w1, w2), r in base.items():
        s = swapped[(decade, w2, w1)]
        assert (r.npmi is None) == (s.npmi is None)
        if r.npmi is not None:
            assert abs(r.npmi - s.npmi) < 1e-9


@SETTINGS
@given(rows=corpora)
def test_counts_are_bounded_and_scores_in_range(spark, rows):
    scored = list(scores(spark, rows).values())
    for r in scored:
        assert 0 < r.c12 <= min(r.c1, r.c2) <= r.n
        if r.npmi is not None:
            assert -1 - 1e-9 <= r.npmi <= 1 + 1e-9
    per_decade = {}
    for r in scored:
        per_decade.setdefault(r.decade, [0, r.n])[0] += r.c12
    assert all(total == n for total, n in per_decade.values())


@SETTINGS
@given(rows=corpora, other=corpora)
def test_other_decades_do_not_matter(spark, rows, other):
    shifted = [(a, b, year - 200, c) for a, b, year, c in other]
    alone, mixed = scores(spark, rows), scores(spark, rows + shifted)
    for k, r in alone.items():
        m = mixed[k]
        assert (r.c1, r.c2, r.n) == (m.c1, m.c2, m.n)
        assert (r.npmi is None and m.npmi is None) or abs(r.npmi - m.npmi) < 1e-12


@SETTINGS
@given(rows=corpora, parts=st.integers(1, 9))
def test_partitioning_does_not_change_the_result(spark, rows, parts):
    stops = spark.createDataFrame([(1, "f")], "line_no int, line string")
    one = extract_collocations(raw_of(spark, rows).coalesce(1), stops).orderBy("decade", "rank").collect()
    many = extract_collocations(raw_of(spark, rows).repartition(parts, F.col("record_id")), stops).orderBy(
        "decade", "rank").collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many]


SEPARATORS = " \t\n\r\f\x0b"


def parse_by_rules(value):
    """The parse rules stated directly: (reason, (w1, w2) or None)."""
    fields = value.split("\t")
    if len(fields) < 3:
        return "missing_field", None

    def as_int(text, bits):
        t = text.strip(" ")
        digits = t[1:] if t[:1] in "+-" else t
        if not digits or not all("0" <= ch <= "9" for ch in digits):
            return None
        n = int(t)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

    if as_int(fields[1], 32) is None:
        return "bad_year", None
    count = as_int(fields[2], 64)
    if count is None or count < 0:
        return "bad_count", None
    ngram = fields[0]
    if not ngram or ngram[0] in SEPARATORS:
        return None, None
    words, current = [], ""
    for ch in ngram:
        if ch in SEPARATORS:
            if current:
                words.append(current)
            current = ""
        else:
            current += ch
    if current:
        words.append(current)
    return None, (tuple(words) if len(words) == 2 else None)


pieces = st.sampled_from(["a", "B", "ש", " ", "  ", "\t", "\x0b", "\u00a0", "\r", "1", "0", "19", "-", "+",
                          "9999999999", "99999999999999999999", "x1"])
values = st.lists(pieces, max_size=12).map("".join)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(values, min_size=1, max_size=40))
def test_parser_follows_the_rules(spark, rows):
    data = [(i, v, "gen.seq", LOADED) for i, v in enumerate(rows)]
    raw = spark.createDataFrame(data, "record_id long, value string, source_file string, loaded_at timestamp")
    reasons = {r.record_id: r.reason for r in R.parse_ngram_records(raw).collect()}
    words = {r.record_id: (r.w1, r.w2) for r in R.bigram_rows(raw).collect()}
    for i, v in enumerate(rows):
        reason, pair = parse_by_rules(v)
        assert reasons[i] == reason, repr(v)
        assert words.get(i) == pair, repr(v)
