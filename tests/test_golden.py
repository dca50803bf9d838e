"""A 16-record corpus small enough to check by hand: counts, scores, sums,
the keep rule and the top lists."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from colloq.operators import records as R
from colloq.operators import scores as S
from colloq.operators import selection as SEL
from colloq.params import RunParams, Thresholds
from colloq.plans.collocations import extract_collocations, score_rows

GOLDEN = [
    ("strong tea", 1981, 6), ("strong tea", 1989, 2), ("strong wind", 1984, 2), ("green tea", 1985, 1),
    ("green field", 1980, 5), ("cold wind", 1987, 4), ("hocus pocus", 1983, 3), ("the tea", 1982, 50),
    ("tea of", 1982, 40), ("tea", 1982, 9), ("very strong tea", 1982, 7), ("strong tea", 1990, 1),
    ("strong wind", 1991, 3), ("green tea", 1999, 3), ("green wind", 1995, 1), ("lone pair", 2000, 4),
]

# decade, w1, w2 -> c12, c1, c2, n, pmi, npmi (None where undefined)
EXPECTED = {
    (1980, "hocus", "pocus"): (3, 3, 3, 23, 2.036882, 1.000000),
    (1980, "green", "field"): (5, 6, 5, 23, 1.343735, 0.880528),
    (1980, "cold", "wind"): (4, 4, 6, 23, 1.343735, 0.768200),
    (1980, "strong", "tea"): (8, 10, 9, 23, 0.715126, 0.677169),
    (1980, "strong", "wind"): (2, 10, 6, 23, -0.265703, -0.108790),
    (1980, "green", "tea"): (1, 6, 9, 23, -0.853490, -0.272203),
    (1990, "green", "tea"): (3, 4, 4, 8, 0.405465, 0.413390),
    (1990, "strong", "wind"): (3, 4, 4, 8, 0.405465, 0.413390),
    (1990, "green", "wind"): (1, 4, 4, 8, -0.693147, -0.333333),
    (1990, "strong", "tea"): (1, 4, 4, 8, -0.693147, -0.333333),
    (2000, "lone", "pair"): (4, 4, 4, 4, 0.000000, None),
}

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw_frame(spark, rows):
    data = [(i, f"{ngram}\t{year}\t{count}", "golden.seq", LOADED) for i, (ngram, year, count) in enumerate(rows)]
    return spark.createDataFrame(data, "record_id long, value string, source_file string, loaded_at timestamp")


def stop_frame(spark, words):
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(words)], "line_no int, line string")


@pytest.fixture
def golden(spark):
    return raw_frame(spark, GOLDEN), stop_frame(spark, ["the", "of"])


def scored_golden(raw, stops):
    clean = R.drop_stop_words(R.bigram_rows(raw), R.load_stop_words(stops))
    return score_rows(clean)


def test_counts_and_scores(golden):
    scored = scored_golden(*golden).toPandas()
    assert len(scored) == len(EXPECTED)
    for row in scored.itertuples():
        c12, c1, c2, n, pmi, npmi = EXPECTED[(row.decade, row.w1, row.w2)]
        assert (row.c12, row.c1, row.c2, row.n) == (c12, c1, c2, n)
        assert row.pmi == pytest.approx(pmi, abs=1e-6)
        if npmi is None:
            assert row.npmi is None or row.npmi != row.npmi
        else:
            assert row.npmi == pytest.approx(npmi, abs=1e-6)


def test_decade_sums_are_per_decade(golden):
    sums = {r.decade: r.npmi_sum for r in S.bucket_npmi_sums(scored_golden(*golden)).collect()}
    assert sums[1980] == pytest.approx(2.944904, abs=1e-6)
    assert sums[1990] == pytest.approx(0.160114, abs=1e-6)
    assert sums[2000] is None


def test_keep_rule(golden):
    kept = SEL.filter_collocations(scored_golden(*golden), Thresholds()).toPandas()
    assert set(zip(kept.decade, kept.w1, kept.w2)) == {
        (1980, "green", "field"), (1980, "cold", "wind"), (1980, "strong", "tea"),
        (1990, "green", "tea"), (1990, "strong", "wind"),
    }


def test_ceiling_at_one_keeps_a_score_of_one_minus_rounding(golden):
    kept = SEL.filter_collocations(scored_golden(*golden), Thresholds(max_npmi=1.0)).toPandas()
    assert (1980, "hocus", "pocus") in set(zip(kept.decade, kept.w1, kept.w2))


def test_flagship_and_top_one(golden):
    raw, stops = golden
    top = extract_collocations(raw, stops).orderBy("decade", "rank").toPandas()
    assert list(zip(top.decade, top.w1, top.w2, top["rank"])) == [
        (1980, "green", "field", 1), (1980, "cold", "wind", 2), (1980, "strong", "tea", 3),
        (1990, "green", "tea", 1), (1990, "strong", "wind", 2),
    ]
    first = extract_collocations(raw, stops, RunParams(top_n=1)).orderBy("decade").toPandas()
    assert list(zip(first.decade, first.w1, first.w2)) == [(1980, "green", "field"), (1990, "green", "tea")]


def test_top_zero_and_sample_rate_edges(golden):
    raw, stops = golden
    assert extract_collocations(raw, stops, RunParams(top_n=0)).count() == 0
    assert extract_collocations(raw, stops, RunParams(sample_rate=0.0)).count() == 0
    full = extract_collocations(raw, stops).toPandas()
    same = extract_collocations(raw, stops, RunParams(sample_rate=1.0)).toPandas()
    assert full.equals(same)
    with pytest.raises(ValueError):
        extract_collocations(raw, stops, RunParams(sample_rate=1.5))


def test_relative_test_alone_admits_rows(golden):
    scored = scored_golden(*golden)
    kept = SEL.filter_relative_npmi(scored, 0.2).toPandas()
    # 1990: 0.2 * 0.160114 = 0.032; both 0.413 pairs pass, the negative ones do not.
    rows_1990 = set(zip(kept[kept.decade == 1990].w1, kept[kept.decade == 1990].w2))
    assert rows_1990 == {("green", "tea"), ("strong", "wind")}


def test_sum_is_not_carried_across_decades(golden):
    """Carrying 1980's sum into 1990 would raise its bar to 0.621 and lose both rows."""
    kept = SEL.filter_collocations(scored_golden(*golden), Thresholds()).where(F.col("decade") == 1990)
    assert kept.count() == 2
