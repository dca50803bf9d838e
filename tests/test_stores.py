"""Stored tables: staged runs that resume, the delivery-keyed pair store,
incremental refresh, ingest routing and per-decade TSV files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from colloq.operators import records as R
from colloq.plans.ingest import ingest_records, read_quarantine, read_typed
from colloq.plans.stages import write_sorted_collocations
from colloq.operators import selection as SEL
from helpers import data_root

T1 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 2, 5, tzinfo=dt.timezone.utc)


def raw_rows(spark, rows):
    """rows: (record_id, value, source_file, loaded_at)"""
    return spark.createDataFrame(rows, "record_id long, value string, source_file string, loaded_at timestamp")


def sample_raw(spark):
    return spark.read.parquet(f"{data_root()}/sf0.001/ngram_lines.parquet")


def sample_stops(spark):
    return spark.read.parquet(f"{data_root()}/sf0.001/stop_lines.parquet")


def deliveries(spark):
    return {
        "a1": raw_rows(spark, [(1, "x y\t1981\t2", "a", T1), (2, "x y\t1981\t2", "a", T1), (3, "u v\t1995\t7", "a", T1)]),
        "a2": raw_rows(spark, [(1, "x y\t1981\t5", "a", T2), (4, "p q\t1982\t1", "a", T2)]),
        "b1": raw_rows(spark, [(9, "x y\t1983\t1", "b", T1), (10, "u v\t1996\t1", "b", T1)]),
    }


def expected_pairs():
    # Only the latest delivery of shard a (a2) counts, plus b1.
    return {(1980, "x", "y"): (6, T2), (1980, "p", "q"): (1, T2), (1990, "u", "v"): (1, T1)}


def store_pairs(store):
    rows = store.pair_counts().collect()
    return {(r.decade, r.w1, r.w2): (r.c12, r.last_loaded_at.replace(tzinfo=dt.timezone.utc)) for r in rows}


def test_ingest_routes_each_row_once(spark, scratch):
    raw = sample_raw(spark)
    ingest_records(raw, f"{scratch}/ingest")
    typed, bad = read_typed(spark, f"{scratch}/ingest"), read_quarantine(spark, f"{scratch}/ingest")
    assert typed.count() + bad.count() == raw.count()
    assert typed.where(F.col("decade").isNull()).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_sorted_file_per_decade_in_position_order(spark, scratch):
    raw, stops = sample_raw(spark), sample_stops(spark)
    from colloq.plans.collocations import score_rows

    scored = score_rows(R.drop_stop_words(R.bigram_rows(raw), R.load_stop_words(stops)))
    kept = SEL.filter_collocations(scored)
    positioned = SEL.sort_with_positions(kept).toPandas()
    out = f"{scratch}/sorted"
    write_sorted_collocations(SEL.sort_with_positions(kept), out)
    for folder in glob.glob(f"{out}/decade_part=*"):
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(files) == 1
        decade = int(folder.rsplit("=", 1)[1])
        with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        expected = positioned[positioned.decade == decade].sort_values("position")
        assert [tuple(l.split("\t")[1:3]) for l in lines] == list(zip(expected.w1, expected.w2))
    positions = positioned.groupby("decade")["position"].apply(lambda s: sorted(s) == list(range(1, len(s) + 1)))
    assert positions.all()


def test_positions_survive_many_partitions(spark):
    raw, stops = sample_raw(spark), sample_stops(spark)
    from colloq.plans.collocations import score_rows

    scored = score_rows(R.drop_stop_words(R.bigram_rows(raw), R.load_stop_words(stops)))
    kept = SEL.filter_collocations(scored).repartition(13)
    got = SEL.sort_with_positions(kept).toPandas()
    ranks = kept.toPandas()
    ranks["r"] = ranks["npmi"].round(9)
    ranks = ranks.sort_values(["decade", "r", "w1", "w2"], ascending=[True, False, True, True])
    ranks["position"] = ranks.groupby("decade").cumcount() + 1
    merged = got.merge(ranks[["decade", "w1", "w2", "position"]], on=["decade", "w1", "w2"], suffixes=("", "_x"))
    assert len(merged) == len(got) and (merged.position == merged.position_x).all()
