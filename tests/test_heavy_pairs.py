"""Heavy pairs against exact counts, with summaries far smaller than the table."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from colloq.operators import heavy


def made_up_rows(seed: int, n: int = 12_000) -> list[tuple]:
    """Rows of two decades in which a few pairs are frequent and most are rare."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        k = int(rng.paretovariate(0.6)) if rng.random() < 0.6 else rng.randrange(10**6)
        rows.append((rng.choice([1980, 1980, 1990]), f"a{k % 1000}", f"b{k}", rng.randrange(4)))
    return rows + [(None, "a", "b", 10**6), (2000, "only", "pair", 5), (2000, "only", "pair", 5)]


def test_heavy_pairs_equal_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(heavy, "FOLDED_ROWS", 500)
    rows = made_up_rows(1)
    table = spark.createDataFrame(rows, "decade int, w1 string, w2 string, match_count long").repartition(5)
    counts, totals = Counter(), Counter()
    for decade, w1, w2, n in rows:
        if decade is not None:
            counts[decade, w1, w2] += n
            totals[decade] += n
    for share in (0.01, 0.003):
        expected = {(*k, n, totals[k[0]]) for k, n in counts.items() if n >= share * totals[k[0]]}
        assert {tuple(r) for r in heavy.heavy_pairs(table, share).collect()} == expected and len(expected) > 5
        likely = heavy.likely_heavy_pairs(table, share).collect()
        assert all(counts[r.decade, r.w1, r.w2] >= share / 2 * r.n for r in likely)
    assert heavy.heavy_pairs(table.limit(0), 0.01).count() == 0
    with pytest.raises(ValueError):
        heavy.heavy_pairs(table, 0)


def test_a_summary_stays_small_and_knows_its_losses():
    summary, true = heavy.PairSummary(50), Counter()
    for part in range(20):
        rows = [r for r in made_up_rows(part, 1_000) if r[0] is not None]
        for decade, w1, w2, n in rows:
            true[decade, w1, w2] += n
        summary.add(pa.table([pa.array(c) for c in zip(*rows)], ["bucket", "w1", "w2", "held"]))
        assert len(summary.held) <= 3 * 50
    held = {(r["bucket"], r["w1"], r["w2"]): r["held"] for r in summary.held.to_pylist()}
    for pair, n in true.items():
        assert n - summary.lost[pair[0]] <= held.get(pair, 0) <= n
    assert all(summary.lost[b] <= summary.seen[b] / 51 for b in summary.seen)
