"""Similar words, spelling variants, repeated phrases, significance and turning
points against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from colloq.plans import phrases


def plain_similar(pairs, n=10):
    profile = defaultdict(dict)
    for a, b, v in pairs:
        profile[a]["after", b] = v
        profile[b]["before", a] = v
    length = {w: math.sqrt(sum(v * v for v in p.values())) for w, p in profile.items()}
    rows = set()
    for w, p in profile.items():
        found = []
        for o, q in profile.items():
            shared = p.keys() & q.keys()
            if o != w and shared:
                found.append((-round(sum(p[k] * q[k] for k in shared) / length[w] / length[o], 9), o, len(shared)))
        rows |= {(w, o, shared, -s, k) for k, (s, o, shared) in enumerate(sorted(found)[:n], 1)}
    return rows


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_phrases(lines, least):
    count, around = Counter(), defaultdict(lambda: (Counter(), Counter()))
    for line in lines:
        t = line.split()
        for a in range(len(t)):
            for b in range(a + 2, len(t) + 1):
                p = tuple(t[a:b])
                count[p] += 1
                around[p][0][t[a - 1] if a else None] += 1
                around[p][1][t[b] if b < len(t) else None] += 1
    return {
        (" ".join(p), len(p), n) for p, n in count.items()
        if n >= least and all(m < n for side in around[p] for w, m in side.items() if w is not None)}


def test_repeated_phrases(spark):
    rng = random.Random(8)
    lines = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(25))) for _ in range(60)]
    lines += ["one long line that comes again and again with the same words"] * 5 + ["a a a a a a a a", "", " \t"]
    table = spark.createDataFrame([(1, line.replace(" ", " \t", 1)) for line in lines], "line_id long, value string")
    assert {tuple(r) for r in phrases.recurring_phrases(table, 4).collect()} == plain_phrases(lines, 4)
    assert phrases.recurring_phrases(table.limit(0), 4).count() == 0


def plain_runs(x, shortest):
    n = len(x)
    if n < 2 * shortest:
        return [0]
    price = np.mean(np.diff(x) ** 2) * math.log(n)
    best = {0: (-price, None)}
    for end in range(shortest, n + 1):
        totals = {s: best[s][0] + ((x[s:end] - x[s:end].mean()) ** 2).sum() + price for s in best if end - s >= shortest}
        low = min(totals.values())
        start = min(s for s, t in totals.items() if t <= low + 1e-9)
        best[end] = (totals[start], start)
    cuts = [best[n][1]]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    return cuts[::-1]
