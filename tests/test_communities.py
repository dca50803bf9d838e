"""Word communities against one-at-a-time greedy merging, and planted ones."""

from __future__ import annotations

import random
from collections import defaultdict

from colloq.operators import selection as SEL
from colloq.plans.communities import _numbers, link_communities
from colloq.plans.corpus import Corpus
from helpers import data_root


def neighbors_of(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    return {word: others - {word} for word, others in near.items()}


def modularity(near, label):
    ends = sum(map(len, near.values()))
    inside, degree = defaultdict(int), defaultdict(int)
    for word, others in near.items():
        degree[label[word]] += len(others)
        inside[label[word]] += sum(label[o] == label[word] for o in others)
    return sum(inside[c] / ends - (degree[c] / ends) ** 2 for c in degree) if ends else 0.0


def merge_gains(near, label):
    """Gain in modularity, by the two communities merged."""
    ends = sum(map(len, near.values()))
    between, degree = defaultdict(int), defaultdict(int)
    for word, others in near.items():
        degree[label[word]] += len(others)
        for o in others:
            if label[word] < label[o]:
                between[label[word], label[o]] += 1
    return {(a, b): 2 * n / ends - 2 * degree[a] * degree[b] / ends**2 for (a, b), n in between.items()}


def greedy(near):
    """Modularity after always merging the best two communities."""
    ends = sum(map(len, near.values()))
    degree = {w: len(o) for w, o in near.items()}
    between = {w: dict.fromkeys(o, 1) for w, o in near.items()}
    gained = -sum((d / ends) ** 2 for d in degree.values()) if ends else 0.0
    while True:
        options = [(n * ends - degree[a] * degree[b], a, b) for a in between for b, n in between[a].items() if a < b]
        gain, a, b = max(options, default=(0, "", ""))
        if gain <= 0:
            return gained
        gained += 2 * gain / ends**2
        for c, n in between.pop(b).items():
            del between[c][b]
            if c != a:
                between[a][c] = between[c][a] = between[a].get(c, 0) + n
        degree[a] += degree.pop(b)


def check(rows, found):
    """Every promise about the communities ``found`` for ``rows`` (decade, w1, w2)."""
    label = {(r.decade, r.word): r.community for r in found}
    assert len(label) == len(found) and set(label) == {(d, w) for d, a, b in rows for w in (a, b)}
    for decade in {d for d, _, _ in rows}:
        near = neighbors_of((a, b) for d, a, b in rows if d == decade)
        own = {w: label[decade, w] for w in near}
        members = defaultdict(set)
        for w, c in own.items():
            members[c].add(w)
        assert all(c == min(m) for c, m in members.items())
        for c, m in members.items():
            seen, todo = {c}, [c]
            while todo:
                new = (near[todo.pop()] & m) - seen
                seen |= new
                todo += new
            assert seen == m
        assert all(r.community_size == len(members[r.community]) for r in found if r.decade == decade)
        assert modularity(near, own) >= 0.95 * greedy(near) - 1e-12, (decade, modularity(near, own), greedy(near))
        assert max(merge_gains(near, own).values(), default=0) <= 1e-9


def test_communities_of_the_corpus(spark):
    kept = SEL.filter_collocations(Corpus(spark, f"{data_root()}/sf0.001").scored).select("decade", "w1", "w2")
    check([tuple(r) for r in kept.collect()], link_communities(kept).collect())


def test_planted_communities_stars_and_lone_words(spark):
    rng = random.Random(2)
    planted = [(1, f"g{g}-{a:02d}", f"g{g}-{b:02d}") for g in range(6) for a in range(12) for b in range(12) if rng.random() < 0.4]
    planted += [(1, f"g{g}-00", f"g{(g + 1) % 6}-01") for g in range(6)]
    star = [(2, "hub", f"leaf{k}") for k in range(300)] + [(2, f"leaf{k}", f"x{k}") for k in range(40)]
    noise = [(3, f"n{rng.randrange(150)}", f"n{int(150 * rng.random() ** 3)}") for _ in range(500)]
    rows = planted + star + noise + [(4, "self", "self"), (5, "a", "b"), (5, "b", "a"), (5, "a", "b")]
    table = spark.createDataFrame(rows, "decade int, w1 string, w2 string")
    found = link_communities(table).collect()
    check(rows, found)
    assert {(r.word[:2], r.community[:2]) for r in found if r.decade == 1} == {(f"g{g}", f"g{g}") for g in range(6)}
    assert link_communities(table.limit(0)).count() == 0


def test_words_are_numbered_in_alphabetical_order(spark):
    names = ["b", "a", "é", "ab", "B", "b", "zz", "\U00010000", "￮"]
    found = _numbers(spark.createDataFrame([(n,) for n in names], "name string")).orderBy("word").collect()
    assert [r.name for r in found] == sorted(set(names)) and len({r.word for r in found}) == len(found)
