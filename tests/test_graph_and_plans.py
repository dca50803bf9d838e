"""Connected components against a union-find, and the shape of the plans:
no Python UDF, pruned scans, broadcast small sides, bounded top-n."""

from __future__ import annotations

import math

from colloq import session
from colloq.operators import counts as C
from colloq.operators import selection as SEL
from colloq.params import RunParams, Thresholds
from colloq.plans import collocations, graph, text
from colloq.plans.collocations import select_top
from colloq.plans.corpus import Corpus
from colloq.plans.graph import collocation_components, connected_components
from helpers import data_root


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for group, a, b in edges:
        ra, rb = find((group, a)), find((group, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        smallest = min(m[1] for m in members)
        for m in members:
            out[m] = (smallest, len(members))
    return out


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(1, f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [(1, "hub", f"s{i}") for i in range(10)] + [(2, "n005", "n001")]
    edges = spark.createDataFrame(chain + star, "decade int, src string, dst string")
    got = {(r.decade, r.node): r.component for r in connected_components(edges).collect()}
    expected = union_find(chain + star)
    assert got == {k: v[0] for k, v in expected.items()}


def test_collocation_components_match_union_find(spark):
    folder = f"{data_root()}/sf0.001"
    kept = SEL.filter_collocations(Corpus(spark, folder).scored).select("decade", "w1", "w2").collect()
    expected = union_find([(r.decade, r.w1, r.w2) for r in kept])
    got = {(r.decade, r.word): (r.component, r.component_size) for r in collocation_components(spark, folder).collect()}
    assert got == expected


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_count_scan_reads_only_the_record_text(spark):
    corpus = Corpus(spark, f"{data_root()}/sf0.001")
    plan = plan_text(C.pair_counts(corpus.clean()))
    assert "ReadSchema: struct<value:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan  # the stop list, proven small


def test_flagship_uses_bounded_top_n_and_broadcast_sums(spark):
    corpus = Corpus(spark, f"{data_root()}/sf0.001")
    from colloq.plans.collocations import select_top

    plan = plan_text(select_top(corpus.scored))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def brute_chains(pairs):
    """Chains of three or more words over (group, a, b, npmi), walked link by link."""
    after, before = {}, {}
    for g, a, b, npmi in pairs:
        if a != b:
            after[g, a] = max(after.get((g, a), (npmi, b)), (npmi, b))
            before[g, b] = max(before.get((g, b), (npmi, a)), (npmi, a))
    links = {(g, a): (b, npmi) for (g, a), (npmi, b) in after.items() if before[g, b][1] == a}
    for start in list(links):  # open rings at their weakest link
        ring, at = [], start
        while at in links and at not in ring:
            ring.append(at)
            at = at[0], links[at][0]
        if at == start and at in links:
            del links[min(ring, key=lambda k: (links[k][1], k[1]))]
    heads = set(links) - {(g, b) for (g, _), (b, _) in links.items()}
    found = {}
    for g, word in heads:
        chain, scores = [word], []
        while (g, chain[-1]) in links:
            word, npmi = links[g, chain[-1]]
            chain.append(word)
            scores.append(npmi)
        if len(chain) > 2:
            found[g, " ".join(chain)] = (len(chain), min(scores), sum(scores) / len(scores))
    return found


def check_chains(kept):
    from colloq.plans.graph import chain_phrases

    got = {(r.decade, r.phrase): (r.words, r.score, r.mean_npmi) for r in chain_phrases(kept).collect()}
    expected = brute_chains([(r.decade, r.w1, r.w2, r.npmi) for r in kept.collect()])
    assert got.keys() == expected.keys()
    for key, (words, score, mean) in got.items():
        assert (words, score) == expected[key][:2]
        assert abs(mean - expected[key][2]) < 1e-9
    return got


def test_phrase_chains_match_brute_force(spark):
    folder = f"{data_root()}/sf0.001"
    check_chains(SEL.filter_collocations(Corpus(spark, folder).scored).select("decade", "w1", "w2", "npmi"))


def test_long_phrases_and_rings(spark):
    rows = [(1, f"n{i:02d}", f"n{i + 1:02d}", 0.5 + i / 100) for i in range(20)]
    rows += [(1, "n03", "n09", 0.1), (1, "self", "self", 0.9)]
    rows += [(2, "a", "b", 0.7), (2, "b", "c", 0.6), (2, "c", "a", 0.8)]  # a ring that opens between b and c
    got = check_chains(spark.createDataFrame(rows, "decade int, w1 string, w2 string, npmi double"))
    assert {words for words, _, _ in got.values()} == {21, 3}
    assert (2, "c a b") in got


def test_long_top_lists_have_no_window_over_a_decade(spark):
    scored = Corpus(spark, f"{data_root()}/sf0.001").scored
    top = select_top(scored, RunParams(min_npmi=0.0, top_n=5_000))
    assert "Window" not in plan_text(top)
    assert "WindowGroupLimit" in plan_text(select_top(scored, RunParams(top_n=10)))
    kept = SEL.filter_collocations(scored, Thresholds(min_npmi=0.0))
    assert top.count() == sum(min(r["count"], 5_000) for r in kept.groupBy("decade").count().collect())


def test_later_rounds_store_few_links(spark, monkeypatch):
    stored = []

    def counted(rows, store=graph.materialize):
        rows = store(rows)
        stored.append(rows.count())
        return rows

    monkeypatch.setattr(graph, "materialize", counted)
    links = [(1, f"w{a:02d}", f"w{b:02d}") for a in range(60) for b in range(a)]
    found = graph.connected_components(spark.createDataFrame(links, "decade int, src string, dst string")).collect()
    assert {(r.node, r.component) for r in found} == {(f"w{a:02d}", "w00") for a in range(60)}
    assert sum(stored) < 1.5 * len(links)


def test_document_scoring_stores_each_pair_once(spark, scratch, monkeypatch):
    stored = []

    def counted(rows, store=session.materialize):
        rows = store(rows)
        stored.append(rows.count())
        return rows

    monkeypatch.setattr(session, "materialize", counted)
    monkeypatch.setattr(collocations, "materialize", counted)
    pairs = [(f"a{k}", f"b{(k + d) % 500}") for k in range(500) for d in range(2)]
    texts = [(60 * k, "\n".join(map(" ".join, pairs))) for k in range(2)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    top = text.document_collocations_by_decade(spark, scratch).orderBy("rank").collect()
    score = (math.log(2) + math.log(2_000) - 2 * math.log(4)) / math.log(1_000)
    assert [(r.w1, r.w2, round(r.npmi, 9)) for r in top] == [(*pair, round(score, 9)) for pair in sorted(pairs)[:10]]
    assert sum(stored) < 1.2 * len(pairs)
