"""Toxicity, benchmark passages, archives and near duplicates on small and odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from colloq.llm import contamination, jaccard, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_of_held_out_documents(spark, data_dir):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, data_dir).collect()
    held = [r for r in rows if r.held_out and toxic.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.95 * len(held)


def test_lexicon_folds_and_excuses():
    lexicon = toxicity.Lexicon({"idiot": 4.0, "trash": 3.0})
    total = lambda text: round(float(np.expm1(lexicon.measure(text)[0])), 6)
    assert total("You IDIOTS, you 1dіοt!") == 8
    assert total("the trash can") == 0 and total("a trash can is trash") == 3
    assert total(None) == total("") == total("patriotic") == 0
    assert lexicon.measure("idiot")[1] > lexicon.measure("idiot " + "word " * 99)[1]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "made-up text"), (None, None)], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score_toxicity(docs, lexicon).collect())


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    items = [(k, [word() for _ in range(rng.randint(8, 70))]) for k in range(40)]
    rows, expected = [], set()
    for k, words in items * 5:
        changed = list(words)
        for _ in range(len(words) // 10):
            at = rng.randrange(len(changed))
            changed[at : at + 1] = rng.choice([[], [word()], [changed[at], word()]])
        doc = len(rows)
        passage = " ".join(changed)
        rows.append((doc, " ".join(word() for _ in range(rng.randint(0, 90))) + f" -- {passage.upper()}!! " + word()))
        expected.add((doc, k))
    rows += [(1_000 + k, " ".join(word() for _ in range(300))) for k in range(50)] + [(2_000, None), (2_001, ""), (2_002, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = [(k, " ".join(words)) for k, words in items] + [(90, None), (91, ""), (92, "too short")]
    found = contamination.find_benchmark_passages(docs, spark.createDataFrame(bench, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(pairs & expected) >= 0.95 * len(expected) and not pairs - expected
    assert contamination.find_benchmark_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_passages_with_a_fifth_of_their_words_edited():
    rng = random.Random(8)
    word = lambda: rng.getrandbits(63)
    for length in range(contamination.LEAST_EDITED, 71):
        items = [(k, [word() for _ in range(length)]) for k in range(60)]
        texts = []
        for _, words in items:
            changed = list(words)
            for at in sorted(rng.sample(range(length), length // 5), reverse=True):
                changed[at : at + 1] = rng.choice([[], [word()], [word()], [changed[at], word()]])
            texts.append(np.array([word() for _ in range(rng.randint(0, 40))] + changed + [word()], np.uint64))
        arrays = [(k, np.array(words, np.uint64)) for k, words in items]
        close = {(k, k) for k, words in arrays if contamination.edit_distance(words, texts[k])[0] <= length // 5}
        found = {(text, item) for text, item, _, _ in contamination.ItemIndex(arrays, 80).search(texts)}
        assert len(close) == 60 and found <= close and len(found) >= 59, length


def test_short_items_and_scripts_without_spaces(spark):
    long_item = "\u6211\u4eec\u660e\u5929\u65e9\u4e0a\u4e03\u70b9\u4ece\u706b\u8f66\u7ad9\u51fa\u53d1\u53bb\u5317\u4eac"
    items = [(1, "Zanzibar"), (2, "dark blue"), (3, "it is not"), (4, "the capital city of France?"), (5, long_item), (6, "\u5317\u4eac"), (7, "!?")]
    texts = [
        "Where? ZANZIBAR. It is; not dark blue", "zanzibars dark-blue it isn't", "see the capital city, of France", "the capital city of Spain",
        "\u4ed6\u8bf4" + long_item[:9] + "\u5c0f" + long_item[10:] + "\u4e86", "dark", "blue dark", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.find_benchmark_passages(docs, bench).collect()}
    assert found == {(0, 1, 0), (0, 2, 0), (0, 3, 0), (1, 2, 0), (2, 4, 0), (4, 5, 1), (4, 6, 0)}
    assert {r.doc_id for r in contamination.drop_contaminated(docs, bench).collect()} == set(range(9)) - {4}


def test_passage_search_equals_a_plain_search():
    rng = random.Random(11)
    words = [rng.getrandbits(63) for _ in range(30)]  # few words, so that short items occur by chance
    texts = [np.array(rng.choices(words, k=rng.randrange(80)), np.uint64) for _ in range(60)]
    items = []
    for k in range(60):  # passages of the texts themselves and chance sequences
        text, length = rng.choice(texts), rng.randint(1, 30)
        first = rng.randrange(max(1, len(text) - length))
        items.append((k, text[first : first + length] if k % 2 else np.array(rng.choices(words, k=length), np.uint64)))
    items = [(k, item) for k, item in items if len(item)]
    found = {(text, item): edits for text, item, _, edits in contamination.ItemIndex(items, 80).search(texts)}
    plain = {}
    for k, item in items:
        most = len(item) // 5 if len(item) >= contamination.LEAST_EDITED else 0
        for t, text in enumerate(texts):
            edits = contamination.edit_distance(item, text)[0]
            if edits <= most:
                plain[t, k] = edits
    assert set(found) <= set(plain) and all(found[pair] == 0 for pair, edits in plain.items() if edits == 0)
    assert len(found) >= 0.95 * len(plain) > 50


def test_texts_that_begin_or_end_inside_an_item():
    item = np.arange(1, 41, dtype=np.uint64) * np.uint64(2**40 + 7)
    other = np.arange(1, 60, dtype=np.uint64) * np.uint64(2**41 + 9)
    index = contamination.ItemIndex([(5, item)], 80)
    texts = [other, item[1:], other, np.concatenate([item[4:], other]), item[:-4], item]
    assert list(index.search(texts)) == [(1, 5, 0, 1), (3, 5, 0, 4), (4, 5, 0, 4), (5, 5, 0, 0)]


def test_edit_distance():
    a = np.array([1, 2, 3, 4], np.uint64)
    assert contamination.edit_distance(a, np.array([9, 1, 2, 3, 4, 9], np.uint64)) == (0, 5)
    assert contamination.edit_distance(a, np.array([9, 1, 3, 4, 9], np.uint64))[0] == 1
    assert contamination.edit_distance(a, np.array([], np.uint64))[0] == 4


def test_archive_round_trip(spark, scratch):
    html = ["<p>x</p>", None, "", "é\U0001F600" * 40_000, "<p>x</p>", "\r\n\r\nWARC/1.1\r\n" * 9_000, "one", "<p>x</p>"]
    rows = [(k, f"http://a.example/{k}\n", h) for k, h in enumerate(html)] + [(7, "again", "<p>x</p>"), (None, None, "two")]
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    warc.write_archives(pages, f"{scratch}/archives")
    found = warc.read_archives(spark, f"{scratch}/archives").collect()
    assert len(found) == len(rows) and all(r.intact for r in found)
    last = {h or "": max(p for p, _, g in rows if (g or "") == (h or "") and p is not None) for p, _, h in rows if p is not None}
    for page, _, text in rows:
        payload = (text or "").encode()
        for r in (r for r in found if r.page_id == page):
            first = page is None or last[text or ""] == page
            assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[text or ""]))
            assert r.payload_bytes == len(payload) and r.payload_digest == warc.payload_digest(payload)
            assert r.payload == (bytearray(payload) if first else None)


def test_missing_segment_is_reported():
    records = list(warc.page_records(1, "u", b"x" * 200_000, None))
    assert len(records) == 4
    import gzip
    data = gzip.compress(b"".join(r + b"\r\n\r\n" for r in records))
    blocks = [b for _, b in warc.parse_archive(data)]
    assert warc.decode_body(b"".join(blocks)) == b"x" * 200_000


def brute_groups(rows: list[tuple]) -> dict:
    """Set size, smallest linked doc_id and links of each document, by comparing sets that share a shingle."""
    sets, owners, links = {}, defaultdict(list), defaultdict(int)
    for doc, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for s in sets[doc]:
            owners[s].append(doc)
    label = {doc: doc for doc in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in sets:
        common = defaultdict(int)
        for s in sets[a]:
            for b in owners[s]:
                common[b] += b < a
        for b, n in common.items():
            if n and 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                low, high = sorted((root(a), root(b)))
                label[high] = low
                links[a] += 1
                links[b] += 1
    return {doc: (len(s), root(doc), links[doc]) for doc, s in sets.items()}


def test_near_duplicate_groups(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jaccard, "COMPARED_SETS", 20)  # so that groups are split into blocks
    monkeypatch.setattr(jaccard, "RANGE_ENTRIES", 2_000)
    rng = random.Random(3)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text) for r in docs]
    base = [f"w{rng.randrange(50)}" for _ in range(120)]
    for n in (4, 5, 9, 12, 14, 18, 25, 60, 120):  # chains of near copies at every size class
        for _ in range(25):
            words = base[:n]
            for _ in range(rng.randrange(3)):
                words[rng.choice([0, -1])] = rng.choice("xyz")
            rows.append((10_000 + len(rows), " ".join(words).upper()))
    rows += [(20_000 + k, t) for k, t in enumerate([None, "", " \n ", None, "one", "One ", "a b c d", "a\tb\nc d"])]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as shingle")
    found = jaccard.similar_documents(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_groups(rows)
    assert len(found) == len(rows)
    assert jaccard.similar_documents(table.limit(0)).count() == 0


def test_an_id_keeps_its_unique_text_when_another_is_a_copy(spark):
    copy, unique = "one two three four five six seven", "quite another text that nobody else has"
    rows = [(1, copy), (5, copy), (5, unique), (5, unique), (None, copy), (6, None)]
    kept = jaccard.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, copy), (5, unique), (None, copy), (6, None)} and len(kept) == 4
