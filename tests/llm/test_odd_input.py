"""Clashing column names, very long texts and the whole pipeline on odd rows. All texts are made up."""

from __future__ import annotations

import random
import time

import corpus_pipeline
from colloq.llm import language, quality, secrets, toxicity, urls
from colloq.llm.urls import UrlRule, site_rule


def test_quality_keeps_columns_of_any_name(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame(
        [(1, text, 0.5, 3, False, "a"), (2, "short", 0.1, 4, True, None), (None, text, None, None, None, "b")],
        "doc_id long, text string, score double, n_words int, kept boolean, _row string")
    none = spark.createDataFrame([], "doc_id long")
    assert {tuple(r) for r in quality.keep_good(docs, none).collect()} == {
        (1, text, 0.5, 3, False, "a"), (None, text, None, None, None, "b")}
    judged = {r.doc_id: r for r in quality.judge_quality(docs, none).collect()}
    assert (judged[1].n_words, judged[1].kept, judged[2].n_words, judged[2].kept) == (40, True, 1, False)


def test_url_rules_without_tokens_and_with_equal_names(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.com/x", "own"), (2, "http://b.community/", "own"), (3, None, "own"), (4, "http://c.org/1-2", "own")],
        "page_id long, url string, host string")
    rules = [site_rule("block", "com", ""), UrlRule("digits", "block", r"\d-\d", ()), UrlRule("digits", "block", "nowhere", ("nowhere",))]
    found = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert {k: (r.host, r.verdict) for k, r in found.items()} == {
        1: ("a.com", "block"), 2: ("b.community", "block"), 3: ("", "allow"), 4: ("c.org", "block")}


def test_letters_beyond_16_bits_are_letters():
    assert (language._letter_codes("\U00020020\U00020041") != 32).all()
    assert (language._letter_codes("\U0001F600 1") == 32).all()


def test_texts_full_of_exceptions_and_secrets_take_little_time(spark):
    lexicon = toxicity.Lexicon({"clown": 2.0, "trash": 1.0}, ("clown fish", "trash can"))
    begun = time.monotonic()
    assert lexicon.measure("clown fish trash can " * 40_000) == (0.0, 0.0)
    assert lexicon.measure("clown fish clown " * 3)[0] > 0
    rng = random.Random(1)
    text = " ".join(rng.randbytes(16).hex() for _ in range(30_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secrets.find_spans(docs).first().spans
    assert time.monotonic() - begun < 60
    assert [(s.start, s.end) for s in spans if s.kind == "hex"] == [(33 * k, 33 * k + 32) for k in range(30_000)]


def test_many_secrets_of_a_text_are_replaced(spark):
    rng = random.Random(2)
    values = [rng.randbytes(16).hex() for _ in range(900)]
    text = "".join(f"token={v} and\n" for v in values)
    docs = spark.createDataFrame([(1, text, "s"), (2, None, "s")], "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean == {1: "[secret] and\n" * 900, 2: None}


def test_pipeline_on_odd_rows(spark, data_dir, scratch):
    rng = random.Random(3)
    body = lambda seed: " ".join(random.Random(seed).choice(["river", "stone", "light", "green", "walks", "over"]) + str(rng.randrange(999)) for _ in range(80))
    first = body(1)
    item = " ".join(f"benchmark{k}" for k in range(30))
    docs = [(1, first, "en", "s", 1, "x"), (2, first, "en", "s", 1, "x"), (3, first + " end", None, None, None, None),
            (4, body(4) + " " + item, "en", "s", 1, "x"), (5, None, None, None, None, None), (6, "", "en", "s", 0, "x"),
            (7, body(7) + " token=" + "ab34" * 8, "en", "s", 1, "x"), (7, body(8), "en", "s", 1, "x"), (None, body(9), "en", "s", 1, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id or -1) for r in rows) == [-1, 1, 7, 7]
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)
