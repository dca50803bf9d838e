"""Sources and sinks: a SequenceFile corpus and a text stop list through the
command line, compared with the same rows run as DataFrames."""

from __future__ import annotations

import os

import pytest

from colloq.__main__ import main
from colloq.operators import text as T
from colloq.params import RunParams, Thresholds
from colloq.plans.collocations import extract_collocations, select_top
from colloq.plans.corpus import Corpus
from colloq.plans.stages import sort_collocations
from colloq.sources.readers import read_ngram_sequencefile, read_text_lines
from helpers import data_root


def test_sequencefile_round_trip_and_cli(spark, scratch):
    raw = spark.read.parquet(f"{data_root()}/sf0.001/ngram_lines.parquet").select("record_id", "value")
    rows = raw.collect()
    seq = f"{scratch}/corpus.seq"
    # Keys above 2^31 are written as LongWritable.
    spark.sparkContext.parallelize([(2**40 + r.record_id, r.value) for r in rows], 4).saveAsSequenceFile(seq)
    back = read_ngram_sequencefile(spark, seq)
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in rows)

    stops_path = f"{scratch}/stops.txt"
    lines = [r.line for r in spark.read.parquet(f"{data_root()}/sf0.001/stop_lines.parquet").orderBy("line_no").collect()]
    with open(stops_path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\r\n")
    out = f"{scratch}/top"
    main(["collocations", seq, stops_path, out, "0.5", "0.2", "0.99999", "1.0", "--raw-format", "sequencefile"])
    written = sorted(tuple(l.value.split("\t")[:3]) for l in spark.read.text(out).collect())
    stops = read_text_lines(spark, stops_path).withColumnRenamed("value", "line")
    expected = extract_collocations(raw, stops).collect()
    assert written == sorted((str(r.decade), r.w1, r.w2) for r in expected)
    with pytest.raises(Exception):
        main(["collocations", seq, stops_path, out, "--raw-format", "sequencefile"])


def test_wordcount_cli(spark, scratch):
    text = f"{scratch}/text"
    # Made-up lines with CR LF endings and runs of separators.
    with open(f"{scratch}/lines.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("a b  a\r\n\tc\fa\r\n\r\n")
    main(["wordcount", f"{scratch}/lines.txt", text])
    got = {l.value.split("\t")[0]: int(l.value.split("\t")[1]) for l in spark.read.text(text).collect()}
    assert got == {"a": 3, "b": 1, "c": 1}
    assert got == {r.word: r["count"] for r in T.word_count(read_text_lines(spark, f"{scratch}/lines.txt")).collect()}


def test_stop_words_from_a_text_file(spark, scratch):
    from colloq.sources.readers import read_stop_words

    path = f"{scratch}/stops.txt"
    # Made-up stop list with a byte-order mark, CR LF endings, padding and a blank line.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\ufeffthe\r\n of \r\n\r\nThe\r\nthe\n")
    assert sorted(r.word for r in read_stop_words(spark, path).collect()) == ["The", "of", "the"]


def test_stored_scores_select_and_sort(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    inputs = [f"{folder}/ngram_lines.parquet", f"{folder}/stop_lines.parquet"]
    main(["score", *inputs, f"{scratch}/scores", "--stops-format", "parquet"])
    main(["select", f"{scratch}/scores", f"{scratch}/top", "0.8", "--top-n", "3"])
    corpus = Corpus(spark, folder)
    expected = select_top(corpus.scored, RunParams(min_npmi=0.8, top_n=3)).collect()
    lines = [tuple(r.value.split("\t")[:3]) for r in spark.read.text(f"{scratch}/top").collect()]
    assert sorted(lines) == sorted((str(r.decade), r.w1, r.w2) for r in expected)

    main(["sort", f"{scratch}/scores", f"{scratch}/sorted", "0.7"])
    kept = sort_collocations(corpus.scored, Thresholds(min_npmi=0.7)).orderBy("decade", "position").collect()
    written = {}
    for part in sorted(os.listdir(f"{scratch}/sorted")):
        if "=" in part:
            files = [f for f in os.listdir(f"{scratch}/sorted/{part}") if f.endswith(".txt")]
            assert len(files) == 1
            with open(f"{scratch}/sorted/{part}/{files[0]}", encoding="utf-8", newline="") as fh:
                written[int(part.split("=")[1])] = [tuple(line.split("\t")[:3]) for line in fh.read().split("\n")[:-1]]
    assert written == {d: [(str(r.decade), r.w1, r.w2) for r in kept if r.decade == d] for d in {r.decade for r in kept}}
