"""Command line.

    python -m colloq collocations RAW STOPS OUT [min_npmi [rel_min_npmi [max_npmi [sample_rate]]]]
        [--top-n N] [--raw-format parquet|sequencefile|text] [--stops-format text|parquet]

Writes ``decade TAB w1 TAB w2 TAB npmi`` lines of the top pairs per decade to
OUT, which must not exist yet.

    python -m colloq score RAW STOPS SCORES [--raw-format ...] [--stops-format ...]

Stores the scores of all pairs as Parquet, for the next two commands.

    python -m colloq select SCORES OUT [min_npmi [rel_min_npmi [max_npmi]]] [--top-n N]

Tries thresholds on stored scores, without counting again; writes the same lines.

    python -m colloq sort SCORES OUT [min_npmi [rel_min_npmi [max_npmi]]]

Writes every kept pair, strongest first, with one file for each decade.

    python -m colloq wordcount TEXT OUT

Writes ``word TAB count`` lines for every word of the text files under TEXT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from colloq.operators import records as R
from colloq.operators import text as T
from colloq.params import (DEFAULT_MAX_NPMI, DEFAULT_MIN_NPMI, DEFAULT_REL_MIN_NPMI, DEFAULT_SAMPLE_RATE,
                           DEFAULT_TOP_N, RunParams, Thresholds)
from colloq.plans.collocations import extract_collocations, score_rows, select_top
from colloq.plans.stages import sort_collocations, write_sorted_collocations
from colloq.sources import readers
from colloq.sources.writers import store_table, write_tsv


def _raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "sequencefile":
        return readers.read_ngram_sequencefile(spark, path)
    if fmt == "text":
        return readers.read_text_lines(spark, path)
    return readers.read_raw_records(spark, path)


def _stops(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return readers.read_stop_lines(spark, path)
    return readers.read_text_lines(spark, path).withColumnRenamed("value", "line")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="colloq")
    sub = parser.add_subparsers(dest="command", required=True)
    corpus = argparse.ArgumentParser(add_help=False)
    corpus.add_argument("raw")
    corpus.add_argument("stops")
    corpus.add_argument("out")
    corpus.add_argument("--raw-format", choices=["parquet", "sequencefile", "text"], default="parquet")
    corpus.add_argument("--stops-format", choices=["text", "parquet"], default="text")
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("scores")
    stored.add_argument("out")
    limits = argparse.ArgumentParser(add_help=False)
    limits.add_argument("min_npmi", nargs="?", type=float, default=DEFAULT_MIN_NPMI)
    limits.add_argument("rel_min_npmi", nargs="?", type=float, default=DEFAULT_REL_MIN_NPMI)
    limits.add_argument("max_npmi", nargs="?", type=float, default=DEFAULT_MAX_NPMI)
    job = sub.add_parser("collocations", parents=[corpus, limits])
    job.add_argument("sample_rate", nargs="?", type=float, default=DEFAULT_SAMPLE_RATE)
    sub.add_parser("score", parents=[corpus])
    select = sub.add_parser("select", parents=[stored, limits])
    for command in (job, select):
        command.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    sub.add_parser("sort", parents=[stored, limits])
    wc = sub.add_parser("wordcount")
    wc.add_argument("text")
    wc.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"colloq-{args.command}").getOrCreate()
    if args.command == "wordcount":
        write_tsv(T.word_count(readers.read_text_lines(spark, args.text)), args.out, ["word", "count"])
        return
    if args.command in ("collocations", "score"):
        raw, stops = _raw(spark, args.raw, args.raw_format), _stops(spark, args.stops, args.stops_format)
    if args.command == "score":
        clean = R.drop_stop_words(R.bigram_rows(raw), R.load_stop_words(stops))
        store_table(score_rows(clean), args.out)
    elif args.command == "sort":
        thresholds = Thresholds(args.min_npmi, args.rel_min_npmi, args.max_npmi)
        write_sorted_collocations(sort_collocations(spark.read.parquet(args.scores), thresholds), args.out)
    else:
        if args.command == "collocations":
            params = RunParams(args.min_npmi, args.rel_min_npmi, args.max_npmi, args.sample_rate, args.top_n)
            top = extract_collocations(raw, stops, params)
        else:
            params = RunParams(args.min_npmi, args.rel_min_npmi, args.max_npmi, top_n=args.top_n)
            params.validate()
            top = select_top(spark.read.parquet(args.scores), params)
        write_tsv(top.orderBy("decade", "rank"), args.out, ["decade", "w1", "w2", "npmi"])


if __name__ == "__main__":
    main()
