"""Word counts over free text and the collocation job over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.functions.records import decade_of
from colloq.operators import records as R
from colloq.operators import selection as SEL
from colloq.operators import text as T
from colloq.plans.collocations import OUTPUT, score_occurrences, select_top
from colloq.plans.corpus import Corpus
from colloq.sources.writers import write_tsv

# Stop list of the document job: twenty frequent function words of English,
# French, German and Spanish, matched case-sensitively.
DOCUMENT_STOP_WORDS = (
    "the of and to a in is that de la le et les der die und que el en y"
).split()


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count) over the free-text lines."""
    return T.word_count(Corpus(spark, data_dir).text_lines())


def write_word_count(counts: DataFrame, path: str) -> None:
    """``word TAB count`` lines; an existing folder is refused."""
    write_tsv(counts, path, ["word", "count"])


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, position, word) for every word occurrence of the free text."""
    return T.tokenize(Corpus(spark, data_dir).text_lines(), keep=["line_id"])


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, by count descending then word."""
    counts = T.word_count(Corpus(spark, data_dir).text_lines())
    return SEL.global_top_n(counts, n, [F.col("count").desc(), F.col("word").asc()])


def document_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word counts per synthetic year from the shared document text."""
    return T.ngrams_from_text(Corpus(spark, data_dir).documents())


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_count(Corpus(spark, data_dir).documents(), "text")


def document_collocations_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocation job over document text with the fixed stop list."""
    docs = Corpus(spark, data_dir).documents()
    rows = T.pairs_from_text(docs).withColumn("decade", decade_of(F.col("year")))
    stops = spark.createDataFrame([(w,) for w in DOCUMENT_STOP_WORDS], "word string")
    clean = R.drop_stop_words(rows, stops)
    return select_top(score_occurrences(clean)).select("decade", *OUTPUT)


# -- DuckDB statements ------------------------------------------------------

_WORDS = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word"""

TEXT_TOKENS_SQL = f"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT line_id, {_WORDS} AS t FROM text_lines)"""

TOP_WORDS_SQL = f"""
SELECT word, count, CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({WORD_COUNT_SQL}) ORDER BY rank LIMIT 100"""

DOCUMENT_WORD_COUNT_SQL = WORD_COUNT_SQL.replace("value", "text").replace("text_lines", "documents")

_DOC_PAIRS = r"""
lines AS (
  SELECT CAST(1950 + doc_id % 60 AS INTEGER) AS year, unnest(string_split(text, chr(10))) AS line
  FROM documents WHERE text IS NOT NULL),
toks AS (SELECT year, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines),
adj AS (
  SELECT year, unnest(t[1:len(t) - 1]) AS w1, unnest(t[2:len(t)]) AS w2
  FROM toks WHERE len(t) >= 2)"""

DOCUMENT_NGRAMS_SQL = f"""WITH {_DOC_PAIRS.strip()}
SELECT w1 || ' ' || w2 AS ngram, year, CAST(count(*) AS BIGINT) AS match_count FROM adj GROUP BY 1, 2"""

DOCUMENT_COLLOCATIONS_BY_DECADE_SQL = f"""WITH {_DOC_PAIRS.strip()},
stop AS (SELECT unnest(string_split('{' '.join(DOCUMENT_STOP_WORDS)}', ' ')) AS word),
pairs AS (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, w1, w2, count(*) AS c12
  FROM adj
  WHERE w1 NOT IN (SELECT word FROM stop) AND w2 NOT IN (SELECT word FROM stop)
  GROUP BY 1, 2, 3),
counts AS (
  SELECT *,
         CAST(sum(c12) OVER (PARTITION BY decade, w1) AS BIGINT) AS c1,
         CAST(sum(c12) OVER (PARTITION BY decade, w2) AS BIGINT) AS c2,
         CAST(sum(c12) OVER (PARTITION BY decade) AS BIGINT) AS n
  FROM pairs),
scored AS (
  SELECT *, -(ln(c12) + ln(n) - ln(c1) - ln(c2)) / nullif(ln(CAST(c12 AS DOUBLE) / n), 0) AS npmi
  FROM counts),
summed AS (SELECT *, sum(npmi) OVER (PARTITION BY decade) AS npmi_sum FROM scored),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(npmi, 9) DESC, w1, w2) AS pos
  FROM summed
  WHERE npmi < 0.99999 AND (npmi >= 0.5 OR npmi >= 0.2 * npmi_sum))
SELECT decade, w1, w2, npmi, CAST(pos AS INTEGER) AS rank FROM ranked WHERE pos <= 10"""
