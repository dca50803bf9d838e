"""DuckDB statements that state what the collocation queries return.

They are independent checks of the Spark plans: tests run them over the same
Parquet tables, registered as views under their table names, and compare rows.
The building blocks below are common table expressions shared by the
per-query statements that sit beside each query's code.
"""

from __future__ import annotations

from colloq.functions.records import TWO_WORDS
from colloq.functions.text import EDGE_SPACE

# Parsed raw records: typed fields and the first failed field test.
PARSED_CTE = r"""
parsed AS (
  SELECT record_id, source_file, loaded_at, value, f[1] AS ngram, len(f) AS nf,
         CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[2], ' ') AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(f[3], ' ') AS BIGINT) END AS match_count
  FROM (SELECT *, string_split(value, chr(9)) AS f FROM ngram_lines)),
checked AS (
  SELECT *, CASE WHEN nf < 3 THEN 'missing_field'
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN match_count IS NULL OR match_count < 0 THEN 'bad_count' END AS reason
  FROM parsed)"""

# Well-formed two-word records with their decade.
BIGRAMS_CTE = PARSED_CTE + f""",
bigrams AS (
  SELECT record_id, source_file, loaded_at, ngram, year,
         CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         regexp_extract(ngram, '{TWO_WORDS}', 1) AS w1,
         regexp_extract(ngram, '{TWO_WORDS}', 2) AS w2,
         match_count
  FROM checked
  WHERE reason IS NULL AND regexp_matches(ngram, '{TWO_WORDS}'))"""

# The cleaned stop list.
STOP_CTE = f"""
stop AS (
  SELECT DISTINCT word FROM (
    SELECT regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '{EDGE_SPACE}', '', 'g') AS word
    FROM stop_lines)
  WHERE word <> '')"""

# Two-word rows without stop words, their pair counts, marginals, scores and
# the decade NPMI sum.
SCORED_CTE = BIGRAMS_CTE + "," + STOP_CTE + """,
clean AS (
  SELECT * FROM bigrams
  WHERE w1 NOT IN (SELECT word FROM stop) AND w2 NOT IN (SELECT word FROM stop)),
pairs AS (
  SELECT decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS c12 FROM clean GROUP BY decade, w1, w2),
counts AS (
  SELECT *,
         CAST(sum(c12) OVER (PARTITION BY decade, w1) AS BIGINT) AS c1,
         CAST(sum(c12) OVER (PARTITION BY decade, w2) AS BIGINT) AS c2,
         CAST(sum(c12) OVER (PARTITION BY decade) AS BIGINT) AS n
  FROM pairs),
pmis AS (
  SELECT *,
         CASE WHEN n <> 0 THEN c12 / n END AS p12,
         CASE WHEN c12 > 0 AND c1 > 0 AND c2 > 0 AND n > 0
              THEN ln(c12) + ln(n) - ln(c1) - ln(c2) END AS pmi
  FROM counts),
scored AS (
  SELECT *, CASE WHEN pmi IS NOT NULL AND p12 > 0 AND p12 <> 1 THEN -pmi / ln(p12) END AS npmi
  FROM pmis),
summed AS (SELECT *, sum(npmi) OVER (PARTITION BY decade) AS npmi_sum FROM scored)"""


def keep_sql(min_npmi: float = 0.5, rel_min_npmi: float = 0.2, max_npmi: float = 0.99999) -> str:
    return (f"npmi < {max_npmi!r} AND (npmi >= {min_npmi!r} OR npmi >= {rel_min_npmi!r} * npmi_sum)")


def statement(ctes: str, body: str) -> str:
    """``WITH <ctes>, <body>``; ``body`` may open with more CTEs before its SELECT."""
    body = body.strip()
    joiner = ",\n" if not body.upper().startswith("SELECT") else "\n"
    return "WITH " + ctes.strip() + joiner + body
