"""URL filter: many pattern rules, few regular expressions per URL.

Each rule is filed under the one of its literal tokens that is rarest among the
URLs. A URL's tokens fetch candidate rules from that index, and only those run
their regular expression. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.tables import join_counted
from colloq.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """A pattern over host and path joined, with tokens that every match contains whole.

    A rule without such tokens is tried on every URL.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    exact: bool = False  # an exact host and path rule outranks general patterns


def site_rule(verdict: str, host: str, path: str) -> UrlRule:
    """A rule for a host with its subdomains and paths that start with ``path``."""
    literal = lambda text: re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", (host + path).lower())
    return UrlRule(host + path, verdict, rf"^(?:[^/]*\.)?{literal(host)}{literal(path)}", tuple(whole), True)


SITE_RULES = [
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
]
GENERAL_RULES = [
    UrlRule(word, "block", rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,))
    for word in ("adult", "casino", "gambling", "malware", "phishing", "porn", "sex", "spam", "torrent", "warez", "xxx")
]


def _tokens(host: Column, path: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(F.concat(host, path)), "[^a-z0-9]+"), ""))


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule, pattern and verdict for column ``url``.

    Of the exact rules that fit, the longest name wins and is given as ``rule``;
    without one, the longest fitting general pattern is given as ``pattern``;
    without either the verdict is ``otherwise``. Ties go to the later name in
    the alphabet. A null url, or one without ``://``, has an empty host and path
    and fits no rule. Every row is returned once, with its other columns; columns of
    the names that are added here are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "pattern", "verdict")
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    rows = pages.withColumns({
        "host": F.translate(F.coalesce(F.regexp_extract("url", parts, 1), F.lit("")), UPPER, LOWER),
        "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))})
    table = spark.createDataFrame(
        [(k, *rule._replace(tokens=rule.tokens or ("",))) for k, rule in enumerate(rules)],
        "id int, name string, verdict string, pattern string, tokens array<string>, exact boolean")
    every = F.array().cast("array<string>") if all(rule.tokens for rule in rules) else F.array(F.lit(""))
    sites = rows.where("host <> '' or path <> ''").select("host", "path").distinct()
    seen = sites.select("host", "path", F.explode(F.concat(_tokens(F.col("host"), F.col("path")), every)).alias("token"))
    wanted = table.select("id", F.explode("tokens").alias("token"))
    uses = seen.select("token").join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").count()
    rarest = (
        wanted.join(uses, "token", "left").groupBy("id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token"))["token"].alias("token")))
    index = materialize(table.drop("tokens").join(rarest, "id"))
    fitting = (
        join_counted(seen, index, "token", "inner")
        .where(F.rlike(F.concat("host", "path"), F.col("pattern")))
        .groupBy("host", "path").agg(F.max(F.struct(
            "exact", F.length("name").alias("length"), "name", F.col("verdict").alias("verdict"))).alias("best")))
    return rows.join(fitting, ["host", "path"], "left").select(
        *pages.columns, "host", "path", F.when(F.col("best.exact"), F.col("best.name")).alias("rule"),
        F.when(~F.col("best.exact"), F.col("best.name")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page of the ``pages`` table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + GENERAL_RULES).drop("url")
