"""Secret scan: credential-like spans, told apart by how far they spread.

Patterns find candidates. A candidate whose value appears with many owners or in
many different texts is a widely copied example; one that stays with an owner or
two and in few texts looks live.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colloq.llm.tables import join_counted
from colloq.session import materialize

# kind: pattern, group that holds the value, least length of the value
BASE_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
MORE_KINDS = {
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 26),
    "forge": (r"gh[opsu]_[A-Za-z0-9]{36,}", 0, 40),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "private": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 64),
    "login": (r"://[^/\s:@]+:([^/\s:@]{6,})@", 1, 6),
}
KINDS = BASE_KINDS | MORE_KINDS
COPIED_OWNERS = 3  # a value with so many distinct owners counts as a copied example
COPIED_TEXTS = 10  # and so does one in so many distinct texts, even of a single owner
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:long>"
CUT = "struct<start:int,end:int>"
TOGETHER = 200  # items that are added to one array before the next is begun, as adding copies the array


def _added(lists: Column, item: Column) -> dict[str, Column]:
    """``lists`` (fields done, a list of lists, and last) with one more item."""
    full = F.size(lists["last"]) >= TOGETHER
    return {
        "done": F.when(full, F.array_append(lists["done"], lists["last"])).otherwise(lists["done"]),
        "last": F.when(full, F.array(item)).otherwise(F.array_append(lists["last"], item))}


def _empty(kind: str) -> list[Column]:
    return [F.array().cast(f"array<array<{kind}>>").alias("done"), F.array().cast(f"array<{kind}>").alias("last")]


def _all(lists: Column) -> Column:
    return F.flatten(F.array_append(lists["done"], lists["last"]))


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind. The texts between matches give the matches' places."""
    pattern, group, least = KINDS[kind]
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), F.xxhash64(F.rtrim(part["value"], F.lit("."))).alias("value"))
        found = F.length(part["value"]) >= least
        return F.struct(end.alias("at"), *[
            F.when(found, lists).otherwise(state[name]).alias(name) for name, lists in _added(state, span).items()])

    start = F.struct(F.lit(0).alias("at"), *_empty(SPAN))
    none = F.array().cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, _all)).otherwise(none)


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: every match by start, then kind; offsets in code points.

    A null text has no spans. Matches of one kind do not overlap; those of
    different kinds may.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.sort_array(F.concat(*[_spans(text, kind) for kind in KINDS])))


def judge_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """(doc_id, text_key, spans, live): spans of each row and those that look live.

    A value's reach is its number of distinct owners and of distinct texts over
    the whole corpus. From COPIED_OWNERS owners or COPIED_TEXTS texts on it is a
    copied example. A null owner counts as one more owner, and exact copies of a
    text count once. ``live`` is a subset of ``spans``.
    """
    found = materialize(find_spans(docs.select(
        "doc_id", "text", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner")))
        .select("doc_id", "owner", F.xxhash64("text").alias("text_key"), "spans"))
    values = found.select("doc_id", "owner", "text_key", F.explode("spans").alias("span"))
    places = F.array(F.struct(F.lit(True).alias("owns"), F.xxhash64("owner").alias("key")),
                     F.struct(F.lit(False).alias("owns"), F.col("text_key").alias("key")))
    copied = (
        values.select(F.col("span.value").alias("value"), F.explode(places).alias("place")).distinct()
        .groupBy("value").agg(F.count_if("place.owns").alias("owners"), F.count_if(~F.col("place.owns")).alias("texts"))
        .where((F.col("owners") >= COPIED_OWNERS) | (F.col("texts") >= COPIED_TEXTS)))
    live = (
        values.select("doc_id", "text_key", "span", F.col("span.value").alias("value")).distinct()
        .join(copied, "value", "left_anti")
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("span")).alias("live")))
    live = live.withColumnsRenamed({"doc_id": "live_id", "text_key": "live_key"})
    same = F.col("doc_id").eqNullSafe(F.col("live_id")) & F.col("text_key").eqNullSafe(F.col("live_key"))
    return found.join(live, same, "left").select(
        "doc_id", "text_key", "spans", F.coalesce("live", F.array().cast(f"array<{SPAN}>")).alias("live"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs`` with each live-looking secret in ``text`` replaced by ``[secret]``.

    Overlapping spans are replaced as one. Copied examples and all other text
    stay as they are, and so do n_chars and the remaining columns.
    """
    def merge(state: Column, span: Column) -> Column:
        """Widen the open cut, or close it and open the next."""
        cut = state["cut"]
        apart = cut.isNotNull() & (span["start"] >= cut["end"])
        end = F.when(apart, span["end"]).otherwise(F.greatest(cut["end"], span["end"]))
        start = F.when(apart, span["start"]).otherwise(F.coalesce(cut["start"], span["start"]))
        return F.struct(F.struct(start.alias("start"), end.alias("end")).alias("cut"), *[
            F.when(apart, lists).otherwise(state[name]).alias(name) for name, lists in _added(state, cut).items()])

    none = F.struct(F.lit(None).cast(CUT).alias("cut"), *_empty(CUT))
    live = materialize(
        judge_secrets(docs, owner).where(F.size("live") > 0)
        .select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("text_key").alias("_text_key"),
                F.aggregate("live", none, merge, lambda s: F.array_append(_all(s), s["cut"])).alias("_cuts")).distinct())
    text, cuts = F.col("text"), F.col("_cuts")
    before = F.transform(cuts, lambda cut, k: F.substring(
        text, F.coalesce(F.get(cuts, k - 1)["end"], F.lit(0)) + 1,
        cut["start"] - F.coalesce(F.get(cuts, k - 1)["end"], F.lit(0))))
    clean = F.concat(F.array_join(before, "[secret]"), F.lit("[secret]"),
                     F.substring(text, F.element_at(cuts, -1)["end"] + 1, F.length(text)))
    keyed = docs.withColumns({"_id": F.coalesce("doc_id", F.lit(-1)), "_text_key": F.xxhash64("text")})
    return join_counted(keyed, live, ["_id", "_text_key"]).withColumn(
        "text", F.when(cuts.isNull(), text).otherwise(clean)).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans and their verdicts for every document of the ``documents`` table."""
    found = judge_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"), F.size("live").alias("n_live"))
