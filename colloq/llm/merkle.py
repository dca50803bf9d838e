"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Leaves are grouped into trees; every eight consecutive nodes of a level become
one node, until a single one is left. The roots of all trees are the leaves of
one more tree.

Nodes are kept in an append log. A builder takes an aligned run of up to 512
nodes and appends each node above them as soon as its last child is there, which
is postorder. The place of a node in such a segment follows from its level and
index alone, so a proof reads the siblings it needs without any index. What is
left above the segments is built in the same way, so no task holds more than one
segment, whatever the size of a tree.

Hashes are SHA-256 in lowercase hexadecimal text, of concatenated inputs.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from colloq.llm.tables import join_counted, number_rows
from colloq.session import materialize

WIDTH = 8  # children of a node
LEVELS = 3  # levels that a segment of the log adds
SPAN = WIDTH**LEVELS  # nodes that a segment starts from
HEX = 64  # characters of a hash

STEPS = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def row_hash(columns: list[Column]) -> Column:
    """Hash of a row: each value as byte count, colon and text, or ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The nodes of a subtree of ``height`` levels above ``leaves`` in the order of their completion."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(height)]
    for k, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < WIDTH and k < len(leaves):
                break
            node = sha256("".join(run).encode()).hexdigest()
            log.append(node)
            run.clear()
    return log


def postorder(level: int, index: np.ndarray, leaves: int, height: int) -> np.ndarray:
    """Places in the log of nodes of one level, from the sizes of the subtrees in front of them."""
    seen = np.minimum((index + 1) * WIDTH**level, leaves)  # leaves appended when the node is complete
    through = sum(-(-seen // WIDTH**k) for k in range(level + 1))
    return through + sum((seen - 1) // WIDTH**k for k in range(level + 1, height + 1)) - 1


def _height(nodes: int) -> int:
    """Levels above a segment of a tree with so many nodes at the segment's base."""
    return next((h for h in range(LEVELS) if WIDTH**h >= nodes), LEVELS)


def build_log(leaves: DataFrame) -> list[DataFrame]:
    """The log of all trees as stored tables of segments, lowest levels first.

    ``leaves`` has tree (a string, not null), place, n and hash. A segment is a
    row of tree, place (among the segments of its table), n (nodes at its base in
    the whole tree) and nodes, its hashes one after the other; the last is the
    segment's root.
    """
    def build(key: tuple, nodes: pa.Table) -> pa.Table:
        order = np.argsort(nodes["place"].to_numpy())
        n = nodes["n"][0].as_py()
        log = append_nodes(nodes["hash"].take(order).to_pylist(), _height(n))
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "n": [n], "nodes": ["".join(log)]})

    tables = []
    while True:
        runs = leaves.select("tree", F.floor(F.col("place") / SPAN).alias("run"), "place", "n", "hash")
        tables.append(materialize(
            runs.groupBy("tree", "run").applyInArrow(build, "tree string, place long, n long, nodes string")))
        unfinished = tables[-1].where(F.col("n") > SPAN)
        if unfinished.isEmpty():
            return tables
        leaves = unfinished.select(
            "tree", "place", F.ceil(F.col("n") / SPAN).alias("n"), F.right("nodes", F.lit(HEX)).alias("hash"))


def tree_roots(log: list[DataFrame]) -> DataFrame:
    """(tree, hash): the root of every tree."""
    tops = [t.where(F.col("n") <= SPAN).select("tree", F.right("nodes", F.lit(HEX)).alias("hash")) for t in log]
    return reduce(DataFrame.union, tops)


def _with_steps(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """``rows`` with the steps from each to the root, read from the segment above it and that segment's own steps."""
    def prove(found: pa.Table, above: pa.Table) -> pa.Table:
        nodes, n, further = (above[c][0].as_py() for c in ("nodes", "n", "steps"))
        places = found["place"].to_numpy() % SPAN
        height = _height(n)
        count = min(SPAN, n - int(found["place"][0].as_py()) // SPAN * SPAN)
        steps = []
        for level in range(height):
            at = postorder(level, np.arange(-(-count // WIDTH**level)), count, height) * HEX
            row = "".join([nodes[a : a + HEX] for a in at.tolist()])
            steps.append([
                (row[k // WIDTH * WIDTH * HEX : k * HEX], row[(k + 1) * HEX : (k // WIDTH + 1) * WIDTH * HEX])
                for k in range(len(at))])
        tail = [(s["left"], s["right"]) for s in further]
        flat = [s for k in places.tolist() for s in [steps[h][k // WIDTH**h] for h in range(height)] + tail]
        pairs = pa.StructArray.from_arrays(
            [pa.array([s[side] for s in flat], pa.string()) for side in (0, 1)], ["left", "right"])
        ends = np.arange(len(places) + 1, dtype=np.int32) * (height + len(tail))
        return found.drop_columns(["run"]).append_column("steps", pa.ListArray.from_arrays(pa.array(ends), pairs))

    schema = StructType([*rows.schema.fields, StructField("steps", STEPS)])
    runs = rows.withColumn("run", F.floor(F.col("place") / SPAN))
    return (
        runs.groupBy("tree", "run").cogroup(segments.withColumnRenamed("place", "run").groupBy("tree", "run"))
        .applyInArrow(prove, schema))


def proofs(rows: DataFrame, log: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``rows`` (tree, place and any other columns) with ``steps`` from their leaves to the root.

    A step holds the hashes to the left and to the right of a node among its
    parent's children. ``above`` (tree, steps) continues the steps of each tree.
    """
    segments = None
    for table in reversed(log):
        top = table.where(F.col("n") <= SPAN)
        top = top.withColumn("steps", F.array().cast(STEPS)) if above is None else join_counted(top, above, "tree")
        if segments is not None:
            top = top.unionByName(_with_steps(table.where(F.col("n") > SPAN), segments))
        segments = top
    return _with_steps(rows, segments)


def fold(leaf: str | Column, steps: str | Column) -> Column:
    """The root that follows from a leaf's hash and the steps of its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Roots and proofs of all ``leaves`` (tree, hash and any other columns).

    ``tree`` is a string that is not null; a tree's leaves ascend by ``order``,
    where nulls come first and equal rows are interchangeable. Returns the leaves
    with subroot (of their tree), root and steps; no rows give no rows.
    """
    placed = materialize(number_rows(leaves, "tree", order))
    log = build_log(placed)
    roots = materialize(tree_roots(log))
    forest = materialize(number_rows(
        roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "tree", ["name"]))
    top = build_log(forest)
    root = tree_roots(top).first()
    above = materialize(proofs(forest.drop("n", "hash"), top).select(F.col("name").alias("tree"), "steps"))
    rows = proofs(placed.drop("n"), log, above)
    return join_counted(rows, roots.withColumnRenamed("hash", "subroot"), "tree").withColumn(
        "root", F.lit(root and root["hash"]).cast("string"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document, checked once more after some texts were put into lower case.

    One tree per language. Every third document (by the checksum of its id) is
    checked with its text altered, to show that the proof then fails where the
    text had capitals. Null values have a form of their own, also a null language.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    named = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
        row_hash([*named, F.col("text")]).alias("hash"),
        F.when(altered, row_hash([*named, lower])).alias("altered"))
    rows = manifest(materialize(leaves), ["doc_id", "hash"])
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return rows.select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("altered", "hash"), "steps").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
