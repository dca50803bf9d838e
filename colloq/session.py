"""Session-level helpers: where stage tables live, how stages are materialized,
and when a small side may be broadcast.

Large intermediate tables are cut from their lineage by writing them as
Parquet tables into the folder the cluster names in ``spark.checkpoint.dir``.
Small per-bucket tables are stored and counted; they are broadcast only when
the count proves them small, otherwise they take a shuffled join.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a table may have and still be broadcast to every executor; the session
# setting below overrides it.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_ROWS_KEY = "spark.colloq.broadcastMaxRows"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job stores.

    On a cluster the session must name ``spark.checkpoint.dir``: stored tables
    have to live on storage every executor can reach. Only a local-mode
    session without one gets a fresh folder of this machine.
    """
    root = checkpoint_dir(spark)
    if not root:
        try:
            master = spark.sparkContext.master
        except Exception:
            master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; stored stage tables need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="colloq-")
    return f"{root.rstrip('/')}/colloq-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table under the session's checkpoint
    folder and read back: the stage survives lost executors, later stages read
    only the columns they need, and the planner sees the table's real size. (A
    reliable ``checkpoint()`` of an unpersisted plan would compute it twice.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_rows_limit(spark: SparkSession) -> int:
    raw = spark.conf.get(BROADCAST_ROWS_KEY, None)
    return int(raw) if raw else DEFAULT_BROADCAST_ROWS


def _byte_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; sizes such as ``50MB`` are read too."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)\s*([kmgt]?)i?b?", raw).groups()
    return max(0, int(number)) * 1024 ** " kmgt".index(unit or " ")


def _approx_bytes(df: DataFrame):
    """An upper-bound style estimate of a row's size: string and binary
    lengths plus eight bytes per other column and per row."""
    parts = [F.lit(8)]
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 8)
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def sized_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Store a small side and broadcast it only if one pass over it proves it
    small: at most ``max_rows`` rows and an estimated size within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise return it for a
    shuffled join, which adaptive execution can split on a hot key because the
    stored side is not partitioned yet."""
    spark = df.sparkSession
    limit = broadcast_rows_limit(spark) if max_rows is None else max_rows
    kept = materialize(df)
    stats = kept.agg(F.count(F.lit(1)).alias("rows"), F.sum(_approx_bytes(kept)).alias("bytes")).first()
    small = stats["rows"] <= limit and (stats["bytes"] or 0) <= _byte_limit(spark)
    return F.broadcast(kept) if small else kept


def join_sized(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small`` broadcasting ``small`` only behind a size check."""
    return big.join(sized_side(small, max_rows), on, how)
