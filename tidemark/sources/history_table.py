"""The history table: hash-distributed by owner, with its column limits enforced.

Parquet does not enforce ``NOT NULL`` or ``VARCHAR(n)``, so rows are checked
before the write and those that break a limit go to a rejects table with
the reason.  The table is bucketed on the owner (and sorted by owner and
start within buckets), so owner lookups read one bucket and joins on the
owner with another bucketed table need no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.spec import MAX_PAYLOAD_CHARS

REQUIRED = ["source_id", "owner_id", "effective_start_ts", "asset_info", "is_current", "op_type"]


def limit_violation(max_chars: int = MAX_PAYLOAD_CHARS, owner: str = "owner_id",
                    payload: str = "asset_info") -> Column:
    """The first limit a history row breaks, or null when it fits the table."""
    required = [owner if c == "owner_id" else payload if c == "asset_info" else c for c in REQUIRED]
    reason = None
    for c in required:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"null_{c}")) if reason is None else reason.when(cond, F.lit(f"null_{c}"))
    return (reason
            .when(F.length(payload) > F.lit(max_chars), F.lit(f"{payload}_too_long"))
            .when(F.length("op_type") > F.lit(1), F.lit("op_type_too_long")))


def split_by_limits(history: DataFrame, max_chars: int = MAX_PAYLOAD_CHARS, owner: str = "owner_id",
                    payload: str = "asset_info") -> tuple[DataFrame, DataFrame]:
    """``(rows that fit, rejects with reason)``; together they are the input."""
    r = history.withColumn("_limit", limit_violation(max_chars, owner, payload))
    ok = r.where(F.col("_limit").isNull()).drop("_limit")
    bad = r.where(F.col("_limit").isNotNull()).withColumnRenamed("_limit", "reason")
    return ok, bad


def write_history_table(history: DataFrame, folder: str, buckets: int = 16, owner: str = "owner_id",
                        table_name: str | None = None, max_chars: int = MAX_PAYLOAD_CHARS,
                        payload: str = "asset_info") -> tuple[str, str]:
    """Write the rows that fit as a bucketed table at ``folder``; rejects beside it.

    Returns ``(table name, rejects folder)``.  The table is registered in the
    session catalog as an external table over ``folder``.
    """
    spark = history.sparkSession
    history = history.persist(StorageLevel.MEMORY_AND_DISK)  # built once for both writes
    ok, bad = split_by_limits(history, max_chars, owner, payload)
    name = table_name or f"tidemark_history_{uuid.uuid4().hex[:12]}"
    rejects = folder.rstrip("/") + "_rejects"
    try:
        (ok.write.format("parquet").mode("errorifexists")
         .bucketBy(buckets, owner).sortBy(owner, "effective_start_ts")
         .option("path", folder).saveAsTable(name))
        bad.write.mode("errorifexists").parquet(rejects)
    finally:
        history.unpersist()
    return name, rejects
