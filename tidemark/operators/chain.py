"""The next event of the same key, without putting a hot key into one task.

A validity interval ends at the time of its key's next event.  The plain way
is ``lead`` over a window partitioned by the key, but one window partition is
one task: a key holding a third of all changes would be processed by a single
core.  Here the ordered events of every key are cut into contiguous ranges of
the leading order column (buckets).  The window runs per (key, bucket); the
last row of each bucket then takes the first closing value of the key's next
non-empty bucket from a small per-bucket table (one row per key and bucket).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_BUCKETS = 65_536


def order_splits(values: DataFrame, column: str, rows_per_bucket: int,
                 count: int | None = None) -> list[float] | None:
    """Bucket edges that cut ``values[column]`` into ranges of about ``rows_per_bucket`` rows.

    Returns None when one bucket suffices.  Pass the cheapest frame that holds
    the column, such as the raw offset column of a parquet table: the row count
    comes from file footers and the quantiles read one column.  ``count`` may
    be given when known (or bounded from above) to skip counting.  At most
    ``MAX_BUCKETS`` buckets are cut; the quantile sketch's rank error is kept
    to a quarter of a bucket, so buckets stay near their intended size.
    """
    n = values.count() if count is None else count
    buckets = min(MAX_BUCKETS, math.ceil(n / max(1, rows_per_bucket)))
    if buckets <= 1:
        return None
    probs = [i / buckets for i in range(1, buckets)]
    relative_error = min(0.001, 0.25 / buckets)
    edges = values.select(F.col(column).cast("double").alias(column)) \
        .approxQuantile(column, probs, relative_error)
    edges = sorted({e for e in edges if e is not None and math.isfinite(e)})
    return edges or None


def bucket_column(df: DataFrame, column: str, edges: list[float], out: str) -> DataFrame:
    """Add ``out``: the index of the range of ``edges`` that holds ``column``.

    Ranges are contiguous and ordered, so equal values share a bucket and the
    bucket never decreases as the value rises.
    """
    from pyspark.ml.feature import Bucketizer

    tmp = f"{out}__value"
    b = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=tmp, outputCol=out,
                   handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(column).cast("double"))) \
        .withColumn(out, F.col(out).cast("int")).drop(tmp)


def next_in_order(df: DataFrame, keys: list[str], order: list[str], value: Column, out: str,
                  closes: Column | None = None, bucket: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same ``keys`` by ``order`` that closes.

    ``closes`` marks the rows that may end an earlier row (all rows when None).
    ``bucket`` names a column of contiguous ranges of ``order[0]``; with it the
    window partitions are (keys, bucket) and the gaps between buckets are
    bridged through a per-bucket table, so no task holds a whole key.
    """
    cl = F.lit(True) if closes is None else closes

    latest_first = [F.col(c).desc() for c in order]
    # Over rows in falling order a frame only grows, so each row costs the same however long its key's log is.
    before = Window.unboundedPreceding, -1

    def local(parts: list[str]) -> Column:
        if closes is None:
            return F.lead(value).over(Window.partitionBy(*parts).orderBy(*order))
        return F.last(F.when(cl, value), ignorenulls=True).over(
            Window.partitionBy(*parts).orderBy(*latest_first).rowsBetween(*before))

    if bucket is None:
        return df.withColumn(out, local(keys))

    parts = [*keys, bucket]
    d = df.withColumn("_chain_value", value).withColumn("_chain_closes", cl) \
        .withColumn("_chain_local", local(parts))
    firsts = d.groupBy(*parts).agg(
        F.min_by("_chain_value", F.when(F.col("_chain_closes"), F.struct(*order))).alias("_chain_first"))
    after = firsts.select(*parts, F.last("_chain_first", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(*before)).alias("_chain_after"))
    return (d.join(after, parts, "left")
            .withColumn(out, F.coalesce("_chain_local", "_chain_after"))
            .drop("_chain_value", "_chain_closes", "_chain_local", "_chain_after"))
