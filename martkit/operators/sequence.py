"""Neighbouring rows within a key, without gathering a key's rows in one task.

A window partitioned by the key alone sends every row of a key to one task,
so a key holding a third of the data is processed by one task.  Here the
window runs per (key, bucket) instead, where the bucket is a coarse function
of the ordering column (such as its day), and the row next to each bucket's
edge is carried over from the neighbouring non-empty bucket of the same key
through a small table with one row per (key, bucket).  The ordering column
must be unique within a key and the bucket must not decrease along it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, key: str, order: str, columns: Sequence[str],
                   bucket: Column, direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Adds ``<prefix><c>`` for each of ``columns``: the value of the previous
    (or next) row of the same key in ``order`` order; NULL at the key's edge."""
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    cols = list(dict.fromkeys([order, *columns]))
    tagged = df.withColumn("_bucket", bucket)
    shift = F.lag if direction == "previous" else F.lead
    sort = F.col(order).asc() if direction == "previous" else F.col(order).desc()
    within = Window.partitionBy(key, "_bucket").orderBy(order)
    local = tagged.withColumn("_edge", F.row_number().over(
        Window.partitionBy(key, "_bucket").orderBy(sort)) == 1)
    for c in columns:
        local = local.withColumn(f"_in_{c}", shift(c).over(within))
    # One row per (key, bucket): the bucket's last (or first) row.
    pick = F.max_by if direction == "previous" else F.min_by
    ends = tagged.groupBy(key, "_bucket").agg(pick(F.struct(*cols), F.col(order)).alias("_end"))
    carried = ends.select(F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"), shift("_end").over(
        Window.partitionBy(key).orderBy("_bucket")).alias("_carry"))
    # NULL keys and buckets form groups of their own, as in a window.
    same = F.col(key).eqNullSafe(F.col("_ck")) & F.col("_bucket").eqNullSafe(F.col("_cb"))
    joined = local.join(carried, same, "left")
    return joined.select(*df.columns, *[
        F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}")
        for c in columns])


def number_within(df: DataFrame, key: str, order: str, bucket: Column,
                  name: str = "row_no") -> DataFrame:
    """Adds 1, 2, ... per key in ``order`` order, numbering each (key, bucket) apart.

    Rows are counted per (key, bucket); the running total of the earlier
    buckets of the key (a window over the small count table) is the offset
    of each bucket, and rows are numbered within their bucket.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(F.col(key).alias("_ck"), F.col("_bucket").alias("_cb")).agg(
        F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_ck").orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_ck", "_cb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    same = F.col(key).eqNullSafe(F.col("_ck")) & F.col("_bucket").eqNullSafe(F.col("_cb"))
    numbered = tagged.withColumn("_rn", F.row_number().over(
        Window.partitionBy(key, "_bucket").orderBy(order)))
    return (numbered.join(offsets, same, "left")
            .select(*df.columns, (F.col("_off") + F.col("_rn")).cast("int").alias(name)))
