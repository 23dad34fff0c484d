"""Copying tables to and from an external SQL database over JDBC.

Writes go through ``DataFrameWriter.jdbc``, one connection per partition.
Reads are split into ranges of a numeric key: the bounds come from one
``MIN``/``MAX`` query, and Spark turns them into one ``WHERE`` range per
partition, half-open so that edge values are read once, with rows whose key
is NULL added to the first range.  No row is lost or read twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: Mapping[str, str] | None = None, batch_size: int = 10000) -> None:
    """Writes ``df`` to ``table``; ``overwrite`` truncates rather than drops when it can."""
    props = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest non-NULL key, read with one aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).collect()[0]
    return row[0], row[1]


def read_table(spark: SparkSession, url: str, table: str, partition_column: str,
               num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reads ``table`` in parallel, one range of ``partition_column`` per partition."""
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    if lo is None:
        # Every key is NULL (or the table is empty): one unsplit read.
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=num_partitions,
                           properties=props)


def range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """Explicit half-open range predicates covering every value and NULL exactly once.

    An alternative to bound-based splitting for callers that pass predicates
    to ``DataFrameReader.jdbc``.
    """
    parts = max(1, min(parts, hi - lo + 1))
    step = (hi - lo + 1) / parts
    edges = [lo + round(i * step) for i in range(parts)] + [hi + 1]
    preds = []
    for i in range(parts):
        cond = f"{column} >= {edges[i]} AND {column} < {edges[i + 1]}"
        if i == 0:
            cond = f"({cond}) OR {column} IS NULL"
        preds.append(cond)
    return preds
