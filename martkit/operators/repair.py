"""Mending type-2 history whose versions overlap, are empty or stay open side by side."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stretches(versions: Iterator[tuple]) -> Iterator[tuple]:
    """When each version of a key is in force: its number, begin and end (None: for ever).

    ``versions`` are (number, begin, end) by begin.  Those that have begun and not ended wait on a
    stack; the latest-starting one is on top and in force.
    """
    waiting: list[tuple] = []
    since = None
    for version in [*versions, None]:
        begin = version[1] if version else None
        while waiting:
            number, _, end = waiting[-1]
            if end is not None and end <= since:
                waiting.pop()
                continue
            if begin is not None and (end is None or end > begin):
                if since < begin:
                    yield number, since, begin
                break
            yield number, since, end
            if end is None:
                return
            since = end
            waiting.pop()
        if version:
            waiting.append(version)
            since = begin


def repair_intervals(history: DataFrame, key: str) -> DataFrame:
    """One row per unbroken stretch of time in which the same version of ``key`` is in force.

    At each instant that is the latest-starting version that holds then, so lookups as of any instant stay the
    same.  A version that others interrupt comes several times, one that is never in force not at all.  Versions
    with equal values stay separate, and gaps stay gaps.  ``history`` needs ``valid_from`` and ``valid_to``; a key
    has one version for each start.

    The versions of a key pass through one task in order; only those that have begun and not ended are held.
    """
    spans = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))) \
        .select(F.col(key).alias("key"), F.col("valid_from").alias("version"), "valid_from", "valid_to")
    key_type = history.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []

        def batch() -> pa.RecordBatch:
            kinds = [pa.infer_type([r[0] for r in found]), *[pa.timestamp("us")] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)],
                                              ["key", "version", "begin", "end"])

        for one, own in groupby(rows(batches), key=lambda r: r[0]):
            for stretch in _stretches(r[1:] for r in own):
                found.append((one, *stretch))
                if len(found) == 10_000:
                    yield batch()
                    found.clear()
        if found:
            yield batch()

    stretches = spans.repartition("key").sortWithinPartitions("key", "valid_from") \
        .mapInArrow(sweep, f"key {key_type}, version timestamp_ntz, begin timestamp_ntz, end timestamp_ntz")
    joined = history.join(stretches, (F.col(key) == F.col("key")) & (F.col("valid_from") == F.col("version")))
    new = {"valid_from": F.col("begin"), "valid_to": F.col("end")}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in history.columns])


def changed_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Versions that a repair cut, split or removed, with how many stretches are left of each.

    A stretch belongs to the latest-starting version with its values that holds at its begin.
    """
    same = [c for c in before.columns if c not in ("valid_from", "valid_to")]
    left = after.select(*[F.col(c).alias(f"_{c}") for c in same], F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    equal = F.lit(True)
    for c in same:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_{c}"))
    inside = (F.col("_from") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_from") < F.col("valid_to")))
    joined = before.join(left, (F.col(key) == F.col(f"_{key}")) & equal & inside, "left")
    whole = F.max((F.col("_from") == F.col("valid_from")) & F.col("_to").eqNullSafe(F.col("valid_to")))
    return joined.groupBy(*before.columns).agg(F.count("_from").alias("stretches"), F.coalesce(whole, F.lit(False)).alias("_whole")) \
        .where("not _whole").drop("_whole")
