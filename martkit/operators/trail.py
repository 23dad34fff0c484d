"""Changes at their own time, taken into a type-2 history as versions.

Daily extracts show a key once a day, so a value that was set and changed again in between is
lost.  Here each change becomes a version that starts when the change was made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.history import VALID_FROM, VALID_TO, tracked_change
from martkit.operators.sequence import with_neighbour


def apply_changes(history: DataFrame, changes: DataFrame, key: str, settable: Sequence[str], tracked: Sequence[str],
                  changed_at: str = "changed_at") -> DataFrame:
    """The whole history after ``changes``: one row per key and instant, with a struct ``value`` per settable column.

    A NULL struct leaves the column as it was; a struct holding NULL sets it to NULL.  A change after the start of a
    key's open version that makes a tracked column differ closes this version and opens the next.  Other changes open
    none, but the next version carries them.  Keys without an open version stay as they are, and applying the same
    changes again changes nothing.  A key may have one open version.

    The values in force at a change are the last ones set: on the same day, by a window over the key's day; else on
    an earlier day, by a window over one row per key and day.  So no task gathers all changes of a key.
    """
    is_open = F.col(VALID_TO).isNull() & F.col(key).isNotNull()
    current = history.where(is_open).select(F.col(key).alias("_key"), F.struct(*history.columns).alias("_old"))
    rows = changes.join(current, F.col(key) == F.col("_key")).where(F.col(changed_at) > F.col(f"_old.{VALID_FROM}")) \
        .withColumn("_day", F.to_date(changed_at))

    days = rows.groupBy("_key", "_day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(changed_at))).alias(c) for c in settable])
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_key", "_day", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in settable])

    def in_force(up_to: int) -> Column:
        window = Window.partitionBy("_key", "_day").orderBy(changed_at).rowsBetween(Window.unboundedPreceding, up_to)
        return F.struct(*[F.coalesce(F.last(c, ignorenulls=True).over(window), F.col(f"_carried_{c}"),
                                     F.struct(F.col(f"_old.{c}").alias("value")))["value"].alias(c) for c in settable])

    valued = rows.join(carried, ["_key", "_day"]).withColumns({"_before": in_force(-1), "_after": in_force(0)})
    opened = valued.where(tracked_change("_before", "_after", tracked)).select("_key", changed_at, "_old", "_after")
    opened = with_neighbour(opened, "_key", changed_at, [changed_at], F.to_date(changed_at), direction="next")

    new = {c: F.col(f"_after.{c}") for c in settable} | {VALID_FROM: F.col(changed_at), VALID_TO: F.col(f"next_{changed_at}")}
    versions = opened.select(*[new.get(c, F.col(f"_old.{c}")).alias(c) for c in history.columns])
    ends = opened.groupBy("_key").agg(F.min(changed_at).alias("_end"))
    kept = history.join(ends, is_open & (F.col(key) == F.col("_key")), "left").withColumn(VALID_TO, F.coalesce(VALID_TO, "_end"))
    return kept.select(*history.columns).unionByName(versions)
