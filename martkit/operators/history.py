"""Type-2 slowly changing dimension (SCD2) operators.

A history holds one row per version of a key: the source columns plus
``valid_from`` and ``valid_to``.  Intervals are half-open,
``[valid_from, valid_to)``, and a NULL ``valid_to`` marks the open version.
A run compares a full source extract with the open versions: a key without an
open version gets one; a key whose tracked columns changed (NULL-safely, so
NULL to a value is a change) has its version closed at the run instant and a
successor opened; anything else, including keys missing from the extract, is
left alone.

All operators are joins, aggregates and projections on the key.  Where the
neighbouring version of a key is needed, windows run per (key, day) and the
edges are carried over, so no key's versions are gathered in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.context import ts_ntz
from martkit.operators.sequence import number_within, with_neighbour

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


class HistoryError(ValueError):
    """An extract or history that a snapshot run must not apply."""


class ConflictingRows(HistoryError):
    """An extract holds different rows for one key."""


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def tracked_change(old: Column | str, new: Column | str, tracked: Sequence[str]) -> Column:
    """True when any tracked field of two structs differs NULL-safely."""
    old = F.col(old) if isinstance(old, str) else old
    new = F.col(new) if isinstance(new, str) else new
    return _any([~old[c].eqNullSafe(new[c]) for c in tracked])


def validate_extract(source: DataFrame, key: str) -> None:
    """Fail on a NULL key, or a key held by distinct rows, in an extract.

    Exact repeated rows are allowed; they count once.
    """
    distinct = source.dropDuplicates()
    bad = (distinct.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        row = bad[0]
        if row[key] is None:
            raise HistoryError(f"extract has rows with a NULL {key}")
        raise ConflictingRows(f"extract holds {row['n']} different rows for {key}={row[key]}")


def extract_conflicts(source: DataFrame, key: str) -> DataFrame:
    """Distinct extract rows whose key is NULL or held by another distinct row."""
    distinct = source.dropDuplicates()
    bad_keys = (distinct.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_k").isNull() | (F.col("_n") > 1)))
    return distinct.join(bad_keys, F.col(key).eqNullSafe(F.col("_k")), "left_semi")


def validate_run_instant(history: DataFrame, run_ts: dt.datetime) -> None:
    """Fail when ``run_ts`` is not after every stored ``valid_from``."""
    latest = history.agg(F.max(VALID_FROM).alias("m")).collect()[0]["m"]
    if latest is not None and latest >= run_ts:
        raise HistoryError(f"run instant {run_ts} is not after stored valid_from {latest}")


def open_versions(source: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """First run: one open version per distinct source row from ``run_ts``."""
    return source.dropDuplicates().withColumns({
        VALID_FROM: ts_ntz(run_ts),
        VALID_TO: F.lit(None).cast("timestamp_ntz"),
    })


def changes(history: DataFrame, source: DataFrame, key: str,
            tracked: Sequence[str]) -> DataFrame:
    """Source keys that are new or whose tracked columns differ from their open version.

    Returns the key, ``change_type`` ('new' or 'changed') and the source's
    tracked values.  A key stored with several open versions is compared with
    the latest-starting one, as a snapshot run would.
    """
    current = (close_extra_open(history.select(key, *tracked, VALID_FROM, VALID_TO), key)
               .where(F.col(VALID_TO).isNull())
               .select(F.col(key).alias("_k"), F.struct(*tracked).alias("_old")))
    src = source.select(key, *tracked).dropDuplicates()
    joined = src.join(current, F.col(key) == F.col("_k"), "left")
    new_values = F.struct(*[F.col(c) for c in tracked])
    change_type = (F.when(F.col("_k").isNull(), F.lit("new"))
                   .when(tracked_change("_old", new_values, tracked), F.lit("changed")))
    return (joined.withColumn("change_type", change_type)
            .where(F.col("change_type").isNotNull())
            .select(key, "change_type", *tracked))


def apply_extract(history: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
                  run_ts: dt.datetime, validate: bool = True) -> DataFrame:
    """One snapshot run: the whole new history after applying ``source`` at ``run_ts``.

    Closed versions pass through untouched.  Open versions are joined with the
    distinct source rows on the key (full outer); each joined row emits the
    open version (closed at ``run_ts`` when tracked columns changed) and, for
    a new or changed key, the source row opened at ``run_ts``.
    """
    columns = source.columns
    if validate:
        validate_extract(source, key)
        validate_run_instant(history, run_ts)
    ordered = columns + [VALID_FROM, VALID_TO]
    history = history.select(*ordered)
    closed = history.where(F.col(VALID_TO).isNotNull())
    current = (history.where(F.col(VALID_TO).isNull())
               .select(F.col(key).alias("_k"), F.struct(*ordered).alias("_old")))
    src = (source.dropDuplicates()
           .select(F.col(key).alias("_k"), F.struct(*columns).alias("_new")))
    joined = current.join(src, "_k", "full_outer")

    run = ts_ntz(run_ts)
    old, new = F.col("_old"), F.col("_new")
    changed = new.isNotNull() & (old.isNull() | tracked_change(old, new, tracked))
    old_out = F.when(old.isNotNull() & changed, old.withField(VALID_TO, run)).otherwise(old)
    new_out = F.when(changed, F.struct(*[new[c].alias(c) for c in columns],
                                        run.alias(VALID_FROM),
                                        F.lit(None).cast("timestamp_ntz").alias(VALID_TO)))
    versions = joined.select(F.inline(F.filter(F.array(old_out, new_out), lambda v: v.isNotNull())))
    return closed.unionByName(versions)


def _in_force(instant: Column) -> Column:
    return (F.col(VALID_FROM) <= instant) & (F.col(VALID_TO).isNull() | (instant < F.col(VALID_TO)))


def as_of(history: DataFrame, instant: dt.datetime | Column, key: str = "customer_id") -> DataFrame:
    """The version of each key in force at ``instant``: ``valid_from <= t`` and ``t < valid_to``.

    The interval test comes first, so it reaches the scan.  Where stored
    versions of a key overlap, the latest-starting one of those in force counts.
    """
    t = instant if isinstance(instant, Column) else ts_ntz(instant)
    version = F.struct(*[F.col(c) for c in history.columns])
    return (history.where(_in_force(t)).groupBy(F.col(key).alias("_k"))
            .agg(F.max_by(version, F.col(VALID_FROM)).alias("_v")).select("_v.*"))


def join_as_of(facts: DataFrame, history: DataFrame, key: str, instant: Column,
               columns: Mapping[str, str]) -> DataFrame:
    """Each fact row with the version of its key in force at its ``instant``.

    Each distinct (key, instant) pair is looked up once, as in :func:`as_of`, and
    joined back, so a key with very many facts costs one lookup per instant.
    Facts without a matching version keep NULL version columns.  ``columns`` maps
    output names to history columns.
    """
    facts = facts.withColumn("_instant", instant)
    pairs = facts.select(F.col(key).alias("_fk"), F.col("_instant").alias("_at")).dropna().distinct()
    version = F.struct(*[F.col(src).alias(out) for out, src in columns.items()])
    found = (pairs.join(history, (F.col("_fk") == F.col(key)) & _in_force(F.col("_at")))
             .groupBy("_fk", "_at").agg(F.max_by(version, F.col(VALID_FROM)).alias("_v")))
    return (facts.join(found, (F.col(key) == F.col("_fk")) & (F.col("_instant") == F.col("_at")), "left")
            .select(*[F.col(c) for c in facts.columns if c != "_instant"],
                    *[F.col("_v")[c].alias(c) for c in columns]))


def number_versions(history: DataFrame, key: str, name: str = "version_no") -> DataFrame:
    """Adds 1, 2, ... per key in ``valid_from`` order (numbered per key and day)."""
    return number_within(history, key, VALID_FROM, F.to_date(VALID_FROM), name)


def interval_problems(history: DataFrame, key: str) -> DataFrame:
    """Versions breaking the interval rules, one row per problem.

    'empty': ``valid_to <= valid_from``; 'second_open': an open version other
    than the latest-starting open one; 'overlap' / 'gap': a closed version
    ending after / before the next version's start.  The next start comes
    from :func:`with_neighbour` over day buckets and the latest open start
    from a per-key aggregate, so a key with very many versions is still
    spread over many tasks.
    """
    last_open = (history.where(F.col(VALID_TO).isNull())
                 .groupBy(F.col(key).alias("_k")).agg(F.max(VALID_FROM).alias("_last_open")))
    marked = (with_neighbour(history.select(key, VALID_FROM, VALID_TO), key, VALID_FROM,
                             [VALID_FROM], F.to_date(VALID_FROM), direction="next")
              .join(last_open, F.col(key) == F.col("_k"), "left"))
    closed = F.col(VALID_TO).isNotNull()
    problems = F.array(
        F.when(closed & (F.col(VALID_TO) <= F.col(VALID_FROM)), F.lit("empty")),
        F.when(~closed & (F.col(VALID_FROM) < F.col("_last_open")), F.lit("second_open")),
        F.when(closed & (F.col(VALID_TO) > F.col("next_valid_from")), F.lit("overlap")),
        F.when(closed & (F.col(VALID_TO) < F.col("next_valid_from")), F.lit("gap")),
    )
    return (marked.select(key, VALID_FROM, F.explode(F.filter(problems, lambda p: p.isNotNull()))
                          .alias("problem")))


def consecutive_diff(snapshots: DataFrame, date_column: str, key: str,
                     compared: Sequence[str]) -> DataFrame:
    """Change data capture between each snapshot date and the previous date present.

    One row per key added, removed or changed (any of ``compared`` differing
    NULL-safely), with the changed column names in ``compared`` order.  The
    snapshots are joined on (key, date) with the previous snapshot shifted to
    its successor date; only the small list of distinct dates is ordered.
    """
    rows = snapshots.select(date_column, key, *compared).dropDuplicates()
    dates = rows.select(date_column).distinct()
    # One row per snapshot date: bounded by the calendar, not by the data, so
    # it is broadcast rather than hashing every row of a date into one task.
    successor = F.broadcast(dates.select(
        F.col(date_column).alias("_prev"),
        F.lead(date_column).over(Window.orderBy(date_column)).alias("_next")))
    current = (rows.join(successor.where(F.col("_prev").isNotNull()),
                         F.col(date_column) == F.col("_next"), "inner")
               .select(date_column, key, F.struct(*compared).alias("_cur")))
    previous = (rows.join(successor.where(F.col("_next").isNotNull()),
                          F.col(date_column) == F.col("_prev"), "inner")
                .select(F.col("_next").alias(date_column), key, F.struct(*compared).alias("_old")))
    joined = current.join(previous, [date_column, key], "full_outer")
    cur, old = F.col("_cur"), F.col("_old")
    changed = F.filter(F.array(*[F.when(~old[c].eqNullSafe(cur[c]), F.lit(c)) for c in compared]),
                       lambda x: x.isNotNull())
    change_type = (F.when(old.isNull(), F.lit("added")).when(cur.isNull(), F.lit("removed"))
                   .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    return (joined.withColumn("change_type", change_type)
            .where(F.col("change_type").isNotNull())
            .select(date_column, key, "change_type",
                    F.when(F.col("change_type") == "changed", changed).otherwise(empty)
                    .alias("changed_columns")))


def missing_but_open(history: DataFrame, snapshots: DataFrame, key: str,
                     date_column: str) -> DataFrame:
    """Open versions whose key is absent from the latest snapshot date.

    ``last_seen`` is the latest snapshot date holding the key, NULL if none.
    """
    latest = F.broadcast(snapshots.agg(F.max(date_column).alias("_latest")))
    seen = snapshots.groupBy(F.col(key).alias("_k")).agg(F.max(date_column).alias("last_seen"))
    in_latest = (snapshots.join(latest, F.col(date_column) == F.col("_latest"))
                 .select(F.col(key).alias("_k")).distinct())
    current = history.where(F.col(VALID_TO).isNull()).select(key, "city", VALID_FROM)
    gone = current.join(in_latest, F.col(key) == F.col("_k"), "left_anti")
    return (gone.join(seen, F.col(key) == F.col("_k"), "left")
            .select(key, "city", VALID_FROM, "last_seen"))


def close_extra_open(history: DataFrame, key: str) -> DataFrame:
    """Leaves one open version per key: the latest-starting one.

    A malformed history can hold several open versions of a key; each but the
    last is closed where the next open version starts, so later runs see a
    single current version.  Well-formed histories come back unchanged.
    """
    closed = history.where(F.col(VALID_TO).isNotNull())
    current = with_neighbour(history.where(F.col(VALID_TO).isNull()), key, VALID_FROM, [VALID_FROM],
                             F.to_date(VALID_FROM), direction="next")
    current = current.withColumn(VALID_TO, F.col("next_valid_from")).drop("next_valid_from")
    return closed.unionByName(current)


def run_summary(history: DataFrame, key: str) -> DataFrame:
    """Per day on which versions started or ended: versions opened, new keys, versions closed.

    A key's first version is found with a per-key minimum (an aggregate, not
    a window), so no key's versions are gathered in one task.
    """
    first = history.groupBy(F.col(key).alias("_k")).agg(F.min(VALID_FROM).alias("_first"))
    starts = (history.join(first, (F.col(key) == F.col("_k")) & (F.col(VALID_FROM) == F.col("_first")),
                           "left")
              .select(F.to_date(VALID_FROM).alias("run_date"), F.lit(1).alias("opened"),
                      F.when(F.col("_k").isNotNull(), 1).otherwise(0).alias("new_keys"),
                      F.lit(0).alias("closed")))
    ends = (history.where(F.col(VALID_TO).isNotNull())
            .select(F.to_date(VALID_TO).alias("run_date"), F.lit(0).alias("opened"),
                    F.lit(0).alias("new_keys"), F.lit(1).alias("closed")))
    return (starts.unionByName(ends).groupBy("run_date")
            .agg(F.sum("opened").cast("bigint").alias("versions_opened"),
                 F.sum("new_keys").cast("bigint").alias("new_customers"),
                 F.sum("closed").cast("bigint").alias("versions_closed")))
