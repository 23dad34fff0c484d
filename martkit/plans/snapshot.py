"""The customer snapshot: type-2 history kept between runs.

Stored layout.  A run changes only open versions: it closes some and opens
others, and never touches a closed version again.  Each run therefore stores
one version of the history table holding just the versions it read or made,
partitioned by ``state``:

* ``state=open``: every open version after the run;
* ``state=closed``: the versions this run closed (the initial load stores
  the closed versions it was given).

The whole history is the open part of the newest run plus the closed parts
of every run up to it.  A run reads only the open part, so its cost is the
open set plus the changes, not the whole history.  Each run is a single
job: it writes a staged folder that readers ignore, checks the extract in the
same pass, and is published by renaming the folder to the run's instant.  An
interrupted or failed run leaves nothing that readers see, and a repeated run
is recognised by its tag and skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators import history as H
from martkit.sources.catalog import SOURCES
from martkit.sources.store import STAGED, TableStore, Version

CUSTOMER_KEY = "customer_id"
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "city", "is_active", "signup_date"]
TRACKED = ["city", "email", "is_active"]

BASE_TAG = "00000000T000000"
STATE = "state"


def run_tag(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y%m%dT%H%M%S")


def tag_instant(tag: str) -> dt.datetime | None:
    return None if tag == BASE_TAG else dt.datetime.strptime(tag, "%Y%m%dT%H%M%S")


class HistoryStore:
    """A stored type-2 history with one applied run per tag."""

    def __init__(self, store: TableStore, name: str = "customer_snapshot",
                 key: str = CUSTOMER_KEY, columns: Sequence[str] = CUSTOMER_COLUMNS,
                 tracked: Sequence[str] = TRACKED,
                 schema: T.StructType = SOURCES["customer_history"]):
        self.store = store
        self.name = name
        self.key = key
        self.columns = list(columns)
        self.tracked = list(tracked)
        fields = {f.name: f for f in schema.fields}
        self.schema = T.StructType([fields[c] for c in self.columns + [H.VALID_FROM, H.VALID_TO]]
                                   + [T.StructField(STATE, T.StringType())])

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def _runs(self) -> list[Version]:
        """Committed runs, the newest attempt per tag, in tag order."""
        newest: dict[str, Version] = {}
        for v in self.store.versions(self.name):
            if v.tag is not None and not v.tag.startswith(STAGED):
                newest[v.tag] = v
        return [newest[t] for t in sorted(newest)]

    def last_tag(self) -> str | None:
        runs = self._runs()
        return runs[-1].tag if runs else None

    def last_run(self) -> dt.datetime | None:
        tag = self.last_tag()
        return tag_instant(tag) if tag else None

    def _read(self, path: str, state: str | None) -> DataFrame:
        df = self.store.spark.read.schema(self.schema).option("basePath", path).parquet(path)
        if state is not None:
            df = df.where(F.col(STATE) == F.lit(state))
        return df.select(*self.columns, H.VALID_FROM, H.VALID_TO)

    def open_versions(self) -> DataFrame:
        runs = self._runs()
        if not runs:
            raise FileNotFoundError(f"history {self.name} has not been initialized")
        return self._read(runs[-1].path, "open")

    def read(self) -> DataFrame:
        """The whole history: closed versions of every run plus the current open ones."""
        return self._read_after(self._runs())

    def retained_runs(self, keep: int) -> list[dt.datetime]:
        """Instants of the newest ``keep`` runs; the initial load is none."""
        return [tag_instant(r.tag) for r in self._runs() if r.tag != BASE_TAG][-keep:]

    def read_after(self, run_ts: dt.datetime) -> DataFrame:
        """The whole history as it stood after the run at ``run_ts``."""
        return self._read_after([r for r in self._runs() if r.tag <= run_tag(run_ts)])

    def prune(self, keep: int = 3) -> tuple[list[str], list[str]]:
        """Deletes stored data that none of the newest ``keep`` runs needs.

        A version that was closed long ago is part of every later run, so the closed versions of older
        runs stay.  What goes are the open versions of older runs, repeated attempts that a later one
        replaced, and what abandoned writes left behind.  Returns the folders deleted and those that could
        go but were written by another process: these are for its owner to delete.
        """
        if keep < 1:
            raise ValueError("at least one run must be kept")
        runs = self._runs()
        needed = {r.path for r in runs}
        kept = [r for r in runs if r.tag != BASE_TAG][-keep:]
        old = [r for r in runs if kept and r.tag < kept[0].tag] if len(runs) > keep else []
        useless = [v.path for v in self.store.versions(self.name, committed_only=False) if v.path not in needed]
        useless += [p for r in old if self.store.path_exists(p := f"{r.path}/{STATE}=open")]
        removed = [path for path in useless if self.store.remove(path)]
        return removed, [path for path in useless if path not in removed]

    def _read_after(self, runs: list[Version]) -> DataFrame:
        if not runs:
            raise FileNotFoundError(f"history {self.name} has not been initialized")
        history = self._read(runs[-1].path, None)
        closed_paths = [f"{r.path}/{STATE}=closed" for r in runs[:-1]]
        closed_paths = [p for p in closed_paths if self.store.path_exists(p)]
        if closed_paths:
            data_schema = T.StructType([f for f in self.schema.fields if f.name != STATE])
            closed = self.store.spark.read.schema(data_schema).parquet(*closed_paths)
            history = closed.select(*history.columns).unionByName(history)
        return history

    def _write(self, versions: DataFrame, tag: str, conflicts: DataFrame | None = None) -> None:
        """Writes one run as a staged folder, then publishes it under its tag.

        ``conflicts`` (rows of keys the extract holds with different values)
        are written in the same job as a ``state=conflict`` partition; when
        any exist the staged folder is left unpublished, so readers never see
        it, and the run fails.
        """
        state = F.when(F.col(H.VALID_TO).isNull(), F.lit("open")).otherwise(F.lit("closed"))
        rows = versions.withColumn(STATE, state)
        if conflicts is not None:
            rows = rows.unionByName(conflicts.withColumns({
                H.VALID_FROM: F.lit(None).cast("timestamp_ntz"),
                H.VALID_TO: F.lit(None).cast("timestamp_ntz"),
                STATE: F.lit("conflict")}))
        path = self.store.table_path(self.name)
        every = self.store.versions(self.name, committed_only=False)
        seq = (every[-1].seq + 1) if every else 1
        staged = f"{path}/v{seq:08d}-{STAGED}"
        self.store.made(staged)
        rows.write.mode("errorifexists").partitionBy(STATE).parquet(staged)
        if self.store.path_exists(f"{staged}/{STATE}=conflict"):
            sample = self.store.spark.read.parquet(f"{staged}/{STATE}=conflict").first()
            raise H.ConflictingRows(f"extract holds different rows for {self.key}={sample[self.key]}")
        final = f"{path}/v{seq:08d}-{tag}"
        self.store.rename(staged, final)
        for part in ("", f"/{STATE}=open", f"/{STATE}=closed"):
            self.store.made(final + part)

    def initialize(self, history: DataFrame) -> None:
        """Store an existing history (or an empty one) as the starting point."""
        history = H.close_extra_open(history.select(*self.columns, H.VALID_FROM, H.VALID_TO),
                                     self.key)
        self._write(history, BASE_TAG)

    def apply(self, extract: DataFrame, run_ts: dt.datetime, validate: bool = True,
              again: bool = False) -> bool:
        """Apply one full extract at ``run_ts``; False when that run was already applied.

        ``again``: the newest run is computed anew from the versions before it, for
        an extract that has become complete since.

        Fails, writing nothing readers see, on a NULL key, on a key held by
        different rows, or when ``run_ts`` is not after every stored start.
        """
        last = self.last_run()
        if last is not None and run_ts < last:
            raise H.HistoryError(f"run {run_ts} is older than the last stored run {last}")
        if run_ts == last and not again:
            return False
        source = extract.select(*self.columns)
        current = self._read(self._runs()[-2].path, "open") if run_ts == last else self.open_versions()
        conflicts = None
        if validate:
            if last is None:
                # Versions made by earlier runs start at those runs' instants,
                # which are before ``run_ts``; only the initial load can hold
                # later starts.
                H.validate_run_instant(self.read(), run_ts)
            conflicts = H.extract_conflicts(source, self.key)
        result = H.apply_extract(current, source, self.key, self.tracked, run_ts, validate=False)
        self._write(result, run_tag(run_ts), conflicts)
        return True


def replay_extracts(history: HistoryStore, extracts: DataFrame,
                    date_column: str = "extract_date") -> list[dt.date]:
    """Apply each extract date not yet applied, in ascending order, one run each.

    Each run's instant is the midnight of its extract date.  Returns the dates
    applied by this call; a stopped replay resumes at the first date not yet
    applied.
    """
    last = history.last_run()
    dates = [r[0] for r in extracts.select(date_column).distinct()
             .where(F.col(date_column).isNotNull()).orderBy(date_column).collect()]
    applied = []
    for day in dates:
        run_ts = dt.datetime.combine(day, dt.time())
        if last is not None and run_ts <= last:
            continue
        history.apply(extracts.where(F.col(date_column) == F.lit(day)), run_ts)
        applied.append(day)
    return applied


def withdraw_extract(history: HistoryStore, extracts: DataFrame, day: dt.date, date_column: str = "extract_date") -> HistoryStore:
    """The history as if the extract of ``day`` had never been applied, stored beside the old one.

    Starts from the history before that day and applies the later extracts again, so earlier runs aren't
    repeated.  The old history stays as it was.  The day is kept in ``withdrawn_extracts``; a call for another day
    leaves out all days withdrawn before.
    """
    store, spark = history.store, extracts.sparkSession
    tag = day.strftime("%Y%m%d")
    store.append("withdrawn_extracts", spark.createDataFrame([(day,)], f"{date_column} date"), tag)
    corrected = HistoryStore(store, f"{history.name}_without_{tag}", history.key, history.columns, history.tracked)
    if not corrected.exists():
        before = [run for run in history._runs() if run.tag < run_tag(dt.datetime.combine(day, dt.time()))]
        corrected.initialize(history._read_after(before))
    first = F.col(date_column) >= F.lit(day)
    withdrawn = store.read_parts("withdrawn_extracts", spark.createDataFrame([], f"{date_column} date").schema)
    replay_extracts(corrected, extracts.where(first).join(F.broadcast(withdrawn), date_column, "left_anti"), date_column)
    return corrected
