"""Continuous type-2 history: daily customer extracts applied as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans.snapshot import HistoryStore
from martkit.streaming.sources import batch_tag


class ContinuousHistory:
    """Applies each extract date once and whole, in ascending order.

    Received rows are kept.  When more rows of the newest date arrive, that
    date's run is computed again from all of its rows.  Rows of an older date
    can no longer be applied in order; they are kept in ``late_extract_rows``.
    What is late is decided, and stored, before a batch changes the history, so
    a batch that is handled again after a failure gives the same result.
    """

    def __init__(self, history: HistoryStore, date_column: str = "extract_date"):
        self.history = history
        self.date_column = date_column

    def handle(self, extracts: DataFrame, batch_id: int) -> None:
        store, tag, day_column = self.history.store, batch_tag(batch_id), F.col(self.date_column)
        extracts = extracts.where(day_column.isNotNull())
        store.append("extract_rows", extracts, tag)
        if not store.has_part("late_extract_rows", tag):
            last = self.history.last_run()
            late = extracts.where(day_column < F.lit(last.date())) if last else extracts.limit(0)
            store.append("late_extract_rows", late, tag)
        late = store.spark.read.schema(extracts.schema).parquet(store.part_path("late_extract_rows", tag))
        dates = [r[0] for r in extracts.select(self.date_column)
                 .subtract(late.select(self.date_column)).orderBy(self.date_column).collect()]
        received = store.read_parts("extract_rows", extracts.schema)
        for day in dates:
            run_ts, last = dt.datetime.combine(day, dt.time()), self.history.last_run()
            if last is None or run_ts >= last:
                self.history.apply(received.where(day_column == F.lit(day)), run_ts, again=True)
