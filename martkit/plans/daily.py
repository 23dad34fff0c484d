"""Daily runs over a span of days that keep their state: orders, customer history and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.plans import ingest as I
from martkit.plans.refresh import MART_SORT, Warehouse, WarehouseSources
from martkit.sources.catalog import SOURCES

#: What is kept of a finished day.
RUN_SCHEMA = ("run_date date, orders_appended bigint, orders_stored bigint, ingest_ok boolean, "
              "snapshot_versions bigint, open_versions bigint")


class DailyRuns:
    """Runs the days of a warehouse folder in order, each once.

    A day appends its order batches, checks that orders of its date have arrived and applies its
    customer extract.  Each step leaves a lasting mark, and a day counts as finished when its record
    is stored.  So a stopped catch-up, continued with the same folder, repeats no step and goes on
    at the first unfinished one.  A day whose orders are missing ends the catch-up; it is tried again
    by the next call.
    """

    def __init__(self, warehouse: Warehouse, sources: WarehouseSources, batches: DataFrame):
        self.warehouse, self.sources, self.batches = warehouse, sources, batches
        self.store, self.history = warehouse.store, warehouse.history

    def orders(self) -> DataFrame:
        return self.store.read_parts("orders", SOURCES["raw_orders"])

    def finished(self) -> DataFrame:
        return self.store.read_parts("daily_runs", self.warehouse.spark.createDataFrame([], RUN_SCHEMA).schema)

    def days(self) -> list[dt.date]:
        """Dates with order batches or a customer extract."""
        dates = self.batches.select("batch_date").union(self.sources.extracts().select("extract_date"))
        return [r[0] for r in dates.where(F.col("batch_date").isNotNull()).distinct().orderBy("batch_date").collect()]

    def _append(self, day: dt.date, tag: str) -> int:
        """Stores the orders of a day's batches, once, and returns how many they are."""
        if not self.store.has_part("orders", tag):
            arrived = I.latest_loads(self.batches).where(F.col("batch_date") == F.lit(day)).drop(I.LOAD_TIME)
            self.store.append("orders", I.align_to(I.assign_ids(self.orders(), arrived), I.ORDER_COLUMNS, I.order_types()), tag)
        return self.warehouse.spark.read.parquet(self.store.part_path("orders", tag)).count()

    def run_day(self, day: dt.date, before: tuple | None) -> tuple:
        """One day after the one whose row is ``before``; its own row is recorded only if the day is complete."""
        tag = "d" + day.strftime("%Y%m%d")
        appended = self._append(day, tag)
        stored = appended + (before[2] if before else
                             self.warehouse.spark.read.parquet(self.store.part_path("orders", "base")).count())
        if self.orders().where(F.col("order_date") == F.lit(day)).isEmpty():
            return day, appended, stored, False, None, None
        extract = self.sources.extracts().where(F.col("extract_date") == F.lit(day))
        versions = before[4:] if before else None
        if not extract.isEmpty() or versions is None:
            if not extract.isEmpty():
                self.history.apply(extract, dt.datetime.combine(day, dt.time()))
            versions = self.history.read().agg(F.count(F.lit(1)), F.count_if(F.col("valid_to").isNull())).first()
        row = (day, appended, stored, True, *versions)
        self.store.append("daily_runs", self.warehouse.spark.createDataFrame([row], RUN_SCHEMA), tag)
        return row

    def catch_up(self, max_days: int | None = None) -> DataFrame:
        """Runs the unfinished days, at most ``max_days`` of them, publishes the marts and returns a row per day run.

        The rows of earlier calls are among them.
        """
        self.store.append("orders", self.sources.orders(), "base")
        if not self.history.exists():
            self.history.initialize(self.sources.history())
        rows = sorted(tuple(r) for r in self.finished().collect())
        done = {row[0] for row in rows}
        for day in [d for d in self.days() if d not in done][:max_days]:
            rows.append(self.run_day(day, rows[-1] if rows else None))
            if not rows[-1][3]:
                break
        self._publish(max((r[0] for r in rows if r[3]), default=None))
        return self.warehouse.spark.createDataFrame(rows, RUN_SCHEMA)

    def _publish(self, day: dt.date | None) -> None:
        """The marts as of the last finished day, unless they are published already.

        The orders of a day that has not finished are left out.
        """
        if day is None:
            return
        tag = "d" + day.strftime("%Y%m%d")
        missing = [m for m in ("dim_customers", "fct_orders", "dim_customers_history") if not self.store.has_tag(m, tag)]
        if missing:
            orders = self.store.read_parts("orders", SOURCES["raw_orders"], before=tag + "~")
            staged = self.warehouse.staging(WarehouseSources(self.sources.customers, lambda: orders,
                                                             self.history.read, self.sources.extracts))
            marts = self.warehouse.build_marts(staged, self.history.read())
            for name in missing:
                self.store.write(name, marts[name], tag=tag, sort_by=MART_SORT.get(name))
