"""Continuous jobs on the JSON order-event feed.

All three keep their state as stored tables updated once per micro-batch:

* order state: one row per order with the winning event (latest event time,
  then larger payload id), first and last event time and the number of
  distinct events; a registry of seen events makes redeliveries count once;
* daily amounts: totals per event date and standardized status over events
  with a copy received within 48 hours of their event time; the first copy
  of an event gives its status and amount, and late events go to a side
  output;
* validation: bad payloads to a quarantine with a reason, valid ones onward
  as typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.feed import daily_amounts, payload_fields
from martkit.sources.store import TableStore
from martkit.streaming.sources import batch_tag

EVENT_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                             T.StructField("event_time", T.TimestampNTZType()),
                             T.StructField("event_date", T.DateType())])
STATE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("_win", T.StructType([T.StructField("event_time", T.TimestampNTZType()),
                                        T.StructField("payload_id", T.LongType())])),
    T.StructField("status", T.StringType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("first_event_time", T.TimestampNTZType()),
    T.StructField("last_event_time", T.TimestampNTZType()),
    T.StructField("events", T.LongType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()), T.StructField("status", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("amount_total", T.DecimalType(28, 2))])
LATE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()), T.StructField("amount", T.DecimalType(18, 2))])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()), T.StructField("reason", T.StringType())])
LATENESS = "INTERVAL 48 HOURS"


class _Stateful:
    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _seen_events(self, events: DataFrame, tag: str) -> DataFrame:
        """Events stored by earlier batches, on the event dates of ``events`` only.

        The registry is partitioned by event date; the batch's dates (bounded
        by the calendar) select the folders to read, so a batch never scans
        the whole registry.
        """
        days = [r[0] for r in events.select(F.to_date("event_time")).distinct().collect()]
        seen = self.store.read_parts("seen_events", EVENT_SCHEMA, before=tag)
        return seen.where(F.col("event_date").isin(days)).select("order_id", "event_time")

    def _typed(self, payloads: DataFrame, tag: str) -> DataFrame:
        """The batch's valid payloads with typed fields, parsed once and stored.

        Every later step of the batch reads these columns instead of parsing
        the JSON bodies again.
        """
        fields = payload_fields(payloads).where(F.col("valid")).drop("body", "_v", "reason", "valid")
        self.store.append("typed_payloads", fields, tag)
        return self.spark.read.parquet(self.store.part_path("typed_payloads", tag))

    def _remember(self, events: DataFrame, tag: str) -> None:
        self.store.append("seen_events", events.select(
            "order_id", "event_time", F.to_date("event_time").alias("event_date")), tag,
            partition_by=["event_date"])

    def _before(self, name: str, tag: str, schema: T.StructType) -> DataFrame:
        version = self.store.latest_before(name, tag)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version.path)

    def _latest(self, name: str, schema: T.StructType) -> DataFrame:
        version = self.store.latest(name)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version.path)


class OrderState(_Stateful):
    """Latest state per order, merged from each micro-batch of payloads."""

    def handle(self, payloads: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        if self.store.has_tag("order_state", tag):
            return
        valid = self._typed(payloads, tag)
        events = valid.select("order_id", "event_time").distinct()
        seen = self._seen_events(events, tag)
        self._remember(events.join(seen, ["order_id", "event_time"], "left_anti"), tag)
        fresh = self.spark.read.schema(EVENT_SCHEMA).parquet(self.store.part_path("seen_events", tag))
        new_counts = fresh.groupBy("order_id").agg(F.count(F.lit(1)).alias("_new"))
        key = F.struct("event_time", "payload_id")
        batch = (valid.groupBy("order_id").agg(
            F.max(key).alias("_win"),
            F.max_by(F.struct("status", "amount"), key).alias("_val"),
            F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
            .join(new_counts, "order_id", "left"))
        old = self._before("order_state", tag, STATE_SCHEMA)
        o = old.select([F.col(c).alias(f"o{c}") for c in old.columns])
        j = o.join(batch, F.col("oorder_id") == F.col("order_id"), "full_outer")
        batch_wins = F.col("o_win").isNull() | (F.col("_win").isNotNull() & (F.col("_win") > F.col("o_win")))
        merged = j.select(
            F.coalesce("oorder_id", "order_id").alias("order_id"),
            F.when(batch_wins, F.col("_win")).otherwise(F.col("o_win")).alias("_win"),
            F.when(batch_wins, F.col("_val.status")).otherwise(F.col("ostatus")).alias("status"),
            F.when(batch_wins, F.col("_val.amount")).otherwise(F.col("oamount")).alias("amount"),
            F.least("ofirst_event_time", "_first").alias("first_event_time"),
            F.greatest("olast_event_time", "_last").alias("last_event_time"),
            (F.coalesce("oevents", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("bigint").alias("events"))
        self.store.write("order_state", merged, tag=tag)

    def result(self) -> DataFrame:
        return self._latest("order_state", STATE_SCHEMA).drop("_win")


class DailyAmounts(_Stateful):
    """Event-time daily totals per status, late events to a side output."""

    def handle(self, payloads: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        valid = self._typed(payloads, tag)
        # The first copy (smallest payload id) gives status and amount; the
        # event is on time when any copy arrived in time, i.e. the earliest.
        first = F.min_by(F.struct("payload_id", "status", "amount"), F.col("payload_id"))
        copies = (valid.groupBy("order_id", "event_time")
                  .agg(first.alias("_c"), F.min("received_at").alias("received_at"))
                  .select("order_id", "event_time", "_c.payload_id", "received_at", "_c.status",
                          "_c.amount"))
        seen = self._seen_events(copies, tag)
        fresh = copies.join(seen, ["order_id", "event_time"], "left_anti")
        staged_path = self.store.part_path("new_events", tag)
        if not self.store.has_part("new_events", tag):
            fresh.write.mode("overwrite").parquet(staged_path)
        new_events = self.spark.read.parquet(staged_path)
        on_time = F.col("received_at") <= F.col("event_time") + F.expr(LATENESS)
        self.store.append("late_events", new_events.where(~on_time).select(*LATE_SCHEMA.fieldNames()), tag)
        if not self.store.has_tag("daily_amounts", tag):
            batch = daily_amounts(new_events.where(on_time))
            self.store.write("daily_amounts", merge_daily(self._before("daily_amounts", tag, DAILY_SCHEMA),
                                                          batch), tag=tag)
        self._remember(new_events, tag)

    def result(self) -> DataFrame:
        return self._latest("daily_amounts", DAILY_SCHEMA)

    def late(self) -> DataFrame:
        return self.store.read_parts("late_events", LATE_SCHEMA)


def merge_daily(old: DataFrame, new: DataFrame) -> DataFrame:
    """Adds a batch's (event_date, status) totals to the stored ones."""
    keys = ["event_date", "status"]
    o = old.select(*keys, F.col("events").alias("o_events"), F.col("amount_total").alias("o_amount"))
    j = o.join(new, keys, "full_outer")

    def add(a: str, b: str) -> F.Column:
        return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(
            F.col(a) + F.col(b))

    return j.select(*keys, add("o_events", "events").cast("bigint").alias("events"),
                    add("o_amount", "amount_total").cast("decimal(28,2)").alias("amount_total"))


class PayloadValidation(_Stateful):
    """Bad payloads to a quarantine with a reason; valid ones onward as typed rows."""

    def handle(self, payloads: DataFrame, batch_id: int) -> None:
        tag = batch_tag(batch_id)
        fields = payload_fields(payloads)
        self.store.append("quarantine", fields.where(~F.col("valid")).select(
            *QUARANTINE_SCHEMA.fieldNames()), tag)
        self.store.append("valid_payloads", fields.where(F.col("valid")).drop(
            "body", "_v", "reason", "valid"), tag)

    def quarantined(self) -> DataFrame:
        return self.store.read_parts("quarantine", QUARANTINE_SCHEMA)
