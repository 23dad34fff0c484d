"""The JSON order-event feed: typed fields, validity, flattening and merges.

A payload is valid when its body is a JSON object with an integer
``order_id`` and an ``event_time`` of the form ``YYYY-MM-DDTHH:MM:SS`` (UTC).
An event is an ``(order_id, event_time)`` pair; redelivered copies of an
event count once.  Per-order and per-event results are aggregates keyed by
the order (``min_by`` / ``max_by`` pick a copy without a window), so they use
partial aggregation and never gather a key's rows in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import json as J
from martkit.functions.columns import standardize_status
from martkit.operators.sequence import with_neighbour
from martkit.sources.catalog import SOURCES

log = logging.getLogger(__name__)

PAYLOAD_FIELDS = ["order_id", "event_time", "status", "amount", "customer_id",
                  "customer_email", "customer_city", "n_history"]


def payload_fields(payloads: DataFrame) -> DataFrame:
    """Payload columns plus the typed body fields, ``valid`` and a quarantine ``reason``.

    ``_v`` carries the parsed body for readers of further fields.
    """
    # Parse once: the variant column is computed in its own projection and
    # every field below reads it.
    payloads = payloads.withColumn("_v", J.parse(F.col("body")))
    v = F.col("_v")
    obj = J.holds_object(v)
    fields = {
        "order_id": J.get_integer(v, "$.order_id"),
        "event_time": J.get_timestamp(v, "$.event_time"),
        "status": J.get_string(v, "$.status"),
        "amount": J.get_decimal(v, "$.amount", "decimal(18,2)"),
        "customer_id": J.get_integer(v, "$.customer.id"),
        "customer_email": J.get_string(v, "$.customer.email"),
        "customer_city": J.get_string(v, "$.customer.city"),
        "n_history": J.get_array_size(v, "$.history"),
    }
    typed = payloads.select("payload_id", "received_at", "source", "body", "_v", obj.alias("_obj"),
                            *[c.alias(n) for n, c in fields.items()])
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.col("_obj"), F.lit("invalid_json"))
              .when(F.col("order_id").isNull() | F.col("event_time").isNull(), F.lit("missing_field")))
    return (typed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()).drop("_obj"))



def extract_fields(payloads: DataFrame) -> DataFrame:
    """One row per payload with its typed fields; bad input gives NULLs, never an error."""
    return payload_fields(payloads).select("payload_id", *PAYLOAD_FIELDS)


def valid_payloads(payloads: DataFrame) -> DataFrame:
    return payload_fields(payloads).where(F.col("valid"))


def flatten_history(payloads: DataFrame) -> DataFrame:
    """One row per element of the status history of each valid payload."""
    valid = valid_payloads(payloads)
    items = valid.select("payload_id", "order_id",
                         F.posexplode(J.get_array(F.col("_v"), "$.history"))
                         .alias("position", "_item"))
    return items.select("payload_id", "order_id", F.col("position").cast("int").alias("position"),
                        J.get_string(F.col("_item"), "$.status").alias("status"),
                        J.get_timestamp(F.col("_item"), "$.at").alias("at"))


def first_copies(valid: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event (order_id, event_time): the copy with the smallest payload_id."""
    winner = F.min_by(F.struct("payload_id", *columns), F.col("payload_id"))
    return (valid.groupBy("order_id", "event_time").agg(winner.alias("_w"))
            .select("order_id", "event_time", "_w.*"))


def status_transitions(payloads: DataFrame) -> DataFrame:
    """Counts of each status-to-status step per order, in event-time order.

    Status is lower-cased and trimmed; the first event of an order has a
    NULL ``from_status``.  The previous event comes from
    :func:`with_neighbour` over hour buckets, so an order with very many
    events is still spread over many tasks.
    """
    events = first_copies(valid_payloads(payloads), ["status"])
    events = events.select("order_id", "event_time", F.lower(F.trim("status")).alias("status"))
    steps = (with_neighbour(events, "order_id", "event_time", ["status"],
                            F.date_trunc("hour", "event_time"))
             .select("order_id", F.col("prev_status").alias("from_status"),
                     F.col("status").alias("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def orphan_customers(payloads: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids named by valid payloads that the customer source lacks."""
    known = customers.select(F.col("customer_id").alias("_kid")).where(
        F.col("_kid").isNotNull()).distinct()
    named = valid_payloads(payloads).where(F.col("customer_id").isNotNull())
    return (named.join(known, F.col("customer_id") == F.col("_kid"), "left_anti")
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("payloads"),
                                        F.min("received_at").alias("first_received_at")))


def latest_order_state(valid: DataFrame) -> DataFrame:
    """Per order: the winning event (latest event_time, then larger payload_id) and the first time."""
    order = F.struct("event_time", "payload_id")
    return valid.groupBy("order_id").agg(
        F.max_by(F.struct("status", "amount", "customer_id"), order).alias("_w"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count_distinct("event_time").alias("events"),
    ).select("order_id", "_w.status", "_w.amount", "_w.customer_id",
             "first_event_time", "last_event_time", "events")


def merge_orders(orders: DataFrame, payloads: DataFrame) -> DataFrame:
    """The order source after merging the latest state of each order from the feed.

    Existing ids take the winner's status, and its amount when it has one;
    new ids add one row dated by their earliest event.  Running it twice
    gives the same table as once.
    """
    fields = payload_fields(payloads)
    skipped = fields.agg(F.count_if(~F.col("valid"))).collect()[0][0]
    log.info("order merge skipped %d invalid payloads", skipped)
    state = latest_order_state(fields.where(F.col("valid"))).select(
        F.col("order_id").alias("_oid"), F.col("status").alias("_status"),
        F.col("amount").alias("_amount"), F.col("customer_id").alias("_cid"),
        "first_event_time")
    # One pass over both: the states of a task are held in a hash table and its orders streamed past, unsorted.
    merged = orders.join(state.hint("shuffle_hash"), F.col("order_id") == F.col("_oid"), "full")
    known, new = F.col("_oid").isNotNull(), F.col("_oid").isNotNull() & F.col("order_id").isNull()
    merged = merged.select(
        F.coalesce("order_id", "_oid").alias("order_id"),
        F.when(new, F.col("_cid")).otherwise(F.col("customer_id")).alias("customer_id"),
        F.coalesce("_amount", "amount").alias("amount"),
        F.when(known, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(new, F.to_date("first_event_time")).otherwise(F.col("order_date")).alias("order_date"))
    schema = SOURCES["raw_orders"]
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def daily_amounts(events: DataFrame) -> DataFrame:
    """Per event date and standardized status: events and summed amount."""
    return (events.withColumn("status", standardize_status("status"))
            .groupBy(F.to_date("event_time").alias("event_date"), "status")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount_total")))
