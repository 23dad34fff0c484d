"""One order table from every channel that orders arrive by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.columns import AMOUNT_BY_STATUS, standardize_status, sums_by_label
from martkit.plans import feed as FD
from martkit.plans import files as FL
from martkit.plans import ingest as I
from martkit.sources.store import TableStore


def unify_orders(store: TableStore, orders: DataFrame, batches: DataFrame, landed: DataFrame,
                 payloads: DataFrame) -> DataFrame:
    """Stores and returns the orders of all channels, each delivery once.

    Batches count with their latest load, files with their earliest delivery, events with the latest state of
    each order.  Batch rows get ids above those of every other channel, so none meets an event by chance.
    Rejected lines and invalid events are stored as ``rejected_lines`` and ``invalid_payloads``.
    """
    parsed = store.replace("landed_lines", FL.parse_lines(landed))
    store.write("rejected_lines", FL.rejected_lines(parsed))
    fields = FD.payload_fields(payloads)
    store.write("invalid_payloads", fields.where(~F.col("valid")).select(*payloads.columns, "reason"))

    from_files = FL.loaded_rows(parsed).select(*I.ORDER_COLUMNS)
    taken = orders.select("order_id").unionByName(from_files.select("order_id")) \
        .unionByName(fields.where("valid").select("order_id"))
    numbered = I.assign_ids(taken, I.latest_loads(batches).drop(I.LOAD_TIME))
    from_batches = I.align_to(numbered, I.ORDER_COLUMNS, I.order_types())
    together = store.replace("delivered_orders", orders.unionByName(from_batches).unionByName(from_files))
    return store.replace("orders", FD.merge_orders(together, payloads))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer: orders, amounts by standardized status and the latest order date; a null customer is a group."""
    sums = orders.withColumn("status", standardize_status("status")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), *sums_by_label("amount", "status", AMOUNT_BY_STATUS),
        F.max("order_date").alias("last_order_date"))
    amounts = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in AMOUNT_BY_STATUS]
    return sums.select("customer_id", "order_count", *amounts, "last_order_date")
