"""People behind customer ids: ids that ever shared an e-mail address are one person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.sources.scratch import Scratch


def resolve_people(customer_tables: Sequence[DataFrame]) -> DataFrame:
    """``customer_id`` and ``master_id``, the smallest id of the same person, for every id of the tables.

    Addresses are compared in lower case and untrimmed; null and blank ones link nothing.  Each id is
    linked to the smallest id of each of its addresses, so an address of many customers costs one row for each.
    """
    rows = None
    for table in customer_tables:
        named = table.where(F.col("customer_id").isNotNull()).select("customer_id", F.lower("email").alias("email"))
        rows = named if rows is None else rows.unionByName(named)
    scratch = Scratch(rows.sparkSession, "people")
    rows = scratch.store("addresses", rows.distinct())
    held = rows.where(F.col("email").rlike(r"\S"))
    first = held.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = held.join(first, "email").select(F.col("customer_id").alias("a"), "b")
    people = connected_components(links, scratch).select(F.col("node").alias("customer_id"), F.col("component").alias("master_id"))
    return rows.select("customer_id").distinct().join(people, "customer_id", "left") \
        .select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def merge_customers(customer_tables: Sequence[DataFrame], orders: DataFrame) -> DataFrame:
    """One row per person: all their ids and the orders of any of them."""
    people = resolve_people(customer_tables)
    # One row per customer joins the people, however many orders a customer has.
    totals = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    return people.join(totals, "customer_id", "left").groupBy("master_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("member_ids"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
