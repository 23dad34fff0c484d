"""Marts of the customer and order warehouse.

Scale notes.  Orders are the large, skewed table (one customer may hold a
large share of them); customers and history are per-customer.  The marts that
end in a per-customer grain aggregate orders per ``customer_id`` first, with
partial (map-side) aggregation, and only then join customers, so the join
sees one row per customer on each side and the hot customer costs one row.
That rewrite is exact: sums distribute over the join, and a customer row
repeated k times still multiplies its orders k times.  Joins are left to the
adaptive planner, which broadcasts a side only when its measured size is
under the broadcast threshold and otherwise sort-merges, splitting skewed
partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martkit.context import RunContext
from martkit.functions.columns import (
    AMOUNT_BY_STATUS,
    days_since,
    is_open,
    open_end,
    sums_by_label,
)
from martkit.operators import history as H

FACT_AMOUNT_TYPE = "decimal(28,2)"


def order_detail(stg_orders: DataFrame, stg_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Each staged order with its customer's name and city and its age in days.

    Left join: an order matching k customer rows appears k times, an orphan
    or NULL-customer order once with NULL attributes.  The customers of a task are
    held in a hash table and its orders streamed past, so the orders of a very busy
    customer are never sorted.
    """
    customers = stg_customers.select(
        F.col("customer_id").alias("_cid"), F.col("name").alias("customer_name"), "city")
    joined = stg_orders.join(customers.hint("shuffle_hash"), F.col("customer_id") == F.col("_cid"), "left")
    return joined.select(
        "order_id", "customer_id", "customer_name", "city", "status", "amount", "order_date",
        days_since("order_date", ctx.run_date).alias("days_since_order"),
    )


def customer_rollup(stg_orders: DataFrame) -> DataFrame:
    """One aggregate of the orders per customer that both marts read.

    It holds the dimension's metrics and the fact's per-status sums, so a
    job building both (or testing both) aggregates the order table once and
    Spark reuses the one shuffle.
    """
    return stg_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        *sums_by_label("amount", "status", AMOUNT_BY_STATUS))


def fct_orders(stg_orders: DataFrame, stg_customers: DataFrame,
               columns: dict[str, str] = AMOUNT_BY_STATUS,
               rollup: DataFrame | None = None) -> DataFrame:
    """Amounts per customer, name and city, one column per status label.

    Equal to grouping ``order_detail`` by (customer_id, customer_name, city)
    and summing ``amount`` per label, with NULL keys forming groups; computed
    by pre-aggregating orders per customer before the join (or by reading a
    :func:`customer_rollup` of the standard labels).
    """
    if rollup is not None and dict(columns) == AMOUNT_BY_STATUS:
        per_customer = rollup.select("customer_id", *columns)
    else:
        per_customer = stg_orders.groupBy("customer_id").agg(
            *sums_by_label("amount", "status", columns))
    customers = stg_customers.select(
        F.col("customer_id").alias("_cid"), F.col("name").alias("customer_name"), "city")
    joined = per_customer.join(customers, F.col("customer_id") == F.col("_cid"), "left")
    return joined.groupBy("customer_id", "customer_name", "city").agg(
        *[F.sum(c).cast(FACT_AMOUNT_TYPE).alias(c) for c in columns])


def order_metrics(stg_orders: DataFrame) -> DataFrame:
    """Per customer: order count (NULL amounts included), total, mean, first and last date."""
    return (stg_orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("order_count"),
                F.sum("amount").alias("total_amount"),
                F.avg("amount").alias("avg_amount"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date")))


def _with_metrics(customers: DataFrame, metrics: DataFrame, keep: list[str]) -> DataFrame:
    joined = customers.join(metrics.withColumnRenamed("customer_id", "_mid"),
                            F.col("customer_id") == F.col("_mid"), "left")
    return joined.select(
        *keep,
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce("avg_amount", F.lit(0)).cast("decimal(22,6)").alias("avg_amount"),
        "first_order_date", "last_order_date",
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame,
                  rollup: DataFrame | None = None) -> DataFrame:
    """Active customers with lifetime metrics over orders of every status.

    ``is_active`` false and NULL are dropped; customers without orders get
    zero metrics and NULL dates.  A :func:`customer_rollup` may be passed to
    share the order aggregate with the fact.
    """
    active = stg_customers.where(F.col("is_active"))
    metrics = (order_metrics(stg_orders) if rollup is None
               else rollup.where(F.col("customer_id").isNotNull()).select(
                   "customer_id", "order_count", "total_amount", "avg_amount",
                   "first_order_date", "last_order_date"))
    return _with_metrics(active, metrics, ["customer_id", "name", "email", "city", "signup_date"])


def dim_customers_as_of(history: DataFrame, stg_orders: DataFrame, day: dt.date) -> DataFrame:
    """The active-customer mart as it stood at midnight of ``day``.

    Customers are the history versions in force then; orders are those dated
    on or before ``day``.
    """
    versions = (H.as_of(history, dt.datetime.combine(day, dt.time()))
                .where(F.col("is_active"))
                .select("customer_id", F.upper("name").alias("name"),
                        F.lower("email").alias("email"), "city"))
    orders = stg_orders.where(F.col("order_date") <= F.lit(day))
    return _with_metrics(versions, order_metrics(orders),
                         ["customer_id", "name", "email", "city"])


def city_summary(dim: DataFrame) -> DataFrame:
    """Active customers, buyers, orders and amount per city of the customer dimension.

    NULL cities form their own group; ``avg_order_amount`` is the amount per
    order, NULL for a city without orders.
    """
    return (dim.groupBy("city").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("order_count") > 0).alias("buying_customers"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
        .withColumn("avg_order_amount", F.when(
            F.col("orders") > 0, F.round(F.col("total_amount") / F.col("orders"), 2)
        ).cast("decimal(38,2)")))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose rows of the customer dimension differ between two builds of it.

    Rows are compared as bags over all columns, NULLs equal.  Equal rows are
    counted on both sides first, so a customer repeated many times costs one
    row.  ``profile_changed`` tells a change of the customer's own attributes
    from one of its order metrics alone.
    """
    profile = ["name", "email", "city", "signup_date"]
    metrics = ["order_count", "total_amount"]
    sides = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))
    rows = sides.groupBy(*before.columns).agg(
        F.count_if(~F.col("_new")).alias("_before"), F.count_if(F.col("_new")).alias("_after"))
    differs = F.bool_or(F.col("_before") != F.col("_after"))
    sums = [F.sum(c).alias(c) for c in ("_before", "_after")]
    profiles = rows.groupBy("customer_id", *profile).agg(
        *sums, differs.alias("_differs"),
        *[F.max(F.when(F.col(f"_{side}") > 0, F.col(m))).alias(f"{m}_{side}")
          for m in metrics for side in ("before", "after")])
    customers = profiles.groupBy("customer_id").agg(
        *sums, differs.alias("profile_changed"), F.bool_or("_differs").alias("_differs"),
        *[F.max(f"{m}_{side}").alias(f"{m}_{side}") for m in metrics for side in ("before", "after")])
    change = (F.when(F.col("_before") == 0, F.lit("added")).when(F.col("_after") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return customers.where("_differs").select(
        "customer_id", change.alias("change_type"), "profile_changed",
        *[f"{m}_{side}" for m in metrics for side in ("before", "after")])


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    Orders without a customer or a date are left out.  They are summed per
    customer and month first, so later steps see at most one row for each.
    """
    monthly = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
               .agg(F.sum("amount").alias("_amount")))
    first = monthly.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    months = ((F.year("_month") - F.year("cohort_month")) * 12
              + F.month("_month") - F.month("cohort_month")).cast("int")
    cells = (monthly.join(first, "customer_id")
             .groupBy("cohort_month", months.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_customers"),
                  F.sum("_amount").cast("decimal(28,2)").alias("total_amount")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        W.partitionBy("cohort_month"))
    return cells.select("cohort_month", "months_since", size.alias("cohort_size"),
                        "active_customers", "total_amount")


def dim_customers_history(history: DataFrame) -> DataFrame:
    """Each version with its bounds, a far-future end when open, and a current flag."""
    return history.select(
        "customer_id", "name", "city", "is_active", "valid_from",
        open_end(H.VALID_TO).alias("valid_to"),
        is_open(H.VALID_TO).alias("is_current"),
    )


def daily_status_totals(stg_orders: DataFrame) -> DataFrame:
    """Orders and amount per order date and standardized status."""
    return stg_orders.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").alias("total_amount"))


def amount_quantiles(stg_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per status.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is one partial aggregation with rank error at most ``1/accuracy``.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (stg_orders.where(F.col("amount").isNotNull())
            .groupBy("status").agg(q.alias("_q"))
            .select("status", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_buyers(raw_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per order day (HyperLogLog++)."""
    return (raw_orders.where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", relative_error).alias("buyers")))


def missing_days(dates: DataFrame, column: str = "order_date") -> DataFrame:
    """Calendar days between the first and last date of ``column`` with no row.

    The calendar is generated by ``sequence`` from the min and max, then
    anti-joined with the distinct dates present.
    """
    present = dates.select(column).where(F.col(column).isNotNull()).distinct()
    bounds = present.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    calendar = (bounds.where(F.col("lo").isNotNull())
                .select(F.explode(F.sequence("lo", "hi")).alias(column)))
    return calendar.join(present, column, "left_anti")
