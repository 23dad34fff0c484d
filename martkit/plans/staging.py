"""Staging models: row-for-row cleaning of the raw sources.

Staging never filters or deduplicates; it normalises text and stamps the
run's audit columns, so every raw row (repeats and NULL keys included) stays
visible to the data tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.context import RunContext
from martkit.functions.columns import audit_columns, standardize_status


def stg_customers(raw_customers: DataFrame, ctx: RunContext) -> DataFrame:
    """Customers with the name upper-cased, the e-mail lower-cased and the load time."""
    return raw_customers.select(
        "customer_id",
        F.upper("name").alias("name"),
        F.lower("email").alias("email"),
        "city",
        "signup_date",
        "is_active",
        ctx.ts_literal().alias("_loaded_at"),
    )


def stg_orders(raw_orders: DataFrame, ctx: RunContext) -> DataFrame:
    """Orders with the status standardized to four labels and the audit columns."""
    audit = audit_columns(ctx)
    return raw_orders.select(
        "order_id",
        "customer_id",
        "amount",
        standardize_status("status").alias("status"),
        "order_date",
        *[c.alias(n) for n, c in audit.items()],
    )
