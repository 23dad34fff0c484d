"""A refresh that passes its own tests: source rows that would fail them are set aside first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.quality import run_checks
from martkit.plans import marts as M
from martkit.plans.checks import WAREHOUSE_CHECKS
from martkit.plans.refresh import Warehouse
from martkit.plans.staging import stg_customers, stg_orders


class ChecksFailed(RuntimeError):
    """Built models that don't pass; nothing was published."""


def _repeated(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Values of ``key`` that several rows hold, as ``name``."""
    return rows.groupBy(key.alias(name)).count().where((F.col("count") > 1) & F.col(name).isNotNull()).select(name)


def _with_rules(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``rows`` with ``rules``, the names of those that hold."""
    broken = F.array(*[F.when(F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()])
    return rows.withColumn("rules", F.array_compact(broken))


def judge_customers(customers: DataFrame) -> DataFrame:
    """Different customer rows with the rules that each breaks.

    All rows that share an id or an address break a rule, also with rows that break others.
    """
    rows = customers.dropDuplicates()
    judged = rows.join(_repeated(rows, F.col("customer_id"), "_id"), F.col("customer_id") == F.col("_id"), "left") \
        .join(_repeated(rows, F.lower("email"), "_email"), F.lower("email") == F.col("_email"), "left")
    return _with_rules(judged, {
        **{f"missing_{c}": F.col(c).isNull() for c in ("customer_id", "name", "email", "is_active")},
        "repeated_customer_id": F.col("_id").isNotNull(), "repeated_email": F.col("_email").isNotNull(),
    }).select(*customers.columns, "rules")


def judge_orders(orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Different order rows with the rules that each breaks; ``clean_customers`` holds each id once.

    The orders are dealt out by id once, which serves to find equal rows, repeated ids and the rows that hold them.
    """
    rows = orders.repartition("order_id").dropDuplicates()
    known = clean_customers.select(F.col("customer_id").alias("_known")).hint("shuffle_hash")
    repeated = _repeated(rows, F.col("order_id"), "_id").hint("shuffle_hash")
    judged = rows.join(repeated, F.col("order_id") == F.col("_id"), "left") \
        .join(known, F.col("customer_id") == F.col("_known"), "left")
    return _with_rules(judged, {
        **{f"missing_{c}": F.col(c).isNull() for c in ("order_id", "customer_id", "amount")},
        "negative_amount": F.col("amount") < 0, "repeated_order_id": F.col("_id").isNotNull(),
        "no_clean_customer": F.col("customer_id").isNotNull() & F.col("_known").isNull(),
    }).select(*orders.columns, "rules")


def publish_clean_marts(warehouse: Warehouse, customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Builds the customer and order marts from clean rows and publishes both if all checks pass.

    ``judged_customers`` and ``judged_orders`` keep every row with its rules; those with any are the quarantine.
    ``quality_report`` keeps what the checks found.  Raises ``ChecksFailed`` and leaves the marts as they were
    if a check fails.
    """
    store = warehouse.store
    clean = {}
    for name, judge in (("customers", lambda: judge_customers(customers)),
                        ("orders", lambda: judge_orders(orders, clean["customers"]))):
        judged = store.replace(f"judged_{name}", judge())
        clean[name] = judged.where(F.size("rules") == 0).drop("rules")
    models = {"stg_customers": stg_customers(clean["customers"], warehouse.ctx),
              "stg_orders": stg_orders(clean["orders"], warehouse.ctx)}
    rollup = warehouse.rollup(models["stg_orders"])
    built = {"dim_customers": M.dim_customers(models["stg_customers"], models["stg_orders"], rollup),
             "fct_orders": M.fct_orders(models["stg_orders"], models["stg_customers"], rollup=rollup)}
    staged = {name: store.stage(name, mart) for name, mart in built.items()}
    models |= {name: warehouse.spark.read.parquet(version.path) for name, version in staged.items()}
    report = store.replace("quality_report", run_checks(warehouse.spark, models, WAREHOUSE_CHECKS))
    if not report.where("not passed").isEmpty():
        raise ChecksFailed("the marts of the clean rows fail checks; see quality_report")
    for name, version in staged.items():
        store.publish(name, version)
    return {name: store.read(name) for name in staged}
