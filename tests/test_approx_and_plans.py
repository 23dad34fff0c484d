"""Approximate aggregates within their error bounds, and plan shapes of every job."""

import math

import pytest

from martkit import jobs
from martkit.testing import duckdb_rows

DAILY_EXACT = """
SELECT order_date, count(DISTINCT customer_id) FROM raw_orders
WHERE order_date IS NOT NULL GROUP BY 1
"""

AMOUNTS = """
SELECT CASE lower(status) WHEN 'concluido' THEN 'Concluído' WHEN 'pendente' THEN 'Pendente'
            WHEN 'cancelado' THEN 'Cancelado' ELSE 'Desconhecido' END AS s,
       list(CAST(amount AS DOUBLE) ORDER BY amount) FROM raw_orders
WHERE amount IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_buyers_within_five_percent(spark, data_dir, folder):
    root = str(data_dir / folder)
    exact = dict(duckdb_rows(DAILY_EXACT, root))
    got = {r.order_date: r.buyers for r in jobs.approx_daily_buyers(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), day


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, data_dir, folder):
    root = str(data_dir / folder)
    values = dict(duckdb_rows(AMOUNTS, root))
    got = {r.status: r for r in jobs.approx_amount_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for status, amounts in values.items():
        n = len(amounts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            value = getattr(got[status], col)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (status, col)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (status, col)


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PLAN_JOBS = ["order_detail", "fct_orders", "dim_customers", "quality_report", "scd2_changes",
             "scd2_join_as_of", "dim_customers_as_of", "extract_diff", "quarantine_orders",
             "invalid_customer_updates", "json_flatten", "order_status_transitions",
             "upsert_orders", "bulk_load", "update_customers", "assign_order_ids"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_python_or_cartesian_steps(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = jobs.dim_customers(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,amount:decimal(18,2),order_date:date>" in plan \
        or "struct<customer_id:bigint,amount:decimal(18,2),order_date:date>" in plan
    assert "EqualTo(is_active,true)" in plan


def _plan_without_broadcast(spark, df_fn):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return df_fn()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_order_fact_aggregates_orders_before_the_join(spark, data_dir):
    """The skewed order table reaches the customer join one row per customer."""
    plan = _plan_without_broadcast(spark, lambda: jobs.fct_orders(spark, str(data_dir / "sf0.001")))
    join_at = plan.index("SortMergeJoin")
    order_side = plan[join_at:]
    assert order_side.index("HashAggregate(keys=[customer_id") < order_side.index("raw_orders.parquet")


def test_no_join_is_keyed_by_a_date_alone(spark, data_dir):
    """Joins on a calendar-bounded key are broadcast, never hash-partitioned by the date."""
    plan = _plan_without_broadcast(spark, lambda: jobs.extract_diff(spark, str(data_dir / "sf0.001")))
    date_joins = [line for line in plan.splitlines() if "SortMergeJoin [extract_date" in line]
    assert all("customer_id" in line for line in date_joins)
