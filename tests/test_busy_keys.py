"""Orders of a busy key: joins stream them past a hash table, so no task sorts them."""

from helpers import TS, D, dec, frame

from martkit.context import RunContext
from martkit.operators.quality import Check, run_checks
from martkit.plans.clean import judge_orders
from martkit.plans.feed import merge_orders
from martkit.plans.marts import order_detail
from martkit.plans.staging import stg_customers, stg_orders


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_in_one_pass_without_sorting(spark):
    orders = frame(spark, "raw_orders", [(1, 7, dec("1.00"), "old", None), (1, 8, None, "old", None),
                                         (None, 9, dec("2.00"), "old", None), (2, None, None, None, None)])
    event = '{"order_id": %d, "event_time": "2024-03-0%dT10:00:00", "status": %s, "amount": %s, "customer": {"id": 5}}'
    payloads = frame(spark, "order_payloads", [(i, TS(2024, 3, 9), "app", event % e) for i, e in enumerate([
        (1, 2, '"new"', "null"), (1, 1, '"older"', "9"), (3, 4, "null", "3.5"), (3, 2, '"first"', "1")])])
    merged = merge_orders(orders, payloads)
    assert "SortMergeJoin" not in plan(merged)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([
        (1, 7, dec("1.00"), "new", None), (1, 8, None, "new", None), (None, 9, dec("2.00"), "old", None),
        (2, None, None, None, None), (3, 5, dec("3.50"), None, D(2024, 3, 2))], key=str)


def test_order_details_do_not_sort(spark):
    ctx = RunContext.at("2025-01-01")
    customers = frame(spark, "raw_customers", [(7, "Ana", "a@example.com", "Natal", True, None)])
    orders = frame(spark, "raw_orders", [(i, 7, dec("1.00"), "x", D(2024, 1, 1)) for i in range(50)])
    detail = order_detail(stg_orders(orders, ctx), stg_customers(customers, ctx), ctx)
    assert "SortMergeJoin" not in plan(detail)
    assert {r.customer_name for r in detail.collect()} == {"ANA"}


def test_judged_orders_are_dealt_out_by_id_once(spark):
    customers = frame(spark, "raw_customers", [(7, "Ana", "a@example.com", "Natal", True, None)])
    orders = frame(spark, "raw_orders", [(i, 7, dec("1.00"), "x", D(2024, 1, i)) for i in (1, 1, 2, 3)]
                   + [(3, 7, dec("2.00"), "x", None)])
    judged = judge_orders(orders, customers)
    assert "SortMergeJoin" not in plan(judged) and plan(judged).count("Exchange hashpartitioning(order_id") <= 2
    assert sorted((r.order_id, r.rules) for r in judged.collect()) == [
        (1, []), (2, []), (3, ["repeated_order_id"]), (3, ["repeated_order_id"])]


def test_unique_values_are_not_counted_as_text(spark):
    orders = frame(spark, "raw_orders", [(i, None, None, None, None) for i in (1, 1, 2, 3, 3, 3, None, None)])
    report = run_checks(spark, {"orders": orders}, [Check("orders", "unique", "order_id")])
    assert "cast(order_id" not in plan(report) and report.first()["failures"] == 2
