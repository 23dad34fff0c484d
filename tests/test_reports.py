"""Cohorts, mart previews and single checks on small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from martkit import jobs
from martkit.plans.marts import cohort_retention, mart_changes

DIM = ("customer_id long, name string, email string, city string, signup_date date, order_count long, "
       "total_amount decimal(28,2)")


def _customer(key, city, orders, amount):
    """A row of the customer dimension, made up for these tests."""
    return key, f"C{key}", None, city, dt.date(2024, 1, 1), orders, Decimal(amount)


def test_mart_changes_tell_profiles_from_metrics(spark):
    before = spark.createDataFrame([
        _customer(1, "Recife", 1, 10), _customer(2, "Recife", 1, 10), _customer(3, None, 0, 0),
        _customer(4, "Natal", 2, 5), _customer(4, "Natal", 2, 5), _customer(5, "Natal", 0, 0)], DIM)
    after = spark.createDataFrame([
        _customer(1, "Recife", 2, 30), _customer(2, "Olinda", 1, 10), _customer(3, None, 0, 0),
        _customer(4, "Natal", 2, 5), _customer(6, "Natal", 1, 7)], DIM)
    assert sorted(tuple(r) for r in mart_changes(before, after).collect()) == [
        (1, "changed", False, 1, 2, 10, 30),
        (2, "changed", True, 1, 1, 10, 10),
        (4, "changed", True, 2, 2, 5, 5),  # one of two equal rows went
        (5, "removed", True, 0, None, 0, None),
        (6, "added", True, None, 1, None, 7)]
    assert mart_changes(before, before).isEmpty()


def test_cohorts_count_calendar_months_and_each_customer_once(spark):
    orders = spark.createDataFrame([
        (1, dt.date(2023, 12, 31), Decimal(5)), (1, dt.date(2024, 1, 1), None), (1, dt.date(2024, 1, 1), None),
        (2, dt.date(2023, 12, 1), Decimal(3)), (2, dt.date(2023, 12, 1), Decimal(3)),
        (3, dt.date(2024, 1, 9), Decimal(-2)), (None, dt.date(2023, 1, 1), Decimal(9)), (4, None, Decimal(9)),
    ], "customer_id long, order_date date, amount decimal(18,2)")
    december, january = dt.date(2023, 12, 1), dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in cohort_retention(orders).collect()) == [
        (december, 0, 2, 2, 11), (december, 1, 2, 1, None), (january, 0, 1, 1, -2)]


def test_a_named_check_equals_its_row_in_the_report(spark, data_dir):
    root = str(data_dir / "odd")
    report = {(r["model"], r["column_name"], r["check"]): r for r in jobs.quality_report(spark, root).collect()}
    for key in [("stg_orders", "amount", "amount_not_negative"), ("dim_customers", "email", "unique")]:
        assert jobs.run_named_check(spark, root, ".".join(key)).collect() == [report[key]]
    with pytest.raises(ValueError, match="unknown check"):
        jobs.run_named_check(spark, root, "unique")
