"""Deliveries that arrive in pieces, and odd lines.  All rows are made up for the tests."""

import datetime as dt

import pytest
from helpers import D, TS, frame
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators import history as H
from martkit.plans.snapshot import HistoryStore
from martkit.session import new_work_dir
from martkit.sources.store import TableStore
from martkit.streaming.history import ContinuousHistory


@pytest.fixture
def store(spark):
    return TableStore(spark, new_work_dir(spark, "pieces"))


def test_extract_day_split_over_two_batches_applies_whole(spark, store):
    history = HistoryStore(store)
    history.initialize(frame(spark, "customer_history", []))
    day = lambda key, d: (key, "n", "e", "c", True, D(2020, 1, 1), D(2024, 1, d))
    rows = spark.createDataFrame([day(1, 1), day(2, 1), day(1, 2), day(3, 1)],
                                 "customer_id long, name string, email string, city string, is_active boolean, "
                                 "signup_date date, extract_date date")
    live = ContinuousHistory(history)
    live.handle(rows.where("customer_id = 1 and extract_date = '2024-01-01'"), 0)
    live.handle(rows.where("customer_id = 2"), 1)
    assert sorted(r.customer_id for r in history.read().collect()) == [1, 2]
    live.handle(rows.where("extract_date = '2024-01-02'"), 2)
    live.handle(rows.where("customer_id = 3"), 3)
    assert sorted(r.customer_id for r in history.read().collect()) == [1, 2]
    assert store.read_parts("late_extract_rows", rows.schema).count() == 1
    with pytest.raises(H.HistoryError):
        history.apply(rows.limit(1), dt.datetime(2023, 1, 1))


def test_version_nested_in_another_leaves_the_outer_one_in_force(spark):
    rows = spark.createDataFrame(
        [(1, "outer", TS(2024, 1, 1), None), (1, "inner", TS(2024, 2, 1), TS(2024, 3, 1))],
        "customer_id long, city string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    cities = [H.as_of(rows, TS(2024, m, 15)).first().city for m in (1, 2, 3)]
    assert cities == ["outer", "inner", "outer"]
    facts = spark.createDataFrame([(1, 1, TS(2024, 3, 5)), (2, 1, TS(2023, 1, 1)), (3, None, None)],
                                  "id int, customer_id long, at timestamp_ntz")
    found = H.join_as_of(facts, rows, "customer_id", F.col("at"), {"city": "city"}).collect()
    assert {r.id: r.city for r in found} == {1: "outer", 2: None, 3: None}


def test_updating_customers_stores_what_was_invalid(spark, data_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "_work_store", lambda session, _: TableStore(session, str(tmp_path)))
    root = str(data_dir / "sf0.001")
    jobs.update_customers(spark, root)
    stored = TableStore(spark, str(tmp_path)).read("invalid_customer_updates")
    expected = jobs.invalid_customer_updates(spark, root)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect())) != []
