"""Generic operators: updates, appends, file loads and the file-folder stream.

All rows and files built here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martkit.operators.quality import run_checks
from martkit.operators.tables import append_rows, update_where
from martkit.sources.catalog import SOURCES
from martkit.sources.files import load_files

from helpers import D, frame


def test_update_where_leaves_null_conditions_alone(spark):
    customers = frame(spark, "raw_customers", [(1, "A", None, "Recife", True, None),
                                               (2, "B", None, "Natal", True, None),
                                               (None, "C", None, "Natal", True, None)])
    out = update_where(customers, F.col("customer_id") == 2, {"city": "Brasília"})
    assert [r.city for r in out.orderBy(F.col("name")).collect()] == ["Recife", "Brasília", "Natal"]


def test_append_rows_aligns_by_name(spark):
    orders = frame(spark, "raw_orders", [(1, 1, Decimal("1.00"), "x", D(2024, 1, 1))])
    batch = spark.createDataFrame([(5, "320.00", "concluido", "extra")],
                                  "customer_id long, amount string, status string, other string")
    out = append_rows(orders, batch).collect()
    assert len(out) == 2 and out[1].order_id is None and out[1].amount == Decimal("320.00")


def test_load_csv_and_json_files_with_rejects(spark, tmp_path):
    # Files made up for the test, one bad line in each.
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "order_id,customer_id,amount,status,order_date\n1,2,3.50,pendente,2024-12-01\n"
        "x,2,3.50,pendente,2024-12-01\n")
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "b.jsonl").write_text(
        '{"order_id": 1, "customer_id": 2, "amount": 3.5, "status": "x", "order_date": "2024-12-01"}\n'
        '{"order_id": 1, "customer_id": 2, "amount": 3.5, "order_date": "2024-\n')
    schema = SOURCES["raw_orders"]
    for fmt in ("csv", "json"):
        loaded, rejected = load_files(spark, str(tmp_path / fmt), fmt, schema,
                                      str(tmp_path / f"area-{fmt}"))
        assert loaded.count() == 1, fmt
        assert rejected.count() == 1, fmt


def test_range_predicates_cover_each_key_once():
    from martkit.sources.jdbc import range_predicates

    preds = range_predicates("k", 3, 20, 4)
    assert len(preds) == 4 and "IS NULL" in preds[0] and all("IS NULL" not in p for p in preds[1:])
    import re

    covered = []
    for p in preds:
        lo, hi = map(int, re.findall(r"k >= (-?\d+) AND k < (-?\d+)", p)[0])
        covered.extend(range(lo, hi))
    assert covered == list(range(3, 21))


def test_load_parquet_files_checks_the_schema(spark, tmp_path):
    import pytest

    from martkit.sources.catalog import SchemaMismatch

    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    spark.createDataFrame([(1, 2, Decimal("1.00"), "x", D(2024, 1, 1))], SOURCES["raw_orders"]) \
        .write.parquet(good)
    spark.createDataFrame([(1, "2")], "order_id long, customer_id string").write.parquet(bad)
    loaded, rejected = load_files(spark, good, "parquet", SOURCES["raw_orders"], str(tmp_path / "a1"))
    assert loaded.count() == 1 and rejected.count() == 0
    with pytest.raises(SchemaMismatch):
        load_files(spark, bad, "parquet", SOURCES["raw_orders"], str(tmp_path / "a2"))
