"""Declared sources and column helpers."""

import datetime as dt
from decimal import Decimal

import pytest
from martkit.functions.columns import cents_to_units, standardize_status
from martkit.sources.catalog import SchemaMismatch, read_source


def test_source_with_wrong_type_fails(spark, tmp_path):
    spark.createDataFrame([(1, "x", "1.5", "s", dt.date(2024, 1, 1))],
                          "order_id long, customer_id string, amount string, status string, "
                          "order_date date").write.parquet(str(tmp_path / "raw_orders.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "raw_orders")


def test_source_with_missing_column_fails(spark, tmp_path):
    spark.createDataFrame([(1,)], "customer_id long").write.parquet(
        str(tmp_path / "raw_customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(tmp_path), "raw_customers")


def test_standardize_status(spark):
    raw = ["concluido", "CONCLUIDO", "Concluído", "pendente", " pendente", "Pendente",
           "CANCELADO ", "cancelado", "devolvido", "", None]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r[0] for r in df.select(standardize_status("s")).collect()]
    assert got == ["Concluído", "Concluído", "Desconhecido", "Pendente", "Desconhecido",
                   "Pendente", "Desconhecido", "Cancelado", "Desconhecido", "Desconhecido",
                   "Desconhecido"]


def test_cents_to_units_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("12345.67"),), (Decimal("-0.50"),), (Decimal("0.49"),),
                                (None,)], "a decimal(18,2)")
    out = df.select(cents_to_units("a").alias("u"))
    assert out.schema["u"].dataType.simpleString() == "decimal(20,2)"
    assert [r.u for r in out.collect()] == [Decimal("123.46"), Decimal("-0.01"), Decimal("0.00"), None]
