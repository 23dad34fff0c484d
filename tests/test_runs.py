"""Whole runs over small hand-built table folders: the live snapshot and the daily job.

All customers, orders and updates are made up for the test.
"""

import datetime as dt

import pytest

from martkit import jobs
from martkit.sources.catalog import SOURCES

from helpers import D, dec

TS = dt.datetime

CUSTOMERS = [
    (1, "Ana Souza", "ana@example.com", "São Paulo", True, D(2023, 1, 10)),
    (2, "João Lima", "joao@example.com", "Recife", True, D(2023, 2, 15)),
    (3, "Carla Dias", "carla@example.com", "Curitiba", False, D(2023, 3, 20)),
]
HISTORY = [
    (1, "Ana Souza", "ana@example.com", "Santos", True, D(2023, 1, 10), TS(2024, 1, 1), None),
    (2, "João Lima", "joao@example.com", "Recife", True, D(2023, 2, 15), TS(2024, 1, 1), None),
]
ORDERS = [
    (1, 1, dec("100.00"), "concluido", D(2024, 1, 1)),
    (2, 2, dec("50.00"), "pendente", D(2024, 1, 2)),
]


def _folder(spark, path, tables):
    for name in SOURCES:
        spark.createDataFrame(tables.get(name, []), SOURCES[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_live_snapshot_applies_the_source(spark, tmp_path):
    root = _folder(spark, tmp_path, {"raw_customers": CUSTOMERS + [CUSTOMERS[0]],
                                     "customer_history": HISTORY})
    got = sorted((r.customer_id, r.city, r.valid_from, r.valid_to)
                 for r in jobs.snapshot_raw_customers(spark, root).collect())
    run = TS(2025, 1, 1)
    assert got == [(1, "Santos", TS(2024, 1, 1), run), (1, "São Paulo", run, None),
                   (2, "Recife", TS(2024, 1, 1), None), (3, "Curitiba", run, None)]


def test_live_snapshot_with_conflicting_rows_writes_nothing(spark, tmp_path):
    conflicting = CUSTOMERS + [(1, "Ana Souza", "ana@example.com", "Lima", True, D(2023, 1, 10))]
    root = _folder(spark, tmp_path, {"raw_customers": conflicting + [(None, "X", None, None, None, None)],
                                     "customer_history": HISTORY})
    assert jobs.snapshot_raw_customers(spark, root).count() == 0


def test_daily_job_stops_when_nothing_arrived(spark, tmp_path):
    root = _folder(spark, tmp_path, {"raw_customers": CUSTOMERS, "raw_orders": ORDERS,
                                     "customer_history": HISTORY})
    row = jobs.ingest_and_refresh(spark, root, run_date=D(2024, 1, 10)).collect()[0]
    assert (row.orders_appended, row.ingest_ok, row.snapshot_versions) == (0, False, None)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)
