"""Point updates as history versions, and marts kept current load by load.  All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from martkit import jobs
from martkit.sources.store import TableStore
from martkit.testing import diff, spark_rows

from helpers import D, TS, dec, frame


def write_tables(spark, path, **tables):
    for name, rows in tables.items():
        frame(spark, name, rows).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return str(path)


def batch(number, hour, *orders):
    return [(number, D(2024, 5, 1), TS(2024, 5, 1, hour), c, dec(a), s, day) for c, a, s, day in orders]


def test_marts_stay_equal_to_a_full_rebuild_after_each_load(spark, tmp_path):
    customers = [(k, "Ana", "a@example.com", "Recife", True, D(2023, 1, 1)) for k in (1, 2, 3, 3)]
    orders = [(1, 1, dec("5.00"), "concluido", D(2024, 2, 1)), (2, None, dec("1.00"), "pendente", None), (3, 3, None, "concluido", D(2024, 2, 1))]
    loads = [batch(1, 1, (1, "2.00", "pendente", D(2024, 1, 1)), (1, None, "x", D(2024, 1, 1)), (2, "0.01", "concluido", D(2024, 3, 1))),
             batch(2, 2, (1, "3.33", "cancelado", D(2024, 6, 1)), (None, "1.00", "pendente", None)),
             batch(1, 3, (1, "2.00", "pendente", D(2024, 4, 1))),  # takes back the first day of 1 and the only order of 2
             batch(1, 3, (1, "2.00", "pendente", D(2024, 4, 1)))]  # twice in the same load
    root = write_tables(spark, tmp_path / "in", raw_customers=customers, raw_orders=orders, order_batches=sum(loads, []))
    folder = str(tmp_path / "kept")
    for taken in ([*loads[0]], [*loads[0], *loads[1]], [*loads[1], *loads[2], *loads[3]]):
        dim = spark_rows(jobs.refresh_incremental(spark, root, folder, max_loads=1))
        rebuilt = write_tables(spark, tmp_path / f"full{len(dim)}{len(taken)}{taken[0][0]}", raw_customers=customers,
                               raw_orders=orders + [(None, *row[3:]) for row in taken])
        assert diff(spark_rows(jobs.dim_customers(spark, rebuilt)), dim) == ""
        assert diff(spark_rows(jobs.fct_orders(spark, rebuilt)), spark_rows(TableStore(spark, folder).read("fct_orders"))) == ""
    # A load that arrives after a newer one of its batch changes nothing; nor does a call without new loads.
    write_tables(spark, tmp_path / "in", order_batches=sum(loads, []) + batch(1, 2, (1, "9.00", "pendente", D(2020, 1, 1))))
    assert diff(dim, spark_rows(jobs.refresh_incremental(spark, root, folder))) == ""
    versions = TableStore(spark, folder).versions("customer_rollup")
    assert len(versions) == 4 and spark.read.parquet(versions[-1].path).where(F.col("orders") <= 0).isEmpty()


def test_many_loads_in_one_call_keep_two_versions_of_each_table(spark, tmp_path):
    customers = [(k, "Ana", f"a{k}@example.com", "Recife", True, D(2023, 1, 1)) for k in (1, 2, 3, None)]
    orders = [(1, 1, dec("5.00"), "concluido", D(2024, 2, 1)), (2, None, dec("1.00"), "pendente", None)]
    loads = [batch(1, 1, (1, "2.00", "pendente", D(2024, 1, 1)), (2, "0.01", "concluido", D(2024, 3, 1))),
             batch(2, 2, (3, "3.33", "cancelado", D(2024, 6, 1)), (None, "1.00", "pendente", None)),
             batch(3, 3, (3, None, "concluido", D(2024, 7, 1))),
             batch(1, 4, (1, "2.00", "pendente", D(2024, 4, 1))), batch(4, 5, (2, "7.00", "concluido", None))]
    root = write_tables(spark, tmp_path / "in", raw_customers=customers, raw_orders=orders, order_batches=sum(loads, []))
    rebuilt = write_tables(spark, tmp_path / "full", raw_customers=customers,
                           raw_orders=orders + [(None, *row[3:]) for row in sum(loads[1:], [])])
    store = TableStore(spark, str(tmp_path / "kept"))
    for _ in range(2):  # the second call finds every load taken in, also those without a version
        dim = spark_rows(jobs.refresh_incremental(spark, root, store.root))
        assert diff(spark_rows(jobs.dim_customers(spark, rebuilt)), dim) == ""
        assert diff(spark_rows(jobs.fct_orders(spark, rebuilt)), spark_rows(store.read("fct_orders"))) == ""
    kept = {name: len(store.versions(name)) for name in ("customer_rollup", "dim_customers", "fct_orders")}
    # The rollup's first version stays beside the two newest; the second call published the marts once more.
    assert kept == {"customer_rollup": 3, "dim_customers": 3, "fct_orders": 3}
