"""Jobs that keep state or judge whole sources.  All small rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.operators.repair import changed_versions, repair_intervals
from martkit.plans.people import merge_customers, resolve_people
from martkit.plans.snapshot import HistoryStore, replay_extracts
from martkit.sources.catalog import SOURCES, SchemaMismatch, read_source
from martkit.sources.store import TableStore
from martkit.testing import spark_rows

from helpers import D, dec, frame

TS = dt.datetime


def bag(df):
    """The rows of a table in an order of their own."""
    return sorted(spark_rows(df), key=repr)


def customer(key, email, city="Recife", name="Ana", active=True):
    return key, name, email, city, active, D(2023, 1, 1)


def write_tables(spark, path, **tables):
    for name in SOURCES:
        frame(spark, name, tables.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return str(path)


# -- people -----------------------------------------------------------------

def test_people_are_found_over_long_chains_and_shared_addresses(spark):
    chain = spark.range(1, 1001).select(
        F.col("id").alias("customer_id"), F.explode(F.array(F.concat(F.lit("Link"), "id"), F.concat(F.lit("LINK"), F.col("id") + 1)))
        .alias("email"))
    crowd = spark.range(5000, 105000).select(F.col("id").alias("customer_id"), F.lit("shop@example.com").alias("email"))
    alone = spark.createDataFrame([(3000, None), (3001, " "), (3002, ""), (3003, " "), (None, "link1"), (3004, "link5 ")],
                                  "customer_id long, email string")
    found = resolve_people([chain, crowd, alone]).groupBy("master_id").count().collect()
    assert {tuple(r) for r in found} == {(1, 1000), (5000, 100000), *((i, 1) for i in range(3000, 3005))}


def test_people_against_plain_merging(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = str(data_dir / folder)
        groups = []
        tables = [read_source(spark, root, n) for n in ("raw_customers", "customer_extracts", "customer_history")]
        for table in tables:
            for r in table.collect():
                if r.customer_id is not None:
                    own = ({r.customer_id}, {r.email.lower()} if r.email and r.email.strip() else set())
                    near = [g for g in groups if g[0] & own[0] or g[1] & own[1]]
                    groups = [g for g in groups if g not in near] + [tuple(set().union(*x) for x in zip(own, *near))]
        orders = [(r.customer_id, r.amount) for r in read_source(spark, root, "raw_orders").collect()]
        expected = {(min(ids), tuple(sorted(ids)), sum(c in ids for c, _ in orders),
                     sum((a for c, a in orders if c in ids and a is not None), dec("0.00"))) for ids, _ in groups}
        found = jobs.merge_duplicate_customers(spark, root).collect()
        assert {(r[0], tuple(r[1]), *r[2:]) for r in found} == expected and len(found) == len(expected)


def test_nobody(spark):
    assert merge_customers([frame(spark, "raw_customers", [])], frame(spark, "raw_orders", [])).collect() == []


# -- daily runs -------------------------------------------------------------

def daily_tables(spark, path):
    batch = [(b, D(2024, 12, day), TS(2024, 12, day, hour), 1, dec("5.00"), "pendente", D(2024, 12, day))
             for b, day, hour in ((1, 1, 8), (1, 1, 9), (2, 2, 8), (2, 2, 8), (3, 4, 8))]
    batch.append((4, D(2024, 12, 5), TS(2024, 12, 5), 1, dec("5.00"), "pendente", D(2024, 12, 4)))
    extracts = [(D(2024, 12, day), *customer(1, "a@example.com", city)) for day, city in
                ((1, "Recife"), (2, "Natal"), (4, "Natal"), (5, "Olinda"), (6, "Belém"))]
    return write_tables(spark, path, raw_customers=[customer(1, "a@example.com")], order_batches=batch, customer_extracts=extracts,
                        raw_orders=[(7, 1, dec("1.00"), "concluido", D(2024, 1, 1))])


# -- history of retained runs -----------------------------------------------

def test_retained_runs_stay_readable(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    extracts, start = read_source(spark, root, "customer_extracts"), read_source(spark, root, "customer_history")
    history = HistoryStore(TableStore(spark, str(tmp_path / "pruned")))
    history.initialize(start)
    replay_extracts(history, extracts)
    (tmp_path / "pruned/customer_snapshot/v00000099-staged").mkdir()  # an abandoned write of another process
    before = [bag(history.read_after(run)) for run in history.retained_runs(3)]
    removed, left = history.prune(3)
    assert removed and all("state=open" in path for path in removed) and [p[-15:] for p in left] == ["v00000099-staged"[-15:]]
    assert history.prune(3)[0] == []
    runs = history.retained_runs(3)
    assert [bag(history.read_after(run)) for run in runs] == before
    for run, rows in zip(runs, before, strict=True):
        again = HistoryStore(TableStore(spark, str(tmp_path / f"until{run.day}")))
        again.initialize(start)
        replay_extracts(again, extracts.where(F.col("extract_date") <= F.lit(run.date())))
        assert bag(again.read()) == rows
    assert HistoryStore(TableStore(spark, str(tmp_path / "pruned"))).prune(1)[0] == []


def test_a_withdrawn_extract_leaves_no_trace(spark, data_dir, tmp_path):
    root, day = str(data_dir / "sf0.001"), D(2024, 12, 28)
    expected = HistoryStore(TableStore(spark, str(tmp_path)))
    expected.initialize(read_source(spark, root, "customer_history"))
    replay_extracts(expected, read_source(spark, root, "customer_extracts").where(F.col("extract_date") != F.lit(day)))
    assert bag(jobs.withdraw_extract(spark, root, day)) == bag(expected.read())


def test_repaired_history_says_the_same(spark):
    spans = [(1, 5, None), (1, 7, 8), (1, 9, 9), (2, 1, 5), (2, 3, 4), (2, 4, 9), (3, 1, None), (3, 2, None), (4, 1, 2), (4, 4, 5), (5, 6, 3)]
    rows = [(*customer(k, f"{k}-{a}"), TS(2024, 1, a), b and TS(2024, 1, b)) for k, a, b in spans]
    fixed = repair_intervals(frame(spark, "legacy_history", rows), "customer_id")
    found = sorted((r.email, r.valid_from.day, r.valid_to and r.valid_to.day) for r in fixed.collect())
    assert found == [("1-5", 5, 7), ("1-5", 8, None), ("1-7", 7, 8), ("2-1", 1, 3), ("2-3", 3, 4), ("2-4", 4, 9), ("3-1", 1, 2),
                     ("3-2", 2, None), ("4-1", 1, 2), ("4-4", 4, 5)]
    assert bag(repair_intervals(fixed, "customer_id")) == bag(fixed)
    changed = changed_versions(frame(spark, "legacy_history", rows), fixed, "customer_id").collect()
    assert {(r.email, r.stretches) for r in changed} == {("1-5", 2), ("1-9", 0), ("2-1", 1), ("3-1", 1), ("5-6", 0)}


# -- clean marts ------------------------------------------------------------


# -- all channels -----------------------------------------------------------

def test_channels_add_up_and_redelivery_changes_nothing(spark, tmp_path):
    def event(order, status, at, amount):
        return json.dumps({"order_id": order, "event_time": at, "status": status, "amount": amount, "customer": {"id": 9}})

    orders = [(1, 1, dec("5.00"), "pendente", D(2024, 1, 1)), (1, 1, dec("5.00"), "pendente", D(2024, 1, 1))]
    batches = [(1, D(2024, 12, 1), TS(2024, 12, 1), 1, dec("2.00"), "concluido", D(2024, 12, 1))]
    name = "entrada/a.csv"
    files = [(name, TS(2024, 12, 1), 1, "order_id,customer_id,amount,status,order_date"),
             (name, TS(2024, 12, 1), 2, "50,2,3.00,cancelado,2024-12-02"), (name, TS(2024, 12, 1), 3, "x,2,3.00,cancelado,2024-12-02")]
    events = [(1, TS(2024, 12, 1), "loja_web", event(1, "concluido", "2024-12-01T00:00:00", 6)),
              (2, TS(2024, 12, 1), "loja_web", event(51, "pendente", "2024-12-03T00:00:00", 4)), (3, TS(2024, 12, 1), "loja_web", "{")]
    expected = {(1, 3, dec("14.00"), dec("0.00"), dec("0.00"), D(2024, 12, 1)), (2, 1, dec("0.00"), dec("0.00"), dec("3.00"), D(2024, 12, 2)),
                (9, 1, dec("0.00"), dec("4.00"), dec("0.00"), D(2024, 12, 3))}
    again = {"raw_orders": orders, "order_batches": batches + [(*batches[0][:2], TS(2024, 12, 2), *batches[0][3:])],
             "landed_files": files + [(f, TS(2024, 12, 5), n, line) for f, _, n, line in files],
             "order_payloads": events + [(4, TS(2024, 12, 9), "loja_web", events[0][3])]}
    once = {"raw_orders": orders, "order_batches": batches, "landed_files": files, "order_payloads": events}
    for i, tables in enumerate((once, again)):
        found = jobs.unify_order_channels(spark, write_tables(spark, tmp_path / str(i), **tables)).collect()
        assert {tuple(r) for r in found} == expected


# -- deliveries in parts ----------------------------------------------------


# -- strict reading ---------------------------------------------------------


@pytest.mark.parametrize("broken", ["a", "b"])
def test_every_file_of_a_source_is_checked(spark, tmp_path, broken):
    rows = frame(spark, "raw_orders", [(1, 1, dec("1.00"), "x", None)])
    for name in "ab":
        rows.drop("amount" if name == broken else "").coalesce(1).write.parquet(f"{tmp_path}/raw_orders.parquet/{name}=1")
    with pytest.raises(SchemaMismatch, match="missing column amount"):
        read_source(spark, str(tmp_path), "raw_orders")
