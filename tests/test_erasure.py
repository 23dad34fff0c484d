"""Personal data is found and removed wherever it is.  All small rows are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from martkit import jobs
from martkit.plans.erasure import addresses, erase_customers, without_addresses
from martkit.sources.catalog import read_source
from martkit.sources.store import TableStore

from helpers import D, TS, frame

TABLES = ("raw_customers", "customer_extracts", "customer_history", "legacy_history", "customer_updates", "order_payloads")


def plain_addresses(text):
    return {run.strip(".").lower() for run in re.findall(r"(?:[^\W_]|[._%+@-])+", text or "") if "@" in run}


def plain_report(tables, asked):
    """The report by looking at every row for every customer."""
    known = {c: set() for c in asked}
    for name, rows in tables.items():
        for r in rows:
            if r.get("customer_id") in known:
                known[r["customer_id"]] |= plain_addresses(r["email"] if "email" in r else r["new_value"] if r["field"] == "email" else None)
    out = set()
    for name, rows in tables.items():
        held = [(r.get("customer_id"), set().union(*[plain_addresses(v) for v in r.values() if isinstance(v, str)])) for r in rows]
        for c in asked:
            n = sum(owner == c or bool(found & known[c]) for owner, found in held)
            if n:
                out.add((c, name, n))
    return out, set().union(*known.values()) if known else set()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_a_plain_search(spark, data_dir, folder):
    root = str(data_dir / folder)
    tables = {n: [r.asDict() for r in read_source(spark, root, n).collect()] for n in TABLES}
    asked = {r.customer_id for r in read_source(spark, root, "erasure_requests").collect()}
    rows = [tuple(r) for r in jobs.erase_customer_data(spark, root).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_report(tables, asked)[0]


def test_addresses_are_cut_out_as_whole_runs(spark):
    text = 'to ..Ana.B@x.com., bana.b@x.com ana.b@x.com.br (ana.b@x.com) "é@x.com" @ plain'
    df = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    found = df.select(addresses(F.col("t"))).collect()
    assert found[0][0] == ["Ana.B@x.com", "bana.b@x.com", "ana.b@x.com.br", "ana.b@x.com", "é@x.com", "@"] and found[2][0] == []
    cut = df.select(without_addresses(F.col("t"), F.array(F.lit("Ana.B@x.com"), F.lit("ana.b@x.com")))).collect()
    assert [r[0] for r in cut] == ['to ..., bana.b@x.com ana.b@x.com.br () "é@x.com" @ plain', None, ""]


def person(key, email):
    return key, "Ana", email, "Recife", True, D(2023, 1, 1)


def test_nothing_is_left_and_nothing_else_is_lost(spark, tmp_path):
    tables = {
        "raw_customers": [person(1, "Ana@x.com"), person(1, "Ana@x.com"), person(2, "ana@X.com"), person(3, "c@x.com"), person(None, None)],
        "customer_history": [(*person(1, "old@x.com"), TS(2023, 1, 1), None)],
        "customer_updates": [(1, TS(2024, 1, 1), 1, "email", "new@x.com"), (2, TS(2024, 1, 1), 1, "city", "Natal"), (3, None, 3, None, "NEW@x.com")],
        "order_payloads": [(1, TS(2024, 1, 1), "web", '{"email": "ANA@x.com", "amount": 5'), (2, TS(2024, 1, 1), "web", None)],
    }
    frames = {n: frame(spark, n, rows) for n, rows in tables.items()}
    requests = frame(spark, "erasure_requests", [(1, TS(2024, 2, 1), 1), (2, TS(2024, 2, 2), 1), (3, TS(2024, 2, 2), 99)])
    store = TableStore(spark, str(tmp_path))
    report = {tuple(r) for r in erase_customers(store, frames, requests).collect()}
    assert report == {(1, "raw_customers", 3), (1, "customer_history", 1), (1, "customer_updates", 3), (1, "order_payloads", 1)}
    left = {n: sorted((tuple(r) for r in store.read(n).collect()), key=repr) for n in tables}
    gone = (1, None, None, "Recife", True, D(2023, 1, 1))
    assert left["raw_customers"] == sorted([gone, gone, person(2, ""), person(3, "c@x.com"), person(None, None)], key=repr)
    assert left["customer_updates"] == [(1, TS(2024, 1, 1), 1, "email", None), tables["customer_updates"][1], (3, None, 3, None, "")]
    assert left["order_payloads"] == [(1, TS(2024, 1, 1), "web", '{"email": "", "amount": 5'), tables["order_payloads"][1]]
