"""Type-2 history: a nine-step snapshot sequence, its laws, and the stored layout.

Customers are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators import history as H
from martkit.plans.snapshot import CUSTOMER_COLUMNS, HistoryStore, replay_extracts
from martkit.sources.store import TableStore

from helpers import D, frame

BASE = [
    (1, "Ana Souza", "Ana@Example.COM", "São Paulo", True, D(2023, 1, 10)),
    (2, "João Lima", "joao@example.com", "Recife", True, D(2023, 2, 15)),
    (3, "Carla Dias", "carla@example.com", "Curitiba", False, D(2023, 3, 20)),
    (4, "Davi Reis", "davi@example.com", None, True, D(2023, 4, 25)),
    (5, "Eva Melo", "eva@example.com", "Natal", True, D(2023, 5, 30)),
    (6, "Fábio Luz", "fabio@example.com", "Belém", True, D(2023, 6, 5)),
]


def _set(rows, cid, **changes):
    out = []
    for r in rows:
        if r[0] == cid:
            d = dict(zip(CUSTOMER_COLUMNS, r))
            d.update(changes)
            r = tuple(d[c] for c in CUSTOMER_COLUMNS)
        out.append(r)
    return out


def _steps():
    s1 = list(BASE)
    s2 = _set(s1, 2, city="Brasília")
    s3 = list(s2)
    s4 = _set(s3, 1, name="Ana S. Souza")
    s5 = _set(s4, 4, city="Manaus")
    s6 = _set(s5, 5, email="EVA@EXAMPLE.COM")
    s7 = [r for r in s6 if r[0] != 6]
    s8 = s7 + [(7, "Gil Nunes", "gil@example.com", "Natal", True, D(2023, 7, 1))]
    s9 = _set(s8, 2, city="Recife")
    # (rows, expected versions, expected open versions)
    return [(s1, 6, 6), (s2, 7, 6), (s3, 7, 6), (s4, 7, 6), (s5, 8, 6), (s6, 9, 6),
            (s7, 9, 6), (s8, 10, 7), (s9, 11, 7)]


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def _customers(spark, rows):
    return frame(spark, "raw_customers", rows).select(*CUSTOMER_COLUMNS)


def test_nine_step_sequence(spark, store):
    history = HistoryStore(store)
    history.initialize(spark.createDataFrame([], frame(spark, "customer_history", []).schema))
    for day, (rows, versions, open_) in enumerate(_steps(), start=1):
        history.apply(_customers(spark, rows), dt.datetime(2024, 1, day))
        h = history.read()
        assert h.count() == versions, day
        assert h.where(F.col("valid_to").isNull()).count() == open_, day
    h = history.read()
    # Laws: one open version per key; intervals neither overlap nor leave gaps.
    assert h.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")) \
        .where("n <> 1").count() == 0
    assert H.interval_problems(h, "customer_id").count() == 0
    # The name-only change left the stored name stale.
    assert h.where("customer_id = 1").first().name == "Ana Souza"
    # Customer 2 went Recife -> Brasília -> Recife: three versions.
    assert [r.city for r in h.where("customer_id = 2").orderBy("valid_from").collect()] == \
        ["Recife", "Brasília", "Recife"]


def test_repeating_a_run_changes_nothing(spark, store):
    history = HistoryStore(store)
    history.initialize(spark.createDataFrame([], frame(spark, "customer_history", []).schema))
    extract = _customers(spark, BASE)
    assert history.apply(extract, dt.datetime(2024, 1, 1))
    before = sorted(map(tuple, history.read().collect()), key=str)
    assert not history.apply(extract, dt.datetime(2024, 1, 1))
    # The same content at a later run changes nothing either.
    assert history.apply(extract, dt.datetime(2024, 1, 2))
    assert sorted(map(tuple, history.read().collect()), key=str) == before


def test_conflicting_key_fails_before_writing(spark, store):
    history = HistoryStore(store)
    history.initialize(spark.createDataFrame([], frame(spark, "customer_history", []).schema))
    rows = BASE + [(1, "Ana Souza", "other@example.com", "São Paulo", True, D(2023, 1, 10))]
    with pytest.raises(H.HistoryError):
        history.apply(_customers(spark, rows), dt.datetime(2024, 1, 1))
    assert history.read().count() == 0
    # Exact repeated rows are fine.
    history.apply(_customers(spark, BASE + [BASE[0]]), dt.datetime(2024, 1, 1))
    assert history.read().count() == 6


def test_run_instant_must_follow_stored_starts(spark, store):
    stored = frame(spark, "customer_history",
                   [(*BASE[0], dt.datetime(2024, 2, 1), None)])
    history = HistoryStore(store)
    history.initialize(stored)
    with pytest.raises(H.HistoryError):
        history.apply(_customers(spark, BASE), dt.datetime(2024, 2, 1))


def test_replay_resumes_after_the_last_applied_extract(spark, store):
    history = HistoryStore(store)
    history.initialize(spark.createDataFrame([], frame(spark, "customer_history", []).schema))
    extracts = None
    for day, (rows, _, _) in enumerate(_steps(), start=1):
        part = _customers(spark, rows).withColumn("extract_date", F.lit(D(2024, 3, day)))
        extracts = part if extracts is None else extracts.unionByName(part)
    first_three = extracts.where(F.col("extract_date") <= F.lit(D(2024, 3, 3)))
    assert replay_extracts(history, first_three) == [D(2024, 3, 1), D(2024, 3, 2), D(2024, 3, 3)]
    applied = replay_extracts(history, extracts)
    assert applied == [D(2024, 3, d) for d in range(4, 10)]
    assert history.read().count() == 11
    assert replay_extracts(history, extracts) == []


def test_interrupted_run_is_invisible_and_redone(spark, store):
    history = HistoryStore(store)
    history.initialize(spark.createDataFrame([], frame(spark, "customer_history", []).schema))
    history.apply(_customers(spark, BASE), dt.datetime(2024, 1, 1))
    # A run that wrote files but never committed them (no _SUCCESS marker).
    stray = history.read().limit(2).withColumn("state", F.lit("closed"))
    (stray.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("state").parquet(store.table_path("customer_snapshot") + "/v00000009-20240102T000000"))
    assert history.read().count() == 6
    assert history.last_run() == dt.datetime(2024, 1, 1)
    changed = _set(BASE, 2, city="Brasília")
    assert history.apply(_customers(spark, changed), dt.datetime(2024, 1, 2))
    assert history.read().count() == 7


def test_as_of_and_join_as_of(spark):
    hist = frame(spark, "customer_history", [
        (1, "A", "a@x", "Recife", True, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (1, "A", "a@x", "Natal", True, None, dt.datetime(2024, 2, 1), None),
    ])
    assert [r.city for r in H.as_of(hist, dt.datetime(2024, 2, 1)).collect()] == ["Natal"]
    assert [r.city for r in H.as_of(hist, dt.datetime(2024, 1, 31)).collect()] == ["Recife"]
    assert H.as_of(hist, dt.datetime(2023, 12, 31)).count() == 0
    facts = spark.createDataFrame([(1, D(2024, 1, 15)), (1, D(2024, 2, 1)), (None, D(2024, 2, 1)),
                                   (1, None), (2, D(2024, 2, 1))], "customer_id long, d date")
    out = H.join_as_of(facts, hist, "customer_id", F.col("d").cast("timestamp_ntz"),
                       {"city_then": "city"})
    got = sorted(((r.customer_id, r.d, r.city_then) for r in out.collect()), key=str)
    assert got == sorted([(1, D(2024, 1, 15), "Recife"), (1, D(2024, 2, 1), "Natal"),
                          (None, D(2024, 2, 1), None), (1, None, None), (2, D(2024, 2, 1), None)],
                         key=str)


def test_interval_problems(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    hist = frame(spark, "customer_history", [
        (1, None, None, None, None, None, t(1), t(5)),    # ends after the next start: overlap
        (1, None, None, None, None, None, t(4), t(9)),    # ends before the next start: gap
        (1, None, None, None, None, None, t(10), None),   # open, but not the latest open one
        (1, None, None, None, None, None, t(12), None),   # the latest open version
        (2, None, None, None, None, None, t(3), t(3)),    # empty interval
    ])
    got = sorted((r.customer_id, r.valid_from.day, r.problem)
                 for r in H.interval_problems(hist, "customer_id").collect())
    assert got == [(1, 1, "overlap"), (1, 4, "gap"), (1, 10, "second_open"), (2, 3, "empty")]


def test_overlapping_versions_give_one_version_in_force(spark):
    t = lambda m, d: dt.datetime(2024, m, d)
    hist = frame(spark, "customer_history", [
        (1, "A", None, "Recife", True, None, t(1, 1), None),    # left open by mistake
        (1, "A", None, "Natal", True, None, t(3, 1), None),     # the later open version
        (1, "A", None, "Olinda", True, None, t(2, 1), t(4, 1)),  # ends after the next start
    ])
    cities = {i: [r.city for r in H.as_of(hist, i).collect()] for i in (t(1, 15), t(2, 15), t(3, 15))}
    assert cities == {t(1, 15): ["Recife"], t(2, 15): ["Olinda"], t(3, 15): ["Natal"]}
    facts = spark.createDataFrame([(1, D(2024, 3, 15))] * 2, "customer_id long, d date")
    joined = H.join_as_of(facts, hist, "customer_id", F.col("d").cast("timestamp_ntz"), {"c": "city"})
    assert [r.c for r in joined.collect()] == ["Natal", "Natal"]
