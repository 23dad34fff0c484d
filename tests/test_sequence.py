"""Neighbouring rows within a key against a plain window, including a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martkit.operators.sequence import with_neighbour


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_matches_a_window_over_the_key(spark, direction):
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for key in (1, 2, 3, None):
        # Key 1 is hot: many rows spread over many days, several per day.
        n = 300 if key == 1 else 5
        stamps = rng.sample(range(0, 40 * 24 * 60), n)
        rows += [(key, start + dt.timedelta(minutes=m), f"s{rng.randint(0, 3)}") for m in stamps]
    df = spark.createDataFrame(rows, "k long, t timestamp, s string")
    got = with_neighbour(df, "k", "t", ["s", "t"], F.to_date("t"), direction=direction)
    shift = F.lag if direction == "previous" else F.lead
    w = Window.partitionBy("k").orderBy("t")
    prefix = "prev_" if direction == "previous" else "next_"
    want = df.select("k", "t", "s", shift("s").over(w).alias(prefix + "s"),
                     shift("t").over(w).alias(prefix + "t"))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_number_within_matches_row_number(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [(k, start + dt.timedelta(minutes=m)) for k in (1, 2, None)
            for m in rng.sample(range(0, 20 * 24 * 60), 200 if k == 1 else 7)]
    df = spark.createDataFrame(rows, "k long, t timestamp")
    from martkit.operators.sequence import number_within

    got = number_within(df, "k", "t", F.to_date("t"), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t")))
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
