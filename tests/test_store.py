"""Versioned table store: safe replacement, staged candidates, append-only parts."""

import pytest
from pyspark.sql import functions as F

from martkit.sources.store import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


def test_replace_and_rewrite_from_own_content(spark, store):
    first = store.replace("t", spark.range(5))
    assert first.count() == 5
    # The new content is computed from the old one while it is being written.
    second = store.replace("t", store.read("t").withColumn("id", F.col("id") * 10))
    assert sorted(r.id for r in second.collect()) == [0, 10, 20, 30, 40]
    assert sorted(r.id for r in store.read("t").collect()) == [0, 10, 20, 30, 40]


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.replace("t", spark.range(3))
    bad = spark.range(3).withColumn("x", F.expr("raise_error('boom')"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 3


def test_staged_candidate_is_invisible_until_published(spark, store):
    store.replace("t", spark.range(3))
    version = store.stage("t", spark.range(7))
    assert store.read("t").count() == 3
    store.publish("t", version)
    assert store.read("t").count() == 7


def test_append_parts_once_per_tag(spark, store):
    assert store.append("log", spark.range(2), "a")
    assert not store.append("log", spark.range(5), "a")
    assert store.append("log", spark.range(3), "b")
    schema = spark.range(1).schema
    assert store.read_parts("log", schema).count() == 5
    assert store.read_parts("log", schema, before="b").count() == 2


def test_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
