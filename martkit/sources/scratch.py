"""Tables that a job stores while it runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martkit.session import checkpoint_root


class Scratch:
    """Tables that a job stores while it runs, below the shared checkpoint folder.

    Storing a step cuts its lineage: a lost executor costs the tasks it ran, not
    the steps before.  ``drop`` removes a table once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = f"{checkpoint_root(spark)}/martkit/{label}-{uuid.uuid4().hex[:12]}"
        self._stored: set[str] = set()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        self._stored.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self._spark._jvm
        for name in self._stored.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._stored.discard(name)
