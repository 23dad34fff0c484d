"""Shared pieces of the text operators: word pattern, table reading, stored steps."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.scratch import Scratch as Scratch

#: Characters that separate words: ASCII space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
#: A word is a longest run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once, so that their Python workers need no copy of it."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    if any(package.name in Path(f).name for f in context.listFiles):
        return
    archive = Path(tempfile.mkdtemp()) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in package.rglob("*.py"):
            out.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
