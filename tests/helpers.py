import datetime as dt
from decimal import Decimal

from martkit.sources.catalog import SOURCES

D = dt.date
TS = dt.datetime


def frame(spark, source, rows):
    """A DataFrame with the declared schema of ``source``."""
    return spark.createDataFrame(rows, SOURCES[source])


def dec(x):
    return None if x is None else Decimal(x)
