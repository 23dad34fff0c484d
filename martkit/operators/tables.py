"""Row-level changes to a table held as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, condition: Column | str, assignments: Mapping[str, object]) -> DataFrame:
    """``UPDATE df SET c = v WHERE condition`` as one projection.

    Rows where the condition is false or NULL keep their values; values may
    be literals or Columns and are cast to the column's type.  Store the
    result with a safe replacement (``TableStore.replace``), never by
    overwriting the path it was read from.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = set(assignments) - set(types)
    if unknown:
        raise KeyError(f"unknown columns {sorted(unknown)}")
    changes = {}
    for name, value in assignments.items():
        v = value if isinstance(value, Column) else F.lit(value)
        changes[name] = F.when(F.coalesce(cond, F.lit(False)), v.cast(types[name])).otherwise(F.col(name))
    return df.withColumns(changes)


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """``INSERT INTO target (cols) ...``: batch columns by name, missing ones NULL, extras dropped."""
    types = {f.name: f.dataType for f in target.schema.fields}
    present = set(batch.columns)
    aligned = batch.select(*[F.col(c).cast(t) if c in present else F.lit(None).cast(t).alias(c)
                             for c, t in types.items()])
    return target.unionByName(aligned)
