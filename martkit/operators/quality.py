"""Data-quality checks.

Each check returns the violating rows (or values) as a DataFrame and passes
when that DataFrame is empty.  ``run_checks`` runs a whole suite and reports
one failure count per check; it folds all row-level checks of a model into a
single aggregate, so a suite of twenty checks costs a handful of scans rather
than twenty jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Values held by more than one row, with their row counts; NULL is ignored."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence,
                          count_name: str = "n_rows") -> DataFrame:
    """Each non-NULL value outside ``values``, compared exactly, with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def check_relationships(child: DataFrame, foreign_key: str, parent: DataFrame,
                        parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(foreign_key).isNotNull())
            .join(keys, F.col(foreign_key) == F.col("_parent_key"), "left_anti"))


def check_expression(df: DataFrame, failing: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for which a free-form predicate holds; NULL counts as passing."""
    out = df.where(failing)
    return out.select(*columns) if columns else out


def count_if_none(df: DataFrame, predicate: Column, name: str = "total") -> DataFrame:
    """One row holding 0 when no row matches ``predicate``, otherwise no rows.

    This is ``SELECT COUNT(*) ... HAVING COUNT(*) = 0``: a returned row means
    the expected rows did not arrive.
    """
    return (df.where(predicate).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) == 0))


@dataclass(frozen=True)
class Check:
    """One check of a suite.

    ``kind`` is ``unique``, ``not_null``, ``accepted_values``,
    ``relationships`` or ``expression``; ``name`` is the label reported (it
    defaults to the kind).  ``failing`` is the predicate of an expression
    check, as a Column or SQL text.  Uniqueness and accepted values count offending
    distinct values; the other kinds count offending rows.
    """

    model: str
    kind: str
    column: str
    name: str | None = None
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    failing: str | Column | None = field(default=None, compare=False)

    @property
    def label(self) -> str:
        return self.name or self.kind

    @property
    def full_name(self) -> str:
        """Names this check alone: ``model.column.label``."""
        return f"{self.model}.{self.column}.{self.label}"


def _row_level_counts(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """All not-null and expression checks of one model in one aggregate."""
    aggs = []
    for i, c in enumerate(checks):
        if c.kind == "not_null":
            cond = F.col(c.column).isNull()
        else:
            cond = F.expr(c.failing) if isinstance(c.failing, str) else c.failing
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c.label).alias("check"), F.lit(c.column).alias("column_name"),
                     F.col(f"c{i}").alias("failures")) for i, c in enumerate(checks)]
    return (wide.select(F.inline(F.array(*rows)))
            .select(F.lit(model).alias("model"), "check", "column_name", "failures"))


def _unique_counts(model: str, df: DataFrame, c: Check) -> DataFrame:
    """Values held by several rows; they are grouped as they are, which takes half the memory of their texts."""
    return check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(c.label).alias("check"),
        F.lit(c.column).alias("column_name"), "failures")


def _accepted_counts(model: str, df: DataFrame, c: Check) -> DataFrame:
    bad = check_accepted_values(df, c.column, c.values)
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(c.label).alias("check"),
        F.lit(c.column).alias("column_name"), "failures")


def _relationship_counts(model: str, df: DataFrame, parent: DataFrame, c: Check) -> DataFrame:
    """Rows whose key has no parent, counted per distinct key first.

    Aggregating the child keys before the anti join means the join sees one
    row per key, however skewed the child is.
    """
    per_key = (df.where(F.col(c.column).isNotNull())
               .groupBy(c.column).agg(F.count(F.lit(1)).alias("_rows")))
    bad = check_relationships(per_key, c.column, parent, c.parent_column or c.column)
    return bad.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(c.label).alias("check"),
        F.lit(c.column).alias("column_name"), "failures")


def run_checks(spark: SparkSession, models: Mapping[str, DataFrame],
               checks: Iterable[Check], select: Iterable[str] | None = None) -> DataFrame:
    """Run a suite; one row per check with its failure count and verdict.

    ``select`` names the models whose checks run, or single checks by their
    full name (all by default); checks of models missing from ``models`` are
    skipped.  Every check that runs yields a row, with 0 failures when nothing
    offends.
    """
    chosen = set(select) if select is not None else None
    checks = [c for c in checks if c.model in models
              and (chosen is None or not chosen.isdisjoint((c.model, c.full_name)))]
    parts: list[DataFrame] = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        row_level = [c for c in mine if c.kind in ("not_null", "expression")]
        if row_level:
            parts.append(_row_level_counts(model, df, row_level))
        for c in mine:
            if c.kind == "unique":
                parts.append(_unique_counts(model, df, c))
            elif c.kind == "accepted_values":
                parts.append(_accepted_counts(model, df, c))
            elif c.kind == "relationships":
                parts.append(_relationship_counts(model, df, models[c.parent], c))
            elif c.kind not in ("not_null", "expression"):
                raise ValueError(f"unknown check kind {c.kind!r}")
    spec = spark.createDataFrame(
        [(c.model, c.label, c.column, i) for i, c in enumerate(checks)],
        "model string, check string, column_name string, ordinal int")
    if not parts:
        counts = spark.createDataFrame([], "model string, check string, column_name string, failures bigint")
    else:
        counts = parts[0]
        for p in parts[1:]:
            counts = counts.unionByName(p)
    report = spec.join(counts, ["model", "check", "column_name"], "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return (report.select("model", "check", "column_name", failures.alias("failures"), "ordinal")
            .withColumn("passed", F.col("failures") == 0)
            # One row per check: sorted in a single task, no range shuffle.
            .coalesce(1).sortWithinPartitions("ordinal").drop("ordinal"))
