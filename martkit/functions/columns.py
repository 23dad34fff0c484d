"""Column expressions shared by the models.

Each helper returns a ``Column`` built from ``pyspark.sql.functions`` only, so
it stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.context import RunContext, ts_ntz

# Order status standardization: lower-cased raw label -> standardized label.
# Everything else, NULL and empty text included, becomes UNKNOWN_STATUS.
STATUS_LABELS = {
    "concluido": "Concluído",
    "pendente": "Pendente",
    "cancelado": "Cancelado",
}
UNKNOWN_STATUS = "Desconhecido"

# The four labels a standardized status can take.
ACCEPTED_STATUSES = ("Concluído", "Pendente", "Cancelado", "Desconhecido")

# Amount columns of the order fact and the standardized status each one sums.
AMOUNT_BY_STATUS = {
    "amount_completed": "Concluído",
    "amount_pending": "Pendente",
    "amount_cancelled": "Cancelado",
}

# The same columns keyed by lower-case unaccented labels, for the literal
# variant of the order fact; standardized statuses never equal these.
AMOUNT_BY_RAW_LABEL = {
    "amount_completed": "concluido",
    "amount_pending": "pendente",
    "amount_cancelled": "cancelado",
}

# End of an open validity interval in the history mart.
OPEN_END = dt.datetime(9999, 12, 31)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_status(c: str | Column, labels: Mapping[str, str] = STATUS_LABELS,
                       default: str = UNKNOWN_STATUS) -> Column:
    """Map a raw label, compared lower-cased without trimming, to its standard label."""
    lowered = F.lower(_col(c))
    expr = None
    for raw, label in labels.items():
        expr = (F.when(lowered == F.lit(raw), F.lit(label)) if expr is None
                else expr.when(lowered == F.lit(raw), F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def cents_to_units(c: str | Column, precision: int = 20) -> Column:
    """Cents to currency units: divide by 100 exactly in decimal, round half away from zero."""
    return F.round(_col(c) / F.lit(Decimal(100)), 2).cast(f"decimal({precision},2)")


def audit_columns(ctx: RunContext) -> dict[str, Column]:
    """Load time, run id and environment of the run."""
    return {
        "_loaded_at": ctx.ts_literal(),
        "_run_id": F.lit(ctx.run_id),
        "_environment": F.lit(ctx.environment),
    }


def days_since(c: str | Column, day: dt.date | Column) -> Column:
    """Calendar days from a date to ``day``; negative for later dates."""
    end = day if isinstance(day, Column) else F.lit(day)
    return F.datediff(end, _col(c))


def open_end(c: str | Column, end: dt.datetime = OPEN_END) -> Column:
    """An interval end, with an open (NULL) end shown as a far-future instant."""
    return F.coalesce(_col(c), ts_ntz(end))


def is_open(c: str | Column) -> Column:
    """True exactly when the interval end is NULL; never NULL itself."""
    return _col(c).isNull()


def sums_by_label(value: str | Column, key: str | Column,
                  columns: Mapping[str, str]) -> list[Column]:
    """One conditional sum per output column: ``value`` where ``key`` equals its label, else 0.

    Rows of other labels add 0, so every group yields a number; the sum is NULL
    only when every row of the group has the label and a NULL value.
    """
    v, k = _col(value), _col(key)
    return [F.sum(F.when(k == F.lit(label), v).otherwise(F.lit(0))).alias(name)
            for name, label in columns.items()]


def at_midnight(c: str | Column) -> Column:
    """A date as the TIMESTAMP_NTZ of its midnight."""
    return _col(c).cast("timestamp_ntz")
