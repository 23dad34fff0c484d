"""Run context: the clock and identity of one refresh run.

Every model that stamps load times or measures ages reads them from one
frozen ``RunContext`` instead of calling ``current_timestamp()``.  A run then
sees a single instant from its first model to its last, and re-running a job
with the same context reproduces the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunContext:
    """Clock and identity of a run: ``run_ts`` is a naive UTC timestamp."""

    run_ts: dt.datetime
    run_id: str
    environment: str = "dev"

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    @classmethod
    def at(cls, run_ts: dt.datetime | dt.date | str, run_id: str | None = None,
           environment: str = "dev") -> "RunContext":
        """Context for a fixed instant; a date means its midnight."""
        if isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts)
        elif isinstance(run_ts, dt.date) and not isinstance(run_ts, dt.datetime):
            run_ts = dt.datetime.combine(run_ts, dt.time())
        if run_ts.tzinfo is not None:
            run_ts = run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return cls(run_ts, run_id or uuid.uuid4().hex, environment)

    @classmethod
    def now(cls, environment: str = "dev") -> "RunContext":
        """Context for a live run: reads the wall clock once, in UTC."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        return cls(now, uuid.uuid4().hex, environment)

    def ts_literal(self) -> Column:
        """``run_ts`` as a TIMESTAMP_NTZ literal."""
        return ts_ntz(self.run_ts)


def ts_ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal; a date means its midnight."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
