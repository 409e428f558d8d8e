"""Audit, version and load-time columns added to dimensions and facts.

Time and actor are arguments, so a run stamps every table with one instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default run instant and actor of a load.
DEFAULT_RUN_TS = dt.datetime(2024, 4, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_ACTOR = "loader"
# End of a version that is still open.
OPEN_END_TS = dt.datetime(9999, 12, 31, 0, 0, 0, tzinfo=dt.timezone.utc)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def add_audit_columns(df: DataFrame, run_ts: dt.datetime | Column = DEFAULT_RUN_TS,
                      actor: str = DEFAULT_ACTOR) -> DataFrame:
    """Append created_at, created_by and a NULL updated_at."""
    created = run_ts if isinstance(run_ts, Column) else ts_literal(run_ts)
    return df.withColumns({
        "created_at": created,
        "created_by": F.lit(actor),
        "updated_at": F.lit(None).cast("timestamp"),
    })


def add_active_flag(df: DataFrame, name: str = "is_active") -> DataFrame:
    """Append an integer active flag equal to 1."""
    return df.withColumn(name, F.lit(1))


def add_load_time(df: DataFrame, run_ts: dt.datetime | Column = DEFAULT_RUN_TS,
                  name: str = "created_timestamp") -> DataFrame:
    """Append the load instant of a fact row."""
    value = run_ts if isinstance(run_ts, Column) else ts_literal(run_ts)
    return df.withColumn(name, value)
