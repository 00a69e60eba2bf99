"""Trailing time windows over stored predictions.

Timestamps are stored as UTC wall-clock values without a zone
(``TIMESTAMP_NTZ``).  All window arithmetic stays in that type, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from aspectra.config import DEFAULT_WINDOW_HOURS

def as_of_column(as_of=None) -> Column:
    """A timestamp-without-zone literal for ``as_of``; None means now (UTC)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        as_of = as_of.isoformat(sep=" ")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def window_start(as_of=None, hours: int = DEFAULT_WINDOW_HOURS) -> Column:
    return as_of_column(as_of) - F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def trailing_window(predictions: DataFrame, as_of=None, hours: int = DEFAULT_WINDOW_HOURS,
                    time_col: str = "processed_at", day_col: str = "day") -> DataFrame:
    """Rows with ``time_col >= as_of - hours``; inclusive, with no upper bound.

    The bound is a literal, so the filter reaches the Parquet scan.  When the
    table is partitioned by the date of ``time_col`` (a ``day`` column), the
    same bound on the date is added so whole date folders are pruned.
    """
    start = window_start(as_of, hours)
    out = predictions.where(F.col(time_col) >= start)
    if day_col in predictions.columns:
        out = out.where(F.col(day_col) >= F.to_date(start))
    return out


def minute_of(ts: Column) -> Column:
    """Truncate a timestamp without zone to the minute, independent of session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def hour_of(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def day_of(ts: Column) -> Column:
    return F.to_date(ts)
