"""Calendar parts of epoch-millisecond times, independent of the session time zone.

Every function builds on a TIMESTAMP_NTZ value (a wall-clock time read as UTC), so no
part depends on ``spark.sql.session.timeZone``, daylight-saving gaps included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from .._col import as_col


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts_ms) -> Column:
    """Whole seconds of an epoch-millisecond value; SQL ``div`` truncates toward zero."""
    return F.call_function("div", as_col(ts_ms), F.lit(1000).cast("bigint"))


def second_of(ts_ms) -> Column:
    """The whole-second TIMESTAMP_NTZ holding an epoch-millisecond value."""
    return _epoch_ntz() + epoch_seconds(ts_ms) * F.expr("INTERVAL '1' SECOND")


def utc_date(ts_ms) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(second_of(ts_ms))


def on_utc_day(ts_ms, day) -> Column:
    """Whether epoch milliseconds fall on a UTC date, with a plain range that scans can use."""
    start = (day - date(1970, 1, 1)).days * 86_400_000
    ts = as_col(ts_ms)
    return (ts >= start - 1000) & (ts < start + 86_400_000) & (utc_date(ts) == F.lit(day))


def hour_of(ts_ms) -> Column:
    return F.hour(second_of(ts_ms))


def weekday_sunday0(day) -> Column:
    """Day of week of a date or NTZ timestamp, 0 for Sunday to 6 for Saturday."""
    return F.dayofweek(as_col(day)) - 1


def iso_week_monday(day) -> Column:
    """The Monday that starts the ISO week holding a date."""
    d = as_col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(day) -> Column:
    return F.trunc(as_col(day), "month")


def ntz_of_instant(ts) -> Column:
    """The UTC wall-clock TIMESTAMP_NTZ of an instant (a TIMESTAMP), whatever the session zone."""
    return _epoch_ntz() + F.unix_micros(as_col(ts)) * F.expr("INTERVAL '0.000001' SECOND")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime, without any zone conversion."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_epoch_millis(ts_ntz) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC (sub-millisecond part truncated)."""
    t = as_col(ts_ntz)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000
            + F.hour(t).cast("bigint") * 3_600_000 + F.minute(t).cast("bigint") * 60_000
            + F.floor(F.date_part(F.lit("SECOND"), t) * 1000).cast("bigint"))
