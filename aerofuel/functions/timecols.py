"""Event-time helpers computed from epoch seconds.

Minute buckets, UTC days and calendar parts are derived arithmetically from
epoch seconds, so they do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_epoch_seconds(instant) -> int:
    """Parse 'YYYY-MM-DD HH:MM:SS' (UTC), a datetime or a number into epoch seconds."""
    if instant is None:
        return None
    if isinstance(instant, (int, float)):
        return int(instant)
    if isinstance(instant, datetime):
        dt = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
        return int(dt.timestamp())
    text = str(instant).strip().replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d"
    return int(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc).timestamp())


def minute_seconds(epoch_s: Column) -> Column:
    """Epoch seconds floored to the start of the minute."""
    return epoch_s - F.pmod(epoch_s, F.lit(60))


def event_ts(epoch_s: Column) -> Column:
    """The UTC instant epoch_s seconds after 1970-01-01."""
    return F.timestamp_seconds(epoch_s)


def event_minute(epoch_s: Column) -> Column:
    """Timestamp of the minute holding epoch_s."""
    return F.timestamp_seconds(minute_seconds(epoch_s))


def utc_day(epoch_s: Column) -> Column:
    """UTC calendar date of epoch_s."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def calendar_parts(epoch_s: Column) -> dict[str, Column]:
    """hour_of_day, minute_of_hour, day_of_week (Mon=0), day_of_month, month in UTC."""
    day_no = F.floor(epoch_s / F.lit(86400)).cast("int")
    sec_of_day = F.pmod(epoch_s, F.lit(86400))
    date = F.date_from_unix_date(day_no)
    return {
        "hour_of_day": F.floor(sec_of_day / 3600).cast("int"),
        "minute_of_hour": F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
        # 1970-01-01 was a Thursday, day 3 when Monday is 0.
        "day_of_week": F.pmod(day_no + F.lit(3), F.lit(7)).cast("int"),
        "day_of_month": F.dayofmonth(date).cast("int"),
        "month": F.month(date).cast("int"),
    }


def format_utc(epoch_s: int | None = None) -> str:
    """'YYYY-MM-DD HH:MM:SS' of an instant in UTC (now when None), independent of the session time zone."""
    dt = datetime.now(timezone.utc) if epoch_s is None else datetime.fromtimestamp(int(epoch_s), timezone.utc)
    return dt.strftime("%Y-%m-%d %H:%M:%S")
