"""Per-route minute series and their time features.

Series hold at most one row per (route, minute), so route windows run over
a bounded number of rows per route even when one route label (for example
``Unknown - Unknown``) collects a large share of all fixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerofuel.functions.timecols import calendar_parts, minute_seconds

CFT = "current_flight_time"


def route_minute_totals(steps: DataFrame) -> DataFrame:
    """Sum step distance and fuel per (route, minute); null terms count as 0."""
    return (steps.where(F.col("route").isNotNull())
            .groupBy("route", "minute_s")
            .agg(F.sum(F.coalesce(F.col("distance_km"), F.lit(0.0))).alias("total_distance"),
                 F.sum(F.coalesce(F.col("fuel_kg"), F.lit(0.0))).alias("total_fuel_consumed"))
            .select("route", "minute_s", F.timestamp_seconds("minute_s").alias("event_minute"),
                    "total_distance", "total_fuel_consumed"))


def route_fix_series(features: DataFrame) -> DataFrame:
    """One row per (route, minute) of the raw feature rows.

    y = sum of fuel_flow (null and NaN skipped, 0 if none), n_fixes = rows.
    """
    ff = F.nanvl(F.col("fuel_flow"), F.lit(None).cast("double"))
    return (features.where(F.col("route").isNotNull())
            .groupBy("route", minute_seconds(F.col(CFT)).alias("minute_s"))
            .agg(F.coalesce(F.sum(ff), F.lit(0.0)).alias("y"), F.count(F.lit(1)).alias("n_fixes"))
            .withColumn("event_minute", F.timestamp_seconds("minute_s")))


def _route_window():
    return Window.partitionBy("route").orderBy("minute_s")


def rows_frame(n_rows: int):
    """The current row and up to ``n_rows - 1`` preceding rows of the route."""
    return _route_window().rowsBetween(-(n_rows - 1), 0)


def trailing_frame(minutes: int):
    """Rows with minute in (t - minutes, t]: the left end is excluded."""
    return _route_window().rangeBetween(-(minutes * 60 - 1), 0)


def with_calendar(df: DataFrame, epoch_col: str = "minute_s") -> DataFrame:
    parts = calendar_parts(F.col(epoch_col))
    return df.select("*", *[c.alias(n) for n, c in parts.items()])


def route_features(totals: DataFrame, rolling_rows: int = 5, exclude_current: bool = False) -> DataFrame:
    """The seventeen model features and the target of a route-minute table.

    Calendar parts of the minute (UTC), moving average and sum over the last
    ``rolling_rows`` rows, and trailing 1/2/3-hour sums.  As in the model's
    original definition the fuel features include the current row's target;
    ``exclude_current=True`` ends every frame one row earlier instead.
    """
    rw = rows_frame(rolling_rows)
    frames = {60: trailing_frame(60), 120: trailing_frame(120), 180: trailing_frame(180)}
    if exclude_current:
        rw = _route_window().rowsBetween(-rolling_rows, -1)
        frames = {m: _route_window().rangeBetween(-(m * 60 - 1), -1) for m in frames}
    d, f = F.col("total_distance"), F.col("total_fuel_consumed")
    parts = calendar_parts(F.col("minute_s"))
    return totals.select(
        "route", "minute_s", "event_minute", "total_distance",
        *[parts[n].alias(n) for n in ("hour_of_day", "minute_of_hour", "day_of_week", "day_of_month", "month")],
        F.avg(d).over(rw).alias("rolling_avg_distance"),
        F.avg(f).over(rw).alias("rolling_avg_fuel"),
        F.sum(d).over(rw).alias("rolling_sum_distance"),
        F.sum(f).over(rw).alias("rolling_sum_fuel"),
        F.sum(d).over(frames[60]).alias("distance_last_hour"),
        F.sum(f).over(frames[60]).alias("fuel_last_hour"),
        F.sum(d).over(frames[120]).alias("distance_last_2_hours"),
        F.sum(f).over(frames[120]).alias("fuel_last_2_hours"),
        F.sum(d).over(frames[180]).alias("distance_last_3_hours"),
        F.sum(f).over(frames[180]).alias("fuel_last_3_hours"),
        "total_fuel_consumed",
    )


def split_label(minute_col: str, cutoff_s: int):
    """'train' before the cutoff, 'test' at or after it."""
    return F.when(F.col(minute_col) < F.lit(cutoff_s), F.lit("train")).otherwise(F.lit("test"))
