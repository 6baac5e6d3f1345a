"""Per-flight track processing.

A flight id is reused on other days and one id can hold a large share of
all position rows, so nothing here collects a flight into one task before
its data is reduced:

* the per-(flight, minute) choice of a fix is a grouped ``max_by``/``min_by``
  aggregation, which combines map-side and spreads a hot flight over many
  tasks by minute;
* only then do windows run per flight, over at most one row per minute of
  the flight's time span (a bound that does not grow with the feed rate).

Minute buckets are epoch seconds floored to the minute (``minute_s``); the
timestamp column ``event_minute`` is added for output only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofuel.functions.geo import haversine_km, parse_coordinate
from aerofuel.functions.timecols import minute_seconds

CFT = "current_flight_time"


def _flight_window(keys: Sequence[str] = ("flight_id",)):
    return Window.partitionBy(*keys).orderBy("minute_s")


def kept_fixes(features: DataFrame, keep: str = "last",
               carry: Sequence[str] = ("fuel_flow",)) -> DataFrame:
    """One fix per (flight_id, minute).

    ``keep='last'`` takes the row with the greatest current_flight_time, ties
    broken by the greatest latitude, then longitude (parsed to double), then
    flight_level as text; ``keep='first'`` takes the smallest by the same
    order.  Latitude and longitude are returned as doubles (unparsable text
    gives null).  ``carry`` names further columns copied from the chosen row.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    carry = [c for c in carry if c not in ("latitude", "longitude", "flight_level", CFT, "flight_id")]
    src = features.select(
        "flight_id",
        minute_seconds(F.col(CFT)).alias("minute_s"),
        F.col(CFT),
        parse_coordinate(F.col("latitude")).alias("latitude"),
        parse_coordinate(F.col("longitude")).alias("longitude"),
        F.col("flight_level"),
        *carry,
    )
    order = F.struct(CFT, "latitude", "longitude", "flight_level")
    payload = F.struct(CFT, "latitude", "longitude", "flight_level", *carry)
    pick = F.max_by if keep == "last" else F.min_by
    return (src.groupBy("flight_id", "minute_s")
            .agg(pick(payload, order).alias("k"))
            .select("flight_id", "minute_s", F.timestamp_seconds("minute_s").alias("event_minute"), "k.*"))


def fix_steps(kept: DataFrame, keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Distance and trapezoid fuel from the previous kept fix of the same flight.

    distance_km = haversine (radius 6371 km) from the previous fix, fuel_kg =
    (previous + current fuel_flow) / 2 x seconds between their minutes; both
    0 on a flight's first fix and null when an input of a later step is null.
    ``keys`` name the track (the flight id, or flight id and leg).
    """
    w = _flight_window(keys)
    prev_min = F.lag("minute_s").over(w)
    first = prev_min.isNull()
    dist = haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w),
                        F.col("latitude"), F.col("longitude"))
    fuel = (F.lag("fuel_flow").over(w) + F.col("fuel_flow")) / 2 * (F.col("minute_s") - prev_min)
    return kept.select(
        "*",
        F.when(first, F.lit(0.0)).otherwise(dist).alias("distance_km"),
        F.when(first, F.lit(0.0)).otherwise(fuel.cast("double")).alias("fuel_kg"),
    )


def trapezoid_steps(kept: DataFrame, cols: Sequence[str], suffix: str = "_step") -> DataFrame:
    """(previous + current value) / 2 x seconds between consecutive kept minutes, per column.

    Integrates rates (per second) over a flight's kept fixes; 0 on a
    flight's first fix, null when either value is null.
    """
    w = _flight_window()
    prev_min = F.lag("minute_s").over(w)
    dt = F.col("minute_s") - prev_min
    out = [F.when(prev_min.isNull(), F.lit(0.0))
           .otherwise((F.lag(c).over(w) + F.col(c)) / 2 * dt).cast("double").alias(f"{c}{suffix}") for c in cols]
    return kept.select("*", *out)


def assign_legs(kept: DataFrame, max_gap_minutes: float | None = 30) -> DataFrame:
    """Number the legs of each flight id (``leg_no`` from 1).

    A new leg starts at the first fix and wherever the gap from the previous
    kept fix exceeds ``max_gap_minutes``; None keeps one leg per flight id.
    ``leg_start`` flags the first fix of each leg.
    """
    w = _flight_window()
    gap = F.col("minute_s") - F.lag("minute_s").over(w)
    if max_gap_minutes is None:
        starts = gap.isNull()
    else:
        starts = gap.isNull() | (gap > F.lit(float(max_gap_minutes) * 60))
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return (kept.withColumn("leg_start", starts)
            .withColumn("leg_no", F.sum(F.col("leg_start").cast("int")).over(running).cast("int")))


def flight_time_bounds(features: DataFrame) -> DataFrame:
    """First and last minute, grid size and row count of each flight id."""
    m = minute_seconds(F.col(CFT))
    agg = features.groupBy("flight_id").agg(F.min(m).alias("lo"), F.max(m).alias("hi"),
                                            F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        "flight_id",
        F.timestamp_seconds("lo").alias("first_minute"),
        F.timestamp_seconds("hi").alias("last_minute"),
        ((F.col("hi") - F.col("lo")) / 60 + 1).cast("long").alias("n_minutes"),
        "n_rows",
    )


def densify_counts(features: DataFrame) -> DataFrame:
    """Every minute of each flight id's span, with how many rows fall in it.

    Rows are first counted per (flight, minute) (map-side combined), then
    each observed minute expands to the minutes up to the next observed one.
    """
    per_minute = (features.groupBy("flight_id", minute_seconds(F.col(CFT)).alias("minute_s"))
                  .agg(F.count(F.lit(1)).alias("n_obs")))
    nxt = F.lead("minute_s").over(_flight_window())
    spans = per_minute.select("flight_id", "minute_s", "n_obs", nxt.alias("next_s"))
    grid = spans.select(
        "flight_id", "minute_s", "n_obs",
        F.explode(F.sequence(F.col("minute_s"), F.coalesce(F.col("next_s") - 60, F.col("minute_s")),
                             F.lit(60).cast("long"))).alias("grid_s"))
    observed = F.col("grid_s") == F.col("minute_s")
    return grid.select(
        "flight_id",
        F.timestamp_seconds("grid_s").alias("event_minute"),
        observed.alias("observed"),
        F.when(observed, F.col("n_obs")).otherwise(F.lit(0)).cast("long").alias("n_rows"),
    )


def _interpolate(t: Column, prev: Column, nxt: Column) -> Column:
    """Linear in time between prev=(t, v) and next=(t, v); nearest value at the ends."""
    both = prev.v + (nxt.v - prev.v) * (t - prev.t) / (nxt.t - prev.t)
    return (F.when(prev.isNull(), nxt.v)
            .when(nxt.isNull() | (t == prev.t), prev.v)
            .otherwise(both))


def minute_grid(kept: DataFrame, fill: Sequence[str] = (), interpolate: Sequence[str] = (),
                carry: Sequence[str] = (), keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Expand kept fixes to a regular one-minute grid per flight id.

    The grid runs from each flight's first to its last kept minute, days
    apart included.  ``fill`` columns take the latest non-null value at or
    before the minute (forward fill within the flight); ``interpolate``
    columns are linear in time between the nearest non-null values around,
    or the nearest one at the ends.  ``carry`` columns are copied from the
    kept fix on observed minutes and null on added ones.

    The window work happens once per kept fix, before the expansion: each
    fix learns its next kept minute and, per column, the previous and next
    non-null (minute, value); the expanded rows then need one arithmetic
    expression per column and no join.  ``keys`` name the track: the
    flight id, or flight id and leg number to keep legs apart.
    """
    w = _flight_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    # The next value is the last one seen from the other end: a frame that only grows costs one step per row.
    after = (Window.partitionBy(*keys).orderBy(F.col("minute_s").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    cols = [*[F.col(k) for k in keys], F.col("minute_s"), F.lead("minute_s").over(w).alias("_next")]
    for c in fill:
        cols.append(F.last(c, ignorenulls=True).over(upto).alias(f"_f_{c}"))
    for c in interpolate:
        point = F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c)),
                       F.struct(F.col("minute_s").alias("t"), F.col(c).cast("double").alias("v")))
        cols.append(F.last(point, ignorenulls=True).over(upto).alias(f"_p_{c}"))
        cols.append(F.last(point, ignorenulls=True).over(after).alias(f"_n_{c}"))
    for c in carry:
        cols.append(F.col(c).alias(f"_c_{c}"))
    spans = kept.select(*cols)
    grid = spans.withColumn(
        "grid_s",
        F.explode(F.sequence(F.col("minute_s"), F.coalesce(F.col("_next") - 60, F.col("minute_s")),
                             F.lit(60).cast("long"))))
    out = [*[F.col(k) for k in keys], F.col("grid_s").alias("minute_s"),
           F.timestamp_seconds("grid_s").alias("event_minute"),
           (F.col("grid_s") == F.col("minute_s")).alias("observed")]
    for c in fill:
        out.append(F.col(f"_f_{c}").alias(c))
    t = F.col("grid_s")
    for c in interpolate:
        out.append(_interpolate(t, F.col(f"_p_{c}"), F.col(f"_n_{c}")).alias(c))
    for c in carry:
        out.append(F.when(F.col("grid_s") == F.col("minute_s"), F.col(f"_c_{c}")).alias(c))
    return grid.select(*out)


def grid_steps(grid: DataFrame, keys: Sequence[str] = ("flight_id",)) -> DataFrame:
    """Distance and fuel between consecutive minutes of a flight's grid.

    Rows after a flight's first get haversine km from the previous grid row
    and (previous + current fuel_flow) / 2 x 60 s; the first gets 0, 0.
    """
    return fix_steps(grid, keys)
