"""Profiling and reporting jobs over the feature table, stream and dimensions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.functions.timecols import utc_day
from aerofuel.operators import messages as msg
from aerofuel.operators import quality
from aerofuel.schemas import FEATURE_FIELDS
from aerofuel.sources.tables import (AIRCRAFT_TYPES, AIRLINES, AIRPORTS, ENRICHED_MESSAGES, FLIGHT_FEATURES,
                                     POSITION_REPORTS, read_table)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the feature table."""
    return quality.null_counts(read_table(spark, data_dir, FLIGHT_FEATURES))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric feature columns."""
    return quality.correlation_matrix(read_table(spark, data_dir, FLIGHT_FEATURES))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-insensitive digest of the feature table's rows."""
    return quality.fingerprint(read_table(spark, data_dir, FLIGHT_FEATURES))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the input tables."""
    names = [POSITION_REPORTS, FLIGHT_FEATURES, ENRICHED_MESSAGES]
    return quality.table_shape({n: read_table(spark, data_dir, n) for n in names})


def dimension_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, placeholder and shadowed lookup codes of the dimension files."""
    airports = read_table(spark, data_dir, AIRPORTS)
    airlines = read_table(spark, data_dir, AIRLINES)
    aircraft = read_table(spark, data_dir, AIRCRAFT_TYPES)
    parts = [quality.code_quality(airports, "airports", "IATA"),
             quality.code_quality(airports, "airports", "ICAO"),
             quality.code_quality(airlines, "airlines", "IATA"),
             quality.code_quality(airlines, "airlines", "ICAO"),
             quality.code_quality(aircraft, "aircraft_types", "ICAO_Code")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_day(spark, data_dir):
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    return ff.where(F.col("route").isNotNull()).withColumn("day", utc_day(F.col("current_flight_time")))


def route_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, fixes, mean fuel flow, CO2 and top altitude per route and UTC day."""
    return (_with_day(spark, data_dir).groupBy("route", "day")
            .agg(F.count_distinct("flight_id").alias("n_flights"), F.count(F.lit(1)).alias("n_fixes"),
                 F.avg("fuel_flow").alias("mean_fuel_flow"),
                 F.sum(F.col("co2_flow") * 60 / 1000).alias("co2_kg"),
                 F.max("altitude").alias("max_altitude")))


def approx_distinct_flights_per_route(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct flights per route and day from HyperLogLog sketches of 2 ** ``lg_k`` registers.

    The standard error is below 1%; a group of up to a thousand flights or so is
    kept as a plain list of hashes, which is smaller and as good as exact.
    """
    flight = F.when(F.col("flight_id").isNotNull(), F.xxhash64("flight_id"))
    return (_with_day(spark, data_dir).groupBy("route", "day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(flight, lg_k)).alias("approx_flights"),
                 F.count(F.lit(1)).alias("n_fixes")))


def fuel_flow_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fuel flow per aircraft type.

    Greenwald-Khanna sketches merged across tasks; rank error 1/accuracy.
    """
    ff = read_table(spark, data_dir, FLIGHT_FEATURES)
    v = F.col("fuel_flow")
    valid = F.when(v.isNotNull() & ~F.isnan(v), v)
    q = F.percentile_approx(valid, [0.5, 0.9], accuracy)
    return (ff.groupBy("aircraft_icao_code")
            .agg(F.count(valid).alias("n"), q.alias("q"))
            .select("aircraft_icao_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


DRIFT_POINTS = 1000


def _side(rows: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Rows, present values, their mean and ``DRIFT_POINTS`` + 1 quantiles for each column; a fixed number of values."""
    points = F.lit(np.linspace(0, 1, DRIFT_POINTS + 1))  # one literal; a list would make one of each number
    aggregates = []
    for c in columns:
        present = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggregates.append(F.struct(F.count("*"), F.count(present), F.avg(present), F.percentile_approx(present, points, 2000)).alias(c))
    return rows.agg(*aggregates).first().asDict()


def _distance(a: list[float] | None, b: list[float] | None) -> float | None:
    """Greatest difference between the shares of quantiles up to any number."""
    if not a or not b:
        return None
    x, y = np.sort(a), np.sort(b)
    at = np.concatenate([x, y])
    return float(np.abs(np.searchsorted(x, at, side="right") / len(x) - np.searchsorted(y, at, side="right") / len(y)).max())


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the numeric features of the message stream lie from those of the stored history.

    The live side is the table that the messages alone make up (the latest usable
    message per key).  ``drift`` is the greatest difference between the shares of
    values up to any number, 0 for equal distributions and 1 for ranges that don't
    meet.  It is read from mergeable quantile sketches and off by less than 0.005.
    """
    columns = [n for n, t in FEATURE_FIELDS if isinstance(t, (T.DoubleType, T.IntegerType))]
    history = _side(read_table(spark, data_dir, FLIGHT_FEATURES), columns)
    live = _side(msg.latest_by_key(msg.usable_records(msg.decode(read_table(spark, data_dir, ENRICHED_MESSAGES)))), columns)
    out = []
    for c in columns:
        (rows_h, n_h, mean_h, h), (rows_l, n_l, mean_l, l) = history[c], live[c]
        out.append((c, n_h, n_l, (rows_h - n_h) / rows_h if rows_h else None, (rows_l - n_l) / rows_l if rows_l else None, mean_h, mean_l, _distance(h, l)))
    return spark.createDataFrame(out, "column_name string, n_history long, n_live long, missing_history double, missing_live double, "
                                      "mean_history double, mean_live double, drift double")
