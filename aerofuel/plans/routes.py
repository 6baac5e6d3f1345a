"""Route-minute series jobs: rolling and trailing features, splits, encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.functions.timecols import format_utc, to_epoch_seconds
from aerofuel.models import encoding, scaling
from aerofuel.models.metrics import metric_columns
from aerofuel.operators import route as route_ops
from aerofuel.plans.tracks import DEFAULT_AIRLINE, route_minute_table
from aerofuel.sinks.tables import write_table
from aerofuel.sources.tables import FLIGHT_FEATURES, read_table

DEFAULT_CUTOFF = "2026-03-07 12:00:00"
DEFAULT_NOW = "2026-03-09 00:00:00"


def fix_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(route, minute) series of the feature rows: y = fuel flow sum, n_fixes = rows."""
    return route_ops.route_fix_series(read_table(spark, data_dir, FLIGHT_FEATURES))


def rolling_row_features(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Moving mean and sum of fuel and fix count over the last ``rows`` series rows."""
    s = fix_series(spark, data_dir)
    w = route_ops.rows_frame(rows)
    return s.select("route", "event_minute",
                    F.avg("y").over(w).alias("rolling_avg_fuel"),
                    F.sum("y").over(w).alias("rolling_sum_fuel"),
                    F.avg("n_fixes").over(w).cast("double").alias("rolling_avg_fixes"),
                    F.sum("n_fixes").over(w).cast("long").alias("rolling_sum_fixes"))


def trailing_time_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1, 2 and 3 hour sums per route, left end of each frame excluded."""
    s = fix_series(spark, data_dir)
    return s.select("route", "event_minute",
                    F.sum("y").over(route_ops.trailing_frame(60)).alias("fuel_last_hour"),
                    F.sum("y").over(route_ops.trailing_frame(120)).alias("fuel_last_2_hours"),
                    F.sum("y").over(route_ops.trailing_frame(180)).alias("fuel_last_3_hours"),
                    F.sum("n_fixes").over(route_ops.trailing_frame(60)).cast("long").alias("fixes_last_hour"))


def _split(series: DataFrame, cutoff) -> DataFrame:
    return series.withColumn("split", route_ops.split_label("minute_s", to_epoch_seconds(cutoff)))


def train_test_split(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """'train' rows before the cutoff instant, 'test' from it on."""
    return _split(fix_series(spark, data_dir), cutoff).select("route", "event_minute", "split")


def _train_labels(series: DataFrame, cutoff) -> DataFrame:
    return encoding.route_labels(series.where(F.col("minute_s") < F.lit(to_epoch_seconds(cutoff))))


def label_encoding(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Route labels fitted on training rows; unseen routes get -1."""
    series = fix_series(spark, data_dir)
    routes = series.select("route").distinct()
    return encoding.encode_routes(routes, _train_labels(series, cutoff)).select("route", "route_index")


def inverse_label_encoding(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Label -> route for every fitted label."""
    return _train_labels(fix_series(spark, data_dir), cutoff).select("route_index", "route")


def standardize_features(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """z-scores of fuel and fix count with training-row statistics."""
    s = _split(fix_series(spark, data_dir), cutoff).withColumn("n_fixes", F.col("n_fixes").cast("double"))
    stats = scaling.population_stats(s.where(F.col("split") == "train"), ["y", "n_fixes"])
    z = scaling.standardize(s, stats, ["y", "n_fixes"])
    return z.select("route", "event_minute", F.col("y_z").alias("z_fuel"), F.col("n_fixes_z").alias("z_fixes"))


def mean_baseline(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Metrics of the constant mean-of-training predictor on the test rows."""
    s = _split(fix_series(spark, data_dir), cutoff)
    train = s.where(F.col("split") == "train")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    p = train.agg(F.coalesce(F.avg("y"), F.lit(0.0))).scalar()
    m = s.where(F.col("split") == "test").withColumn("p", p).agg(*metric_columns(F.col("y"), F.col("p")))
    return m.select(n_train.alias("n_train"), F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2")


def linear_fit_one_feature(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Least-squares line of route-minute fuel on fix count over training rows."""
    s = _split(fix_series(spark, data_dir), cutoff).where(F.col("split") == "train")
    x, y = F.col("n_fixes").cast("double"), F.col("y")
    agg = s.agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    return agg.select("n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"))


def faithful_route_prediction(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                              routes: Sequence[str] | DataFrame | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Closed form of the per-route linear scorer that refits scaling on each route.

    Refitting the scaler on a single route centres every feature, so the
    fitted linear model predicts its intercept (the training mean of the
    target) on each row; the route sum is therefore the number of the
    route's test rows times the training mean.  Unknown routes give 0.
    """
    c = to_epoch_seconds(cutoff)
    s = fix_series(spark, data_dir)
    mean_train = s.where(F.col("minute_s") < c).agg(F.coalesce(F.avg("y"), F.lit(0.0))).scalar()
    counts = s.where(F.col("minute_s") >= c).groupBy("route").agg(F.count(F.lit(1)).alias("n_test"))
    if routes is None:
        requested = s.select("route").distinct()
    elif isinstance(routes, DataFrame):
        requested = routes.select("route").distinct()
    else:
        requested = spark.createDataFrame([(r,) for r in routes], "route string").distinct()
    stamp = F.lit(format_utc(to_epoch_seconds(now)))
    return (requested.join(counts, "route", "left")
            .select("route",
                    (F.coalesce(F.col("n_test"), F.lit(0)) * mean_train).cast("double").alias("fuel_consumption"),
                    stamp.alias("prediction_time")))


def route_feature_frame(features: DataFrame, airline: str = DEFAULT_AIRLINE) -> DataFrame:
    """The seventeen route-minute features plus the fuel target of one airline."""
    feats = route_ops.route_features(route_minute_table(features, airline))
    return feats.drop("minute_s")


def route_feature_table(spark: SparkSession, data_dir: str, airline: str = DEFAULT_AIRLINE,
                        output: str | None = None) -> DataFrame:
    """The seventeen route-minute model features and the fuel target of one airline.

    With ``output`` the table is written there and read back.
    """
    table = route_feature_frame(read_table(spark, data_dir, FLIGHT_FEATURES), airline)
    if output:
        write_table(table, output, mode="overwrite")
        return spark.read.parquet(output)
    return table
