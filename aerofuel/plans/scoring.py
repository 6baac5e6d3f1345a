"""Batch scoring of requested routes from the lagged live key window."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.functions.timecols import format_utc, to_epoch_seconds
from aerofuel.models import registry as reg
from aerofuel.operators import messages as msg
from aerofuel.plans.feature_store import LIVE_LAG_SECONDS
from aerofuel.plans.routes import DEFAULT_CUTOFF, route_feature_frame
from aerofuel.plans.tracks import DEFAULT_AIRLINE
from aerofuel.session import fresh_dir
from aerofuel.sources.tables import ENRICHED_MESSAGES, FLIGHT_FEATURES, MODEL_VERSIONS, read_table

LOG = logging.getLogger(__name__)


def live_features(spark: SparkSession, data_dir: str, now: int | None = None, n_minutes: int = 10) -> DataFrame:
    """Feature rows of the keys that streamed in during [now - 1800 - 60 n, now - 1800).

    They are the rows that the feature table holds for these keys: the time is
    part of the key, so the latest message of each key inside the window wins over
    the stored row, and neither the table nor other messages need to be merged.
    ``now`` defaults to the latest event time among usable messages.
    """
    recs = msg.usable_records(msg.decode(read_table(spark, data_dir, ENRICHED_MESSAGES)))
    n = recs.agg(F.max("current_flight_time")).scalar() if now is None else F.lit(int(now)).cast("long")
    t = F.col("current_flight_time")
    return msg.latest_by_key(recs.where((t >= n - LIVE_LAG_SECONDS - 60 * n_minutes) & (t < n - LIVE_LAG_SECONDS)))


def resolve_model(spark: SparkSession, registry: DataFrame, kind: str, status: str) -> str | None:
    """Path of the newest registered version of ``<kind>_fuel_model`` with ``status``."""
    row = (reg.latest_versions(registry, status).where(F.col("model_name") == reg.model_name(kind))
           .select("path").first())
    return None if row is None else row["path"]


def _train_linear(spark, data_dir, airline, cutoff) -> tuple[str, DataFrame]:
    """Fit and register a linear model when no usable registered model exists."""
    from aerofuel.plans.training import fit_and_score, prepare
    data = prepare(spark, data_dir, airline, cutoff)
    model, metrics = fit_and_score(data, "linear")
    path = fresh_dir(spark, "linear-fuel-model")
    model.write().overwrite().save(path)
    rmse = metrics.first()["rmse"]
    data.release()
    entry = reg.registry_row(spark, reg.model_name("linear"), "1.0.0", path, rmse, status="production")
    return path, entry


def live_route_scoring(spark: SparkSession, data_dir: str, routes: Sequence[str] | None = None,
                       model_kind: str = "linear", status: str = "production", registry: DataFrame | None = None,
                       now: int | None = None, n_minutes: int = 10, airline: str | None = None,
                       cutoff=DEFAULT_CUTOFF, prediction_time=None, train_airline: str = DEFAULT_AIRLINE,
                       registry_dir: str | None = None) -> DataFrame:
    """Summed predicted fuel per requested route over the live key window.

    The model is the newest registered version of the given kind and
    status, from ``registry``, the folder ``registry_dir`` that training and
    promotion write, or else the landed table of model versions.  If
    it can't be loaded, a linear model is trained on ``train_airline``'s
    history instead, and a warning is logged.  Live
    feature rows (of ``airline``, all airlines by default) go through the
    same route-minute feature chain as training; all requested routes are
    scored in one job and routes without live rows get 0.
    """
    if registry is None and registry_dir:
        registry = reg.read_registry(spark, registry_dir)
    path = resolve_model(spark, read_table(spark, data_dir, MODEL_VERSIONS) if registry is None else registry, model_kind, status)
    model, why = None, "none is registered"
    if path:
        try:
            model = PipelineModel.load(path)
        except Exception as e:
            why = f"{path} can't be loaded ({str(e).partition(chr(10))[0]})"
    if model is None:
        LOG.warning("No %s model with status %s: %s; a new linear model is trained", model_kind, status, why)
        path, _ = _train_linear(spark, data_dir, train_airline, cutoff)
        model = PipelineModel.load(path)
    feats = route_feature_frame(live_features(spark, data_dir, now, n_minutes), airline)
    scored = model.transform(feats).groupBy("route").agg(F.sum("prediction").alias("_sum"))
    if routes is None:
        requested = read_table(spark, data_dir, FLIGHT_FEATURES).select("route").where(F.col("route").isNotNull()).distinct()
    else:
        requested = spark.createDataFrame([(r,) for r in routes], "route string").distinct()
    stamp = F.lit(format_utc(to_epoch_seconds(prediction_time) if prediction_time is not None else None))
    return requested.join(scored, "route", "left").select(
        "route", F.coalesce(F.col("_sum"), F.lit(0.0)).alias("fuel_consumption"), stamp.alias("prediction_time"))


