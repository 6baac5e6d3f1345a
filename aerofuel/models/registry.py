"""Model registry kept as a table of versions.

Rows: model_name, version (dotted text), status, path, rmse,
feature_group_name, feature_group_version, feature_view_name,
feature_view_version, registered_at.  Versions compare part by part as
integers.

A registry can be kept in a folder that several jobs share.  Each change writes
the whole table under the next number, and readers take the newest one that is
complete, so a registry is replaced in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.functions.versions import version_key
from aerofuel.sources.tables import folder_names

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("feature_group_name", T.StringType()),
    T.StructField("feature_group_version", T.IntegerType()), T.StructField("feature_view_name", T.StringType()),
    T.StructField("feature_view_version", T.IntegerType()), T.StructField("registered_at", T.TimestampType()),
])


def model_name(kind: str) -> str:
    """Registry name of a model kind."""
    return f"{kind}_fuel_model"


def latest_versions(registry: DataFrame, status: str | None = "production") -> DataFrame:
    """Newest version per model (optionally of one status, compared exactly).

    Ties on the version are broken by the latest ``registered_at``.
    """
    rows = registry if status is None else registry.where(F.col("status") == F.lit(status))
    order = F.struct(version_key(F.col("version")).alias("v"), F.col("registered_at").alias("r"))
    payload = F.struct("version", "path", "rmse", "registered_at")
    return (rows.groupBy("model_name").agg(F.max_by(payload, order).alias("k"))
            .select("model_name", "k.version", "k.path", "k.rmse", "k.registered_at"))


def choose(candidates: DataFrame, baseline_rmse) -> DataFrame:
    """Selection rule with a baseline guard over (kind, rmse) rows.

    'linear' if its rmse is minimal among the models and not above the
    baseline; else 'boosted_a' under the same test; else 'boosted_b', even
    when worse than the baseline.  Adds ``chosen`` and ``beats_baseline``.
    """
    base = F.lit(baseline_rmse) if not hasattr(baseline_rmse, "_jc") else baseline_rmse
    best = candidates.agg(F.min("rmse")).scalar()
    ok = (F.col("rmse") <= best) & (F.col("rmse") <= base)
    picks = candidates.agg(F.max(F.when(ok & (F.col("kind") == "linear"), 1)).alias("_l"),
                           F.max(F.when(ok & (F.col("kind") == "boosted_a"), 1)).alias("_a"))
    winner = picks.select(F.when(F.col("_l") == 1, F.lit("linear"))
                          .when(F.col("_a") == 1, F.lit("boosted_a")).otherwise(F.lit("boosted_b"))).scalar()
    return candidates.select(*candidates.columns, (F.col("kind") == winner).alias("chosen"),
                             (F.col("rmse") <= base).alias("beats_baseline"))


def next_version(registry: DataFrame, name: str) -> str:
    """A new version for ``name``: the newest version with its minor part raised by one."""
    row = (registry.where(F.col("model_name") == name)
           .select(F.max_by("version", version_key(F.col("version"))).alias("v")).first())
    if row is None or row["v"] is None:
        return "1.0.0"
    parts = [int(p) if p.isdigit() else 0 for p in row["v"].split(".")]
    while len(parts) < 3:
        parts.append(0)
    return f"{parts[0]}.{parts[1] + 1}.0"


def registry_row(spark: SparkSession, name: str, version: str, path: str, rmse: float,
                 feature_group: str = "flight_tracks", feature_group_version: int = 1,
                 feature_view: str = "flight_tracks_view", feature_view_version: int = 1,
                 status: str = "staging") -> DataFrame:
    from datetime import datetime, timezone
    now = datetime.now(timezone.utc)
    return spark.createDataFrame(
        [(name, version, status, path, float(rmse), feature_group, feature_group_version, feature_view,
          feature_view_version, now)], REGISTRY_SCHEMA)


def _editions(spark: SparkSession, registry_dir: str) -> list[int]:
    """Numbers of the complete tables in the folder; Spark marks a finished write with a ``_SUCCESS`` file."""
    names = [n for n in folder_names(spark, registry_dir) if n.startswith("edition-")]
    return sorted(int(n[8:]) for n in names if "_SUCCESS" in folder_names(spark, f"{registry_dir}/{n}"))


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame | None:
    """The registry kept in a folder, or None if nothing has been registered there."""
    editions = _editions(spark, registry_dir)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{registry_dir}/edition-{editions[-1]}") if editions else None


def write_registry(registry: DataFrame, registry_dir: str) -> None:
    """Replace the registry kept in a folder.  One job at a time writes it: a second one fails."""
    spark = registry.sparkSession
    number = 1 + max(_editions(spark, registry_dir), default=0)
    registry.select(*REGISTRY_SCHEMA.fieldNames()).coalesce(1).write.mode("errorifexists").parquet(f"{registry_dir}/edition-{number}")
