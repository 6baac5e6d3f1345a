"""Raw position records: flatten, filter, validate and derive flight quantities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofuel.functions import units
from aerofuel.operators.dims import sized_broadcast
from aerofuel.schemas import FLAT_FIELDS, REQUIRED_RAW_FIELDS

PLACEHOLDER_FLIGHT_NUMBER = "XXF"


def has_data(raw: DataFrame) -> Column:
    """False on "no data" rows (no position fix time)."""
    return F.col("system.updated").isNotNull()


def flatten(raw: DataFrame, *more: Column) -> DataFrame:
    """The twenty flat flight columns of each raw record, and ``more`` columns; values copied unchanged."""
    cols = [F.col(path).cast(t).alias(name) for name, path, t in FLAT_FIELDS]
    cols.append((F.col("speed.isGround") == F.lit(1)).alias("isGround"))
    cols.append(F.col("status").alias("flight_status"))
    return raw.select(*cols, *more)


def not_placeholder(raw: DataFrame) -> Column:
    """Rows whose flight number is not the placeholder 'XXF' (null numbers stay)."""
    return F.col("flight.number").isNull() | (F.col("flight.number") != F.lit(PLACEHOLDER_FLIGHT_NUMBER))


def positive_altitude() -> Column:
    """Altitude above 0; as a filter a null altitude drops the row.

    A plain comparison on the nested field, so Parquet receives it as a
    pushed filter.
    """
    return F.col("geography.altitude") > 0


def supported_type(raw: DataFrame, supported: DataFrame) -> DataFrame:
    """Rows whose lower-cased aircraft type code is a supported code (left semi join).

    The supported list is a fixed dimension of a few dozen codes; it is
    broadcast so the raw feed is never shuffled for this filter.
    """
    codes = supported.select(F.col("code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return raw.join(sized_broadcast(codes), F.lower(F.col("aircraft.icaoCode")) == F.col("_code"), "left_semi")


def missing_fields(raw: DataFrame) -> Column:
    """Sorted dotted names of required fields that are null (empty strings are present)."""
    flags = [F.when(F.col(p).isNull(), F.lit(p)) for p in sorted(REQUIRED_RAW_FIELDS)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def all_required_present() -> Column:
    """True when every required field is non-null (a plain conjunction, cheap to push down)."""
    cond = F.lit(True)
    for p in REQUIRED_RAW_FIELDS:
        cond = cond & F.col(p).isNotNull()
    return cond


def validate(raw: DataFrame) -> DataFrame:
    """Add ``missing_fields`` and ``is_valid`` to raw records."""
    return raw.select("*", missing_fields(raw).alias("missing_fields"), all_required_present().alias("is_valid"))


def with_derived(flat: DataFrame) -> DataFrame:
    """True airspeed and flight level from the flat columns."""
    return flat.select("*", units.true_airspeed(F.col("horizontal_speed"), F.col("vertical_speed")).alias("true_airspeed_ms"),
                       units.flight_level(F.col("altitude")).alias("flight_level"))
