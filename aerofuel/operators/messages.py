"""Enriched-record messages: decoding, quarantine, key checks and keyed merges.

A message value is parsed once into the 55 record fields as raw JSON text
(every field typed as string, so a type surprise in one field never makes
the whole record unreadable); fields are then cast by name to the table
types.  Bare NaN is accepted as a number by the parser; NaN, JSON null and
absent fields all become null.  Latitude and longitude stay text exactly as
sent, as they are members of the table key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.schemas import FEATURE_COLUMNS, FEATURE_FIELDS, KEY_COLUMNS

_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FEATURE_COLUMNS])
_LIST_SCHEMA = T.ArrayType(_TEXT_SCHEMA)
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}
# Stands after the value in the list that is parsed; a flight id that no message has.
_END = "\x7fend of message\x7f"


def parsed_list(value: Column) -> Column:
    """The value's JSON text read as the first of two elements of a list, the second being an end mark.

    The parser stops after the first complete value and ignores what follows.
    Only where the value is one JSON object and nothing else does the list hold
    that object and the end mark.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"flight_id":"{_END}"}}]')), _LIST_SCHEMA, _JSON_OPTIONS)


def _unquote(text: Column) -> Column:
    # Non-numeric numbers (NaN, Infinity) come back quoted from the parser.
    return F.when(text.startswith('"') & text.endswith('"'), text.substr(F.lit(2), F.length(text) - F.lit(2)))


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """Cast one field's JSON text to its table type; NaN and unparsable text give null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):
        v = F.coalesce(text.try_cast("double"), _unquote(text).try_cast("double"))
        return F.when(~F.isnan(v), v)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        as_double = text.try_cast("double")
        integral = F.coalesce(text.try_cast("bigint"),
                              F.when(~F.isnan(as_double) & (F.floor(as_double) == as_double), as_double.cast("bigint")))
        return integral.cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return text.try_cast("boolean")
    return text.try_cast(dtype)


def decode(messages: DataFrame) -> DataFrame:
    """Message columns plus ``decodable``, ``missing_keys`` and ``usable``.

    ``record`` holds the typed 55 fields.  A value is decodable when it
    parses as one JSON object; it is usable when in addition none of the
    five key fields is absent or JSON null.
    """
    # Parse once into its own column; every later expression reads fields of it.  The one-element
    # explode is a plan barrier: filters on the parsed fields cannot be pushed below it, so the
    # optimizer never copies the (expensive) parse into each predicate and projection.
    with_json = messages.select("*", F.explode(F.array(parsed_list(F.col("msg_value")))).alias("_list"))
    whole = (F.size("_list") == 2) & (F.col("_list")[1]["flight_id"] == _END)
    with_json = with_json.withColumn("_j", F.when(whole, F.col("_list")[0]))
    j = F.col("_j")
    decodable = j.isNotNull()
    flags = [F.when(j[k].isNull(), F.lit(k)) for k in KEY_COLUMNS]
    missing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    record = F.struct(*[typed_field(j[n], t).alias(n) for n, t in FEATURE_FIELDS])
    return (with_json.select(*messages.columns, decodable.alias("decodable"), missing.alias("_missing"),
                             record.alias("record"))
            .select(*messages.columns, "decodable",
                    F.when(F.col("decodable"), F.col("_missing")).alias("missing_keys"),
                    (F.col("decodable") & (F.size("_missing") == 0)).alias("usable"),
                    "record"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages whose value is not a decodable JSON object, columns unchanged."""
    return decoded.where(~F.col("decodable")).select("msg_offset", "topic_partition", "msg_key", "msg_value", "msg_ts")


def missing_key_messages(decoded: DataFrame) -> DataFrame:
    """Decodable messages lacking a key field, with the missing names in key order."""
    return (decoded.where(F.col("decodable") & (F.size("missing_keys") > 0))
            .select("msg_offset", "msg_key", "missing_keys"))


def usable_records(decoded: DataFrame) -> DataFrame:
    """Typed records of usable messages with their offset and append time."""
    return decoded.where(F.col("usable")).select("msg_offset", "msg_ts", "record.*")


def latest_by_key(records: DataFrame, order_col: str = "msg_offset") -> DataFrame:
    """One record per five-column key: the one with the highest ``order_col``.

    A grouped ``max_by`` (map-side combined), so a hot flight id is spread
    over tasks by the rest of its key.
    """
    payload = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    return (records.groupBy(*KEY_COLUMNS).agg(F.max_by(payload, F.col(order_col)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in FEATURE_COLUMNS]))


def upsert(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``table`` whose key no update carries, plus the updates.

    ``updates`` must already hold one row per key.  The merge is a keyed
    anti join plus a union; running it again with the same updates gives
    the same rows.
    """
    keys = updates.select(*KEY_COLUMNS)
    kept = table.join(keys, on=KEY_COLUMNS, how="left_anti")
    return kept.select(*FEATURE_COLUMNS).unionByName(updates.select(*FEATURE_COLUMNS))


def latest_per_flight(features: DataFrame) -> DataFrame:
    """The latest record per flight id: greatest time, then latitude, longitude,
    flight level compared as text."""
    order = F.struct("current_flight_time", "latitude", "longitude", "flight_level")
    payload = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    return (features.groupBy("flight_id").agg(F.max_by(payload, order).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in FEATURE_COLUMNS]))


def to_message(records: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = flight id, value = all fields, nulls written as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in FEATURE_COLUMNS]), {"ignoreNullFields": "false"})
    return records.select(F.col("flight_id").alias("msg_key"), value.alias("msg_value"))
