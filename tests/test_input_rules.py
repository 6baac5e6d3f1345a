"""Rules for messages, names and long flights; all rows are made up for the tests."""

import json
import time

from pyspark.sql import functions as F

from aerofuel.operators import messages, track
from aerofuel.schemas import KEY_COLUMNS


def test_only_a_single_json_object_is_decodable(spark):
    good = json.dumps({k: "1" for k in KEY_COLUMNS})
    values = [good, f" {good}\n", f"{good} x", good + good, f"{good},{good}", good[:-3], "[]", "1", "", None]
    rows = spark.createDataFrame(list(enumerate(values)), "msg_offset long, msg_value string")
    got = {r.msg_offset: r.decodable for r in messages.decode(rows).collect()}
    assert [got[i] for i in range(len(values))] == [True, True] + [False] * 8


def test_a_flight_of_50000_minutes_is_interpolated_in_seconds(spark):
    kept = spark.range(50_000).select(
        F.lit("F1").alias("flight_id"), (F.col("id") * 120).alias("minute_s"),
        F.when(F.col("id") % 10 == 0, F.col("id") * 2.0).alias("altitude"))
    start = time.time()
    got = track.minute_grid(kept, interpolate=["altitude"]).agg(F.count("*"), F.max("altitude"), F.expr(
        "max(abs(altitude - least(minute_s / 60, 99980)))")).first()
    assert (got[0], got[1]) == (99_999, 99_980.0) and got[2] < 1e-6
    assert time.time() - start < 60
