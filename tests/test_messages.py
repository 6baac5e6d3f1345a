"""Message decoding, key checks and the keyed merge."""

import json


from aerofuel.operators import messages as msg
from aerofuel.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, MESSAGE_SCHEMA
from tests.conftest import feature_row


def rec(fid="F1", lat="1.5", lon="2.5", t=100, fl="FL10", **kw):
    r = {c: None for c in FEATURE_COLUMNS}
    r.update(flight_id=fid, latitude=lat, longitude=lon, current_flight_time=t, flight_level=fl, fuel_flow=0.5)
    r.update(kw)
    return r


def messages(spark, values):
    from datetime import datetime
    rows = [(i, i % 2, "F1", v, datetime(2026, 3, 2, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_classifies_values(spark):
    good = json.dumps(rec())
    nan_value = good.replace('"fuel_flow": 0.5', '"fuel_flow": NaN')
    missing = json.dumps({k: v for k, v in rec().items() if k != "flight_level"})
    null_key = json.dumps(rec(lat=None))
    # Made-up message values for the test, including deliberately cut-off and non-object JSON.
    values = [good, nan_value, missing, null_key, good[:40], "[1, 2]", '"text"', "42", "NaN", ""]
    d = msg.decode(messages(spark, values)).orderBy("msg_offset").collect()
    assert [r.decodable for r in d] == [True, True, True, True] + [False] * 6
    assert [r.usable for r in d][:4] == [True, True, False, False]
    assert d[1].record.fuel_flow is None and d[0].record.fuel_flow == 0.5
    assert d[2].missing_keys == ["flight_level"] and d[3].missing_keys == ["latitude"]
    assert d[0].record.latitude == "1.5" and d[0].record.current_flight_time == 100


def test_latest_by_key_and_upsert_idempotent(spark):
    values = [json.dumps(rec(fuel_flow=1.0)), json.dumps(rec(fuel_flow=2.0)), json.dumps(rec(fid="F2", fuel_flow=3.0))]
    updates = msg.latest_by_key(msg.usable_records(msg.decode(messages(spark, values))))
    table = spark.createDataFrame([feature_row(**rec(fuel_flow=9.0)), feature_row(**rec(fid="F3", fuel_flow=7.0))],
                                  FEATURE_SCHEMA)
    once = msg.upsert(table, updates)
    twice = msg.upsert(once, updates)
    a = sorted((r.flight_id, r.fuel_flow) for r in once.collect())
    assert a == [("F1", 2.0), ("F2", 3.0), ("F3", 7.0)]
    assert sorted((r.flight_id, r.fuel_flow) for r in twice.collect()) == a


def test_latest_per_flight_text_order(spark):
    rows = [feature_row(**rec(lat="9.5", t=5)), feature_row(**rec(lat="10.1", t=5)), feature_row(**rec(lat="99", t=4))]
    out = msg.latest_per_flight(spark.createDataFrame(rows, FEATURE_SCHEMA)).collect()
    assert len(out) == 1 and out[0].latitude == "9.5"      # compared as text: "9.5" > "10.1"


def test_text_after_the_object_is_not_decodable(spark):
    # Made-up values that go on after a complete object.
    first, second = '{"flight_id":"a"}', '{"flight_id":"b"}'
    values = [first, f" {first}\n", f'{first}],"z":[2', f"{first}],[{second}", f"{first},{second}", f"{first} x", f"[{first}]"]
    got = msg.decode(messages(spark, values)).orderBy("msg_offset").collect()
    assert [r.decodable for r in got] == [True, True] + [False] * 5
