"""Snapshot and dimension readers, validation and first-match lookups on small made-up files."""

import json

from pyspark.sql import functions as F

from aerofuel.operators import ingest
from aerofuel.plans.ingest import Dimensions, enrich_positions
from aerofuel.sources import tables

# Made-up position records for the tests (not real flights).
RECORD = {
    "system": {"updated": 1772412890},
    "departure": {"iataCode": "AAA", "icaoCode": "KAAA"},
    "arrival": {"iataCode": "BBB", "icaoCode": ""},
    "aircraft": {"iataCode": "320", "icaoCode": "A320", "regNumber": "X-TEST"},
    "airline": {"iataCode": "", "icaoCode": "TST"},
    "flight": {"iataNumber": "TS1", "icaoNumber": "TST1", "number": "1"},
    "geography": {"altitude": 10668.0, "direction": 90.0, "latitude": 10.0, "longitude": 20.0},
    "speed": {"horizontal": 230.0, "isGround": 0, "vspeed": 0.0},
    "status": "en-route",
}


def test_snapshot_json_reader_and_no_data_object(spark, tmp_path):
    land = tmp_path / "snapshots"
    land.mkdir()
    (land / "poll1.json").write_text(json.dumps([RECORD, dict(RECORD, flight={**RECORD["flight"], "number": "XXF"})]))
    (land / "poll2.json").write_text(json.dumps({"error": "No Record Found", "success": False}))
    raw = tables.read_snapshot_json(spark, str(land))
    assert raw.count() == 3
    flat = ingest.flatten(raw.where(ingest.has_data(raw)).where(ingest.not_placeholder(raw)))
    rows = flat.collect()
    assert len(rows) == 1 and rows[0].flight_id == "TS1" and rows[0].isGround is False


def test_rejected_rows_carry_missing_fields(spark, data_root):
    d = f"{data_root}/odd"
    raw = spark.read.parquet(f"{d}/position_reports.parquet")
    records, rejected = enrich_positions(raw, Dimensions(spark, d))
    rej = rejected.collect()
    assert rej and all(r.missing_fields for r in rej)
    assert records.where(F.col("departure_airport_icao").isNull()).count() == 0


def test_batch_ingest_writes_flights_and_quarantine(spark, data_root, tmp_path):
    from aerofuel.plans import ingest as ingest_jobs
    d = f"{data_root}/odd"
    out = str(tmp_path / "ingest")
    flights = ingest_jobs.position_ingest_batch(spark, d, output=out)
    assert flights.count() == ingest_jobs.position_ingest_batch(spark, d).count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.count() > 0 and set(rejected.columns) >= {"missing_fields", "reason"}
    checked = ingest_jobs.record_validation(spark, d, quarantine=str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == checked.where("NOT is_valid").count()
