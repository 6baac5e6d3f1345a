"""The stored history of the feature table gives the table back as it stood at any message."""

from pyspark.sql import functions as F

from aerofuel.operators import history
from aerofuel.operators import messages as msg
from aerofuel.sinks.history import read_history, take_in
from tests.compare import rows_equal, spark_rows


def test_take_ins_add_up_and_give_every_earlier_table(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/flight_features.parquet")
    records = msg.usable_records(msg.decode(spark.read.parquet(f"{data_root}/sf0.001/enriched_messages.parquet"))).persist()
    half = records.approxQuantile("msg_offset", [0.5], 0)[0]
    whole = spark_rows(history.versions(history.as_records(table).unionByName(records)))

    out = str(tmp_path / "history")
    take_in(history.as_records(table), out)
    take_in(records.where(F.col("msg_offset") <= half), out)
    take_in(records.where(F.col("msg_offset") > half), out)
    for _ in range(2):
        stored = read_history(spark, out)
        ok, m = rows_equal(spark_rows(stored), whole)
        assert ok, m
        take_in(records, out)  # the same messages again

    for offset in (None, int(half)):
        upto = records if offset is None else records.where(F.col("msg_offset") <= offset)
        want = spark_rows(msg.upsert(table, msg.latest_by_key(upto)))
        ok, m = rows_equal(spark_rows(history.as_of(stored, offset)), want)
        assert ok, m


def test_unfinished_take_in_changes_nothing(spark, data_root, tmp_path):
    table = spark.read.parquet(f"{data_root}/sf0.001/flight_features.parquet").limit(20)
    out = str(tmp_path / "history")
    assert read_history(spark, out).count() == 0
    take_in(history.as_records(table), out)
    before = read_history(spark, out).count()
    # Versions without a marker, as a job leaves them that ends early.
    spark.read.parquet(f"{out}/versions/take_in=0").write.partitionBy("event_date").parquet(f"{out}/versions/take_in=1")
    assert read_history(spark, out).count() == before
