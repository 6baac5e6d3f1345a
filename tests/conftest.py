import os

import pytest

from aerofuel.schemas import FEATURE_SCHEMA
from aerofuel.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("aerofuel-tests", master="local[4]", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(ckpt), "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def feature_row(**kw):
    """A feature-table row with every column null except the given ones."""
    row = {f.name: None for f in FEATURE_SCHEMA.fields}
    row.update(kw)
    return tuple(row[f.name] for f in FEATURE_SCHEMA.fields)


@pytest.fixture
def feature_dir(spark, tmp_path):
    """Write given feature rows as a one-table data folder and return the folder."""
    def make(rows, name="flight_features", schema=FEATURE_SCHEMA):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return make
