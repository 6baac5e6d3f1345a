"""Metrics, scaling, selection rule, registry ordering and the least-squares model."""

import math

import numpy as np
from pyspark.sql import functions as F

from aerofuel.functions.versions import version_key
from aerofuel.models import registry as reg


def test_selection_rule(spark):
    def pick(rmses, base):
        df = spark.createDataFrame(list(zip(["linear", "boosted_a", "boosted_b"], rmses)), "kind string, rmse double")
        return {r.kind: (r.chosen, r.beats_baseline) for r in reg.choose(df, base).collect()}
    assert pick([1.0, 2.0, 3.0], 5.0)["linear"] == (True, True)
    assert pick([2.0, 1.0, 3.0], 5.0)["boosted_a"] == (True, True)
    assert pick([2.0, 3.0, 1.0], 5.0)["boosted_b"] == (True, True)
    assert pick([1.0, 1.0, 3.0], 5.0)["linear"][0] is True          # ties count as minimal
    worse = pick([7.0, 8.0, 9.0], 5.0)
    assert worse["boosted_b"] == (True, False) and not worse["linear"][0]


def test_version_order(spark):
    rows = [("m", v) for v in ["1.9.0", "1.10.0", "1.2", "2.0.0", "1.2.0"]]
    df = spark.createDataFrame(rows, "m string, v string")
    ordered = [r.v for r in df.orderBy(version_key(F.col("v"))).collect()]
    assert ordered == ["1.2", "1.2.0", "1.9.0", "1.10.0", "2.0.0"]
