"""Promotion, back-tests and drift against separately computed results."""

import numpy as np
import pytest
from aerofuel.operators import messages as msg
from aerofuel.plans import quality


def test_drift_is_close_to_the_exact_distance(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.column_name: r for r in quality.live_feature_drift(spark, d).collect()}
    assert len(got) == 30
    history = spark.read.parquet(f"{d}/flight_features.parquet").toPandas()
    messages = msg.usable_records(msg.decode(spark.read.parquet(f"{d}/enriched_messages.parquet")))
    live = msg.latest_by_key(messages).toPandas()
    for c, r in got.items():
        a, b = (np.sort(t[c].astype(float).dropna()) for t in (history, live))
        at = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, at, side="right") / len(a) - np.searchsorted(b, at, side="right") / len(b)).max()
        assert abs(r.drift - exact) < 0.01, c
        assert (r.n_history, r.n_live) == (len(a), len(b)) and r.mean_live == pytest.approx(b.mean())
