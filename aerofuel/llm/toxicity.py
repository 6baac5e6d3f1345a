"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text;
each holds the passages that are typical of its class and rare in the other.
A text is cut into short windows and each is compressed with both: a window
that the toxic dictionary compresses better holds toxic wording.  A calibrated
threshold over the savings of all windows of a text gives its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import saved

# Windows stay below 64 bytes: from there zstandard may also entropy-code the
# literals, which would drown the few bytes that a dictionary match saves.
WINDOW, OVERLAP = 60, 12
# Starts every window and ends both dictionaries, so that the fixed cost of a
# window's first match is the same for both.
HEADER = bytes(range(1, 17))
PREFIXES = (5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the weights of the calibrated score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _normal(text: str | None) -> str:
    return f" {' '.join((text or '').lower().split())} "


def _passages(text: str | None) -> set[str]:
    """Words of a text with the blanks around them, and their first bytes."""
    found = set()
    for w in set(_normal(text).split()):
        w = f" {w} "
        found.add(w)
        found.update(w[:k] for k in PREFIXES if k < len(w))
    return found


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=11, chain_log=11, search_log=4, min_match=5, strategy=zstandard.STRATEGY_DFAST,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=how)


class _Distance:
    """Savings of the toxic over the ordinary dictionary, summed up per text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = _compressor(ordinary + HEADER).compress, _compressor(toxic + HEADER).compress

    def features(self, text: str | None) -> list[float]:
        raw = _normal(text).encode("utf-8", "replace")
        ordinary, toxic = self.ordinary, self.toxic
        saving = []
        for i in range(0, max(1, len(raw) - OVERLAP), WINDOW - OVERLAP):
            w = HEADER + raw[i:i + WINDOW]
            saving.append(len(ordinary(w)) - len(toxic(w)))
        s = np.log1p(np.maximum(np.array(saving) - 2, 0))  # two bytes can be chance
        return [1.0, s.max(), min(2.0, 10 * s.mean()), np.log1p(s.sum()), np.sqrt(s.mean())]


def _count_passages(rows: DataFrame, known: frozenset[str] | None, least: int) -> dict[str, int]:
    """Documents that hold each passage, for those in at least ``least`` documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n: Counter[str] = Counter()
        for f in frames:
            for t in f["text"]:
                n.update(_passages(t) if known is None else _passages(t) & known)
        yield pd.DataFrame({"passage": list(n), "n": list(n.values())})

    got = rows.select("text").mapInPandas(count, "passage string, n long")
    return {r[0]: r[1] for r in got.groupBy("passage").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()}


def _typical(own: DataFrame, own_n: int, other: DataFrame, other_n: int, most_bytes: int) -> bytes:
    """Passages in 3% of one class and 50 times rarer in the other, the most frequent ones last."""
    counts = _count_passages(own, None, max(3, round(0.03 * own_n)))
    against = _count_passages(other, frozenset(counts), 1)
    content = ""
    for passage, k in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        if k / own_n > 50 * (against.get(passage, 0) + 0.5) / other_n and passage not in content:
            content = passage + content
    return content.encode()[-most_bytes:]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (p - y) + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _calibrated(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights, moved so that 0.5 is the cut with the best F1 on the rows given."""
    w = _logistic(x, y)
    order = np.argsort(-(x @ w), kind="stable")
    z, hit = (x @ w)[order], np.cumsum(y[order])
    f1 = 2 * hit / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][z[:-1] == z[1:]] = -1
    k = int(f1.argmax())
    w[0] -= (z[k] + z[min(k + 1, len(z) - 1)]) / 2
    return w


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic", sample_rows: int = 6_000, most_bytes: int = 4_000) -> ToxicityModel:
    """Learn dictionaries and threshold from labelled documents.

    ``labels`` holds ``id_column`` and a 0/1 label; rows with a null are left
    out, and of repeated ids the largest label counts.  At most
    ``sample_rows`` documents of each label are used, picked by a hash of the
    id; that bounds what the driver gets whatever the size of the tables.  A
    third of them calibrates the score, the others give the dictionaries.
    ``most_bytes`` bounds each dictionary.
    With no toxic or no ordinary sample every text gets the score 0 or 1 of
    the only class, or 0 without any labels.
    """
    known = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
             .where("id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    order = F.xxhash64("id")
    picked = known.where("label = 1").orderBy(order).limit(sample_rows).unionByName(
        known.where("label = 0").orderBy(order).limit(sample_rows))
    sample = saved(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                   .join(F.broadcast(picked), "id")  # at most 2 * sample_rows ids
                   .select("text", "label", (F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(3)) == 0).alias("calibrates"))
                   .dropDuplicates(["text", "label"]), "toxicity-sample")
    n = {(r[0], r[1]): r[2] for r in sample.groupBy("label", "calibrates").count().collect()}
    toxic_n, ordinary_n = n.get((1, False), 0), n.get((0, False), 0)
    if not toxic_n or not ordinary_n:
        return ToxicityModel(b"", b"", (30.0 if sum(v for k, v in n.items() if k[0]) > sum(
            v for k, v in n.items() if not k[0]) else -30.0, 0, 0, 0, 0))
    toxic, ordinary = (sample.where(f"label = {v} and not calibrates") for v in (1, 0))
    model = ToxicityModel(_typical(ordinary, ordinary_n, toxic, toxic_n, most_bytes),
                          _typical(toxic, toxic_n, ordinary, ordinary_n, most_bytes), ())

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = _Distance(model.ordinary, model.toxic)
        for f in frames:
            yield pd.DataFrame({"x": [distance.features(t) for t in f["text"]], "label": f["label"]})

    got = sample.where("calibrates").select("text", "label").mapInPandas(measure, "x array<double>, label int").collect()
    y = np.array([r[1] for r in got], dtype=float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(model.ordinary, model.toxic, (-2.0, 1.0, 0.0, 1.0, 0.0))
    return ToxicityModel(model.ordinary, model.toxic, tuple(_calibrated(np.array([r[0] for r in got]), y)))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
          score_column: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 for each whole text.

    A null text counts as empty.  Other columns pass through; a column that
    has the name ``score_column`` is replaced.
    """
    kept = docs.drop(score_column)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [f"`{score_column}` double"])
    weights = np.array(model.weights)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distance = _Distance(model.ordinary, model.toxic)
        for f in frames:
            x = np.array([distance.features(t) for t in f[text_column]], dtype=float).reshape(len(f), len(weights))
            f[score_column] = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield f

    return kept.mapInPandas(run, schema)
