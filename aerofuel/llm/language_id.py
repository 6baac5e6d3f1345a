"""Language identification by one Bloom filter whose slots hold language bit masks.

Every language's usual character n-grams are put into the same bit-sliced
Bloom filter: slot by slot, bit ``l`` says whether language ``l`` set it.  One
lookup of an n-gram ANDs its slots and so returns all languages that contain
it.  A text's hits are counted per language, corrected for the hits that the
filter's fill alone would give, and the largest count decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import runs

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BLANK = 32
# A text with a smaller share of known n-grams is in none of the languages: the fill of the filter alone gives about 0.01.
LEAST_KNOWN = 0.05
# Odd 64-bit multipliers of the hash functions.
MIX, FIRST, SECOND = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


@dataclass(frozen=True)
class LanguageModel:
    """``masks[slot, w]`` holds the bits of languages 64 w to 64 w + 63; a power of two of slots."""

    languages: tuple[str, ...]
    masks: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """Per code point: itself for a letter, a blank for anything else."""
    codes = np.arange(0x110000, dtype=np.uint32)
    codes[[not chr(c).isalpha() for c in range(0x110000)]] = BLANK
    return codes


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of lower-case letters and word edges, and the text that each comes from."""
    padded = [f"  {t.lower()} " for t in texts]
    codes = _letters()[np.frombuffer("".join(padded).encode("utf-32-le", "replace"), dtype=np.uint32)]
    source = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in padded])
    blank = codes == BLANK
    h = np.zeros(len(codes), np.uint64)
    good = np.ones(len(codes), bool)
    hashes, sources = [], []
    for n in range(1, max(ORDERS) + 1):
        m = max(0, len(codes) - n + 1)
        if n > 1:  # two blanks in a row end an n-gram, so none spans two texts
            good = good[:m] & ~(blank[n - 1:] & blank[n - 2:-1])
        h = (h[:m] + codes[n - 1:]) * MIX
        h ^= h >> np.uint64(29)
        if n in ORDERS:
            at = np.flatnonzero(good if n > 1 else ~blank)
            hashes.append(h[at] + np.uint64(n))
            sources.append(source[at])
    return np.concatenate(hashes), np.concatenate(sources)


def _slots(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - size.bit_length() + 1)
    return (hashes * FIRST) >> shift, (hashes * SECOND) >> shift


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
        sample_rows: int = 4_000, share: float = 0.1, slots: int = 1 << 18) -> LanguageModel:
    """Learn the filter from labelled documents.

    About ``sample_rows`` documents of each language are read, picked by a
    hash of the text.  An n-gram belongs to a language if ``share`` of its
    sampled documents (two at least) have it, which also bounds what the driver gets:
    the mean number of different n-grams in a document over ``share``.  Rows
    with a null language or text don't count.  ``slots`` is a power of two.
    """
    known = docs.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null")
    totals = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    names = sorted(totals)
    masks = np.zeros((slots, max(1, -(-len(names) // 64))), np.uint64)
    if not names:
        return LanguageModel((), masks)
    rates = spark_map({k: min(1.0, sample_rows / v) for k, v in totals.items()})
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for lang, own in f.groupby("lang"):
                for _, texts in runs(own["text"].tolist()):
                    hashes, source = _grams(texts)
                    order = np.lexsort((source, hashes))
                    hashes, source = hashes[order], source[order]
                    new = np.ones(len(hashes), bool)
                    new[1:] = (hashes[1:] != hashes[:-1]) | (source[1:] != source[:-1])
                    grams, n = np.unique(hashes[new], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n, "docs": 0})
                    yield pd.DataFrame({"lang": [lang], "gram": [0], "n": [0], "docs": [len(texts)]})

    counts = sample.mapInPandas(count, "lang string, gram long, n long, docs long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    least = {k: max(2.0 if v > 20 else 1.0, share * min(v, sample_rows)) for k, v in totals.items()}
    for lang, own in counts.where(F.col("n") >= spark_map(least)[F.col("lang")]).select(
            "lang", "gram").toPandas().groupby("lang"):
        i = names.index(lang)
        for at in _slots(own["gram"].to_numpy().view(np.uint64), slots):
            masks[at, i // 64] |= np.uint64(1 << i % 64)
    return LanguageModel(tuple(names), masks)


def spark_map(values: dict[str, float]):
    """A literal map column."""
    return F.create_map(*[F.lit(x) for kv in values.items() for x in kv])


def _decide(texts: list[str], model: LanguageModel, by_chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the best language and a score from 0 to 1 for each text; 0 if it is in none of them."""
    hashes, source = _grams(texts)
    first, second = _slots(hashes, len(model.masks))
    n = np.bincount(source, minlength=len(texts)).astype(float)
    hits = np.empty((len(texts), len(model.languages)))
    for w in range(model.masks.shape[1]):
        found = model.masks[first, w] & model.masks[second, w]
        for i in range(64 * w, min(64 * w + 64, len(model.languages))):
            hits[:, i] = np.bincount(source, (found >> np.uint64(i % 64)) & np.uint64(1), minlength=len(texts))
    hits = np.maximum(0, (hits - n[:, None] * by_chance) / np.maximum(1e-9, 1 - by_chance))
    best = hits.argmax(1)
    ordered = np.sort(np.concatenate([np.zeros((len(texts), 1)), hits], axis=1), axis=1)
    return best, np.where(ordered[:, -1] > LEAST_KNOWN * n, ordered[:, -1] / np.maximum(1e-9, ordered[:, -1] + ordered[:, -2]), 0.0)


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text",
            language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and a score from 0 to 1.

    The score is the best language's share of the hits of the best two, or 0 if
    hardly any n-gram of the text is known in any language.  Texts
    that are null or have no letter, and all texts if no language was learned,
    get ``und`` and 0.  Columns with the names of the two new ones are replaced.
    """
    kept = docs.drop(language_column, score_column)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"`{language_column}` string", f"`{score_column}` double"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # slots * 8 bytes for each 64 languages

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        bits = np.array([((m.masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(m.languages))])
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for f in frames:
            texts = [t or "" for t in f[text_column]]
            best, score = np.full(len(f), len(names) - 1), np.zeros(len(f))
            for start, part in runs(texts) if m.languages else ():
                best[start:start + len(part)], score[start:start + len(part)] = _decide(part, m, bits ** 2)
            none = np.array([not any(map(str.isalpha, t)) for t in texts], dtype=bool)
            f[language_column] = np.where(none, UNDETERMINED, names[best])
            f[score_column] = np.where(none, 0.0, score)
            yield f

    return kept.mapInPandas(run, schema)
