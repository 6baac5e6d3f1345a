"""Benchmark passages in documents against a plain search; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerofuel.llm import contamination
from aerofuel.llm.fm_index import FMIndex


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    for _ in range(60):
        texts = [rng.integers(1, rng.integers(2, 6), rng.integers(0, 40)).tolist() for _ in range(rng.integers(1, 7))]
        sequence = np.array([x for t in texts + texts[:2] for x in [*t, 0]], np.int32)
        fm = FMIndex.loads(FMIndex(sequence).dumps())
        if fm.size == 1:
            continue
        phrases = [rng.integers(1, fm.size, rng.integers(1, 6)).tolist() for _ in range(20)]
        low, high = fm.search(np.array([[-1] * (6 - len(p)) + p for p in phrases]))
        for p, a, b in zip(phrases, low, high):
            want = [i for i in range(len(sequence)) if sequence[i:i + len(p)].tolist() == p]
            assert sorted(fm.locate(np.arange(a, b)).tolist()) == want


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(texts, items, window):
    out = []
    for i, text in enumerate(texts):
        words = words_of(text)
        hit, found = set(), set()
        for k, item in items:
            w = words_of(item)
            for a in range(max(1, len(w) - window + 1) if w else 0):
                part = w[a:a + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(k)
        out.append((i, len(words), sorted(hit), sorted(found)))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_plain_search(spark, monkeypatch, small):
    rng = random.Random(4)
    words = ["a", "B", "c3", "Été", "été", "ÉTÉ", "数", "d"]
    items = [(k, ", ".join(rng.choices(words, k=rng.choice([3, 5, 9, 14])))) for k in range(12)]
    items += [(20, None), (21, "..."), (22, "single"), (23, items[0][1]), (23, items[1][1])]
    texts = [None, "", "!?", "one single word", items[3][1] * 3]
    for _ in range(60):
        filling = rng.choices([*words, "e", "f", "g"], k=rng.randrange(60))
        filling.insert(rng.randrange(len(filling) + 1), rng.choice(items)[1] or "")
        texts.append("-".join(filling))
    texts += texts[-3:]
    if small:  # many shards, texts cut into pieces, and items in several blocks
        monkeypatch.setattr(contamination, "SHARD_WORDS", 50)
        monkeypatch.setattr(contamination, "PIECE_BYTES", 23)
        monkeypatch.setattr(contamination, "BLOCK_CHARS", 60)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    # Workers import the module anew, so the small sizes are used in this process.
    if small:
        got = in_process(texts, items)
    else:
        got = [(r.id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], sorted(r.items))
               for r in contamination.search(contamination.build(docs, window=6), bench, window=6).collect()]
    assert sorted(got) == expected(texts, items, 6)


def in_process(texts, items):
    """Index and search as tasks do, with the sizes set in this process."""
    import pandas as pd
    sequences, held = [], {}
    for i, text in enumerate(texts):
        for start, words in contamination._pieces(text, 5):
            sequences.append((i, start, words))
    for at in range(0, len(sequences), 7):
        part = sequences[at:at + 7]
        numbers = {b"": 0}
        coded = [[numbers.setdefault(w, len(numbers)) for w in words] + [0] for *_, words in part]
        shard = pd.Series({"rows": [p[0] for p in part], "ids": [p[0] for p in part], "starts": [p[1] for p in part],
                           "lengths": [len(p[2]) for p in part], "vocabulary": b" ".join(numbers),
                           "fm": FMIndex(np.array([x for c in coded for x in c], np.int32)).dumps()})
        for block in (items[:6], items[6:]):
            hits = contamination._hits(shard, contamination.Phrases(block, 6), [i for i, _ in block])
            for r in hits.itertuples():
                n, spans, found = held.get(r.row, (0, [], set()))
                held[r.row] = max(n, r.n_words), spans + r.spans, found | set(r.items)
    return [(i, n, [k for s in contamination._merged(spans) for k in range(s["start"], s["end"])], sorted(found))
            for i, (n, spans, found) in held.items()]


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination.search(contamination.build(docs), none).collect()] == [(1, 2, [], [])]
    assert contamination.search(contamination.build(docs.limit(0)), none).count() == 0


def test_spans_are_cut_out():
    assert contamination.without_spans("Un été, deux; trois! quatre", [(1, 3)]) == "Un ; trois! quatre"
    assert contamination.without_spans("a b c", [(0, 1), (2, 3)]) == " b "


def test_a_file_of_the_index_holds_few_shards(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SHARD_WORDS", 10)
    docs = spark.createDataFrame([(i, "some made up words " * 3) for i in range(40)], "doc_id long, text string").coalesce(1)
    index = contamination.build(docs)
    per_file = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 40 and max(per_file) <= contamination.SHARDS_PER_FILE
