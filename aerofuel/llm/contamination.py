"""Benchmark passages inside training documents, found with FM-indexes.

Documents are indexed once, in shards of about a million words.  All windows of
consecutive benchmark words are then searched backwards in every shard, their
places looked up, and overlapping finds merged into the spans of words to
remove.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.llm.common import saved
from aerofuel.llm.fm_index import FMIndex

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
SHARD_WORDS = 1 << 20
SHARDS_PER_FILE = 2
PIECE_BYTES = 4_000_000
BLOCK_CHARS = 20_000_000
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _pieces(text: str | None, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """Words of a text, a very long one in pieces that share ``overlap`` words, with the place of each piece's first."""
    data = (text or "").encode().lower()  # bytes: only A to Z are lowered
    at = start = 0
    before: list[bytes] = []
    while True:
        gap = GAP.search(data, at + PIECE_BYTES)
        stop = gap.start() if gap else len(data)
        words = before + WORD.findall(data, at, stop)
        yield start, words
        if stop == len(data):
            return
        before = words[len(words) - min(overlap, len(words)):]
        start += len(words) - len(before)
        at = stop


def build(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 10) -> DataFrame:
    """FM-indexes of all texts, saved in the shared work folder: one row per shard.

    Serves searches for windows of up to ``window`` words.  A null text counts as
    empty.  Needs only the tokens of one shard in memory.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shard() -> pd.DataFrame:
            rows, ids, starts, parts = zip(*texts, strict=True)
            sequence = np.concatenate([x for p in parts for x in (p, np.zeros(1, np.int32))])
            return pd.DataFrame({"rows": [rows], "ids": [ids], "starts": [starts], "lengths": [[len(p) for p in parts]],
                                 "vocabulary": [b" ".join(numbers)], "fm": [FMIndex(sequence).dumps()]})

        texts, held = [], 0
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[b""] = 0  # stands for the end of a text
        for f in frames:
            for row, i, text in zip(f["row"], f["id"], f["text"], strict=True):
                for start, words in _pieces(text, window - 1):
                    texts.append((row, i, start, np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))))
                    held += len(words) + 1
                    if held >= SHARD_WORDS:
                        yield shard()
                        texts, held = [], 0
                        numbers.clear()
                        numbers[b""] = 0
        if texts:
            yield shard()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return saved(rows.mapInPandas(index, f"rows array<long>, ids array<{kind}>, starts array<long>, lengths array<long>, "
                                         "vocabulary binary, fm binary"), "text-indexes", rows_per_file=SHARDS_PER_FILE)


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Ids and texts of the items, about ``BLOCK_CHARS`` characters at a time."""
    block, size = [], 0
    for i, text in items.toLocalIterator():
        block.append((i, text))
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


class Phrases:
    """All windows of the words of some items, each with the items that hold it."""

    def __init__(self, items: list[tuple], window: int):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        windows, owners = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
        for k, (_, text) in enumerate(items):
            words = [self.numbers[w] for w in WORD.findall((text or "").encode().lower())]
            if words:
                words = np.array([-1] * (window - len(words)) + words)  # a shorter item is one window
                windows.append(np.lib.stride_tricks.sliding_window_view(words, window))
                owners.append(np.full(len(windows[-1]), k))
        self.words, which = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
        self.first = np.searchsorted(pairs[0], np.arange(len(self.words) + 1))
        self.items = pairs[1]

    def find(self, fm: FMIndex, vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and length of every occurrence, and the window's number."""
        local = dict(zip(vocabulary.split(b" "), range(fm.size), strict=True))
        here = np.array([*(local.get(w, 0) for w in self.numbers), -1])
        able = np.flatnonzero((here[self.words] != 0).all(1)) if len(self.words) else np.zeros(0, np.int64)
        low, high = fm.search(here[self.words[able]])
        n = high - low
        rows = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        which = np.repeat(able, n)
        return fm.locate(rows), (self.words[which] >= 0).sum(1), which


def _hits(rows: pd.DataFrame, phrases: Phrases, ids: list) -> pd.DataFrame:
    """Spans of found words and the items they come from, for each text of a shard."""
    fm = FMIndex.loads(rows["fm"])
    place, length, which = phrases.find(fm, rows["vocabulary"])
    starts, lengths = np.asarray(rows["starts"]), np.asarray(rows["lengths"])
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    depth = np.bincount(place, minlength=begins[-1] + 1) - np.bincount(place + length, minlength=begins[-1] + 1)
    inside = np.concatenate([[False], np.cumsum(depth) > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    spans: list[list] = [[] for _ in starts]
    for (a, b), t in zip(edges.tolist(), np.searchsorted(begins, edges[:, 0], side="right") - 1, strict=True):
        spans[t].append({"start": a - begins[t] + starts[t], "end": b - begins[t] + starts[t]})
    items: list[list] = [[] for _ in starts]
    found = np.unique(np.stack([np.searchsorted(begins, place, side="right") - 1, which]), axis=1)
    for t, w in found.T.tolist():
        items[t].append(phrases.items[phrases.first[w]:phrases.first[w + 1]])
    return pd.DataFrame({"row": rows["rows"], "id": rows["ids"], "n_words": starts + lengths, "spans": spans,
                         "items": [[ids[k] for k in np.unique(np.concatenate(x))] if x else [] for x in items]})


def _merged(spans: list) -> list[dict]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[dict] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


@F.pandas_udf(SPANS)
def _merge(spans: pd.Series) -> pd.Series:
    return spans.map(_merged)


def search(indexes: DataFrame, items: DataFrame, item_id_column: str = "item_id", text_column: str = "text",
           window: int = 10) -> DataFrame:
    """Where any ``window`` consecutive words of the items occur in the indexed texts.

    Words are runs of digits, letters and non-ASCII characters, with A to Z
    lowered.  An item with fewer words, but not none, counts as one window.
    Returns one row per indexed text: id, n_words, spans (numbers of the first
    found word and of the one after the last, merged) and items (ids of the items
    with a window in the text, each once; nulls are left out).

    The items are sent to the tasks in blocks of bounded size, each of which is
    searched for in all shards.
    """
    spark = indexes.sparkSession
    kind = indexes.schema["ids"].dataType.elementType.simpleString()
    item_kind = items.schema[item_id_column].dataType.simpleString()
    fields = f"row long, id {kind}, n_words long, spans {SPANS.simpleString()}, items array<{item_kind}>"

    def run(block: list[tuple]) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            phrases, ids = Phrases(sent.value, window), [i for i, _ in sent.value]
            for f in frames:
                for _, shard in f.iterrows():
                    yield _hits(shard, phrases, ids)

        return indexes.mapInPandas(find, fields)

    hits = run([])
    for n, block in enumerate(_blocks(items.select(item_id_column, text_column))):
        hits = hits.unionByName(run(block)) if n else run(block)
    lists = hits.groupBy("row").agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"),
                                    F.flatten(F.collect_list("spans")).alias("spans"),
                                    F.array_compact(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return lists.select("id", "n_words", _merge("spans").alias("spans"), "items")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given spans and what stands between them."""
    places = [(m.start(), m.end()) for m in WORD.finditer(text.encode().lower())]
    data, at, kept = text.encode(), 0, []
    for a, b in spans:
        kept.append(data[at:places[a][0]])
        at = places[b - 1][1]
    return b"".join([*kept, data[at:]]).decode()
