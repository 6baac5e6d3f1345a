"""How far the vocabularies of a language's sources lie apart.

Words are counted under 64-bit digests, so what is shuffled for the counts has
a fixed width however long the words are.  Texts of words are read again for
the frequent digests only: where the smallest and the largest text of a digest
differ, several words share it, and these are counted anew by their texts.
The report then takes in the texts of the few words that it names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerofuel.llm.common import saved

TERM = re.compile(rb"[a-z\x80-\xff]+")
SCALE = 1_000_000_000
# Words, occurrences and bytes of different words that a task holds before it writes out their counts.
HELD_TERMS, HELD_OCCURRENCES, HELD_BYTES = 600_000, 4_000_000, 50_000_000


class Counts:
    """Occurrences of words by source, and the documents that hold them, over many texts of a language."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.found, self.once = [], []

    def add(self, words: list[bytes], source: int, sources: int) -> None:
        terms = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.found.append(terms * sources + source)
        self.once.append(np.unique(terms))

    def rows(self, lang: str, sources: int) -> pa.RecordBatch:
        """One row for each word, with a list of its sources and the occurrences in each."""
        keys, n = np.unique(np.concatenate(self.found), return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(self.numbers) + 1) * sources).astype(np.int32)
        documents = np.bincount(np.concatenate(self.once), minlength=len(self.numbers))
        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * len(words)), "term": words, "documents": pa.array(documents, pa.int64()),
            "source": pa.ListArray.from_arrays(ends, pa.array(keys % sources, pa.int32())),
            "n": pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))})


def _counted(batches: Iterator[pa.RecordBatch], places: dict[str, dict[str, int]]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of all texts; ``places`` numbers the sources of each language."""
    held: dict[str, Counts] = defaultdict(Counts)
    occurrences = size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            if counts.numbers:
                yield counts.rows(lang, len(places[lang]))
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*[batch.column(c) for c in ("lang", "source", "text")], strict=True):
            lang, words = lang.as_py(), TERM.findall(text.as_py().encode().lower())  # bytes: only A to Z are lowered
            before = len(held[lang].numbers)
            held[lang].add(words, places[lang][source.as_py()], len(places[lang]))
            occurrences += len(words)
            size += (len(held[lang].numbers) - before) * max(map(len, words), default=0)
            if occurrences > HELD_OCCURRENCES or size > HELD_BYTES or sum(len(c.numbers) for c in held.values()) > HELD_TERMS:
                yield from flush()
                occurrences = size = 0
    yield from flush()


def _gaps(frames: Iterator[pd.DataFrame], absent: dict[str, list[int]]) -> Iterator[pd.DataFrame]:
    """Summed gaps of all pairs of sources over the words of a partition, whose rows lie together word by word.

    ``absent`` holds, for each language, the share that each source gives a word it lacks.
    """
    sums: dict[str, np.ndarray] = {}

    def add(f: pd.DataFrame) -> None:
        for lang, rows in f.groupby("lang", sort=False):
            word = (rows[["digest", "split"]] != rows[["digest", "split"]].shift()).any(axis=1).cumsum().to_numpy() - 1
            shares = np.repeat(np.array(absent[lang])[:, None], word[-1] + 1, 1)
            shares[rows["source"].to_numpy(), word] = rows["share"]
            total = sums.setdefault(lang, np.zeros((len(shares), len(shares)), np.int64))
            for i, p in enumerate(shares[:-1]):
                q = shares[i + 1:]
                total[i, i + 1:] += ((p - q) ** 2 // (p + q)).sum(1)

    kept = None
    for f in frames:
        if f.empty:
            continue
        f["split"] = f["split"].fillna("")
        f = f if kept is None else pd.concat([kept, f], ignore_index=True)
        last = f.iloc[-1]
        open_word = (f["lang"] == last["lang"]) & (f["digest"] == last["digest"]) & (f["split"] == last["split"])
        kept, f = f[open_word], f[~open_word]  # its rows may go on in the next batch
        if len(f):
            add(f)
    if kept is not None:
        add(kept)
    for lang, total in sums.items():
        i, j = np.triu_indices(len(total), 1)
        for a, b in ((i, j), (j, i)):
            yield pd.DataFrame({"lang": lang, "a": a, "b": b, "value": total[i, j]})


def _share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 2) / total), exact for any count."""
    return F.expr(f"1 + (({SCALE}bd * (cast({n} as decimal(18, 0)) + 2)) div cast({total} as decimal(20, 0)))")


def divergence(docs: DataFrame, min_documents: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Report on the words of each source of each language, from columns ``lang``, ``source`` and ``text``.

    Words are runs of letters and other non-ASCII characters, with A to Z
    lowered; a null in any of the columns counts as empty text.  A language
    keeps the words found in at least ``min_documents`` of its documents.  A
    source, and a language as a whole, gives a kept word the share
    p = 1 + floor(1e9 (n + 2) / (N + 2 V)): n occurrences among N of all V kept
    words.  The gap of two shares is floor((p - q)^2 / (p + q)).

    Returns lang, source, part, item, value and rank.  Part ``pair`` names every
    other source of the language with the gaps summed over all kept words.
    Part ``term`` names the ``top`` words whose share in the source exceeds that
    in the language by the largest gap.  Ranks go by value, then by item.
    Repeated rows count each; no documents give no rows.

    Names and sizes of sources pass through the driver, and tasks hold one number
    for each pair of a language's sources, as the report does.  With fewer
    ``digest_bits`` more words share a digest, which changes no result.
    """
    spark = docs.sparkSession
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    places: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source in sorted(texts.select("lang", "source").distinct().collect()):
        places[lang][source] = len(places[lang])
    places = dict(places)
    digest = F.xxhash64("term") if digest_bits == 64 else F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
    terms = saved(texts.mapInArrow(lambda batches: _counted(batches, places),
                                   "lang string, term string, documents long, source array<int>, n array<int>")
                  .withColumn("digest", digest), "term-counts")

    def frequent(rows: DataFrame, *key: str) -> DataFrame:
        """Occurrences by source of the words in enough documents of their language; one shuffle serves all steps."""
        single = rows.select("lang", *key, "documents", "source", "n").repartition("lang", *key).select(
            "lang", *key, "documents", F.posexplode(F.arrays_zip("source", "n")).alias("at", "c"))
        by_source = single.groupBy("lang", *key, F.col("c.source").alias("source")).agg(
            F.sum("c.n").alias("n"), F.sum(F.when(F.col("at") == 0, F.col("documents"))).alias("documents"))
        word = Window.partitionBy("lang", *key)
        return by_source.select("lang", *key, "source", "n", F.sum("documents").over(word).alias("documents"),
                                F.sum("n").over(word).alias("lang_n")).where(F.col("documents") >= min_documents)

    by_digest = saved(frequent(terms, "digest"), "frequent-digests")
    names = saved(terms.select("digest", "term").join(by_digest.select("digest").distinct(), "digest", "left_semi")
                  .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "digest-texts")
    shared = names.where("term != last").select("digest")
    counts = saved(by_digest.join(shared, "digest", "left_anti").withColumn("split", F.lit(None).cast("string")).unionByName(
        frequent(terms.join(shared, "digest", "left_semi").withColumnRenamed("term", "split"), "digest", "split")), "frequent-terms")

    kept = dict(counts.select("lang", "digest", "split").distinct().groupBy("lang").agg(F.count("*")).collect())
    found = {(lang, source): n for lang, source, n in counts.groupBy("lang", "source").agg(F.sum("n")).collect()}
    sources = []  # with what the counts of each are divided by
    for lang, of in places.items():
        more = 2 * kept.get(lang, 0)
        whole = sum(found.get((lang, i), 0) for i in of.values()) + more
        sources += [(lang, i, name, found.get((lang, i), 0) + more, whole) for name, i in of.items()]
    absent: dict[str, list[int]] = defaultdict(list)
    for lang, _, _, total, _ in sources:
        absent[lang].append(1 + 2 * SCALE // total if total else 0)
    absent = dict(absent)
    groups = spark.createDataFrame(sources, "lang string, i int, name string, total long, lang_total long")

    shares = counts.join(groups.withColumnRenamed("i", "source"), ["lang", "source"]).select(
        "lang", F.col("name"), "source", "digest", "split", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"))
    summed = (shares.select("lang", "source", "digest", "split", "share").repartition("lang", "digest")
              .sortWithinPartitions("lang", "digest", "split")
              .mapInPandas(lambda frames: _gaps(frames, absent), "lang string, a int, b int, value long")
              .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", F.col("i").alias("a"), F.col("name").alias("source"))
             .join(groups.select("lang", F.col("i").alias("b"), F.col("name").alias("item")), "lang").where("a != b")
             .join(summed, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))

    source = Window.partitionBy("lang", "source")
    gap = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    best = (shares.where("share > lang_share").withColumn("value", gap)
            .withColumn("place", F.rank().over(source.orderBy(F.desc("value")))).where(F.col("place") <= top))
    named = best.join(names.select("digest", "term"), "digest").select(
        "lang", F.col("name").alias("source"), F.coalesce("split", "term").alias("item"), "value")
    rank = F.row_number().over(source.orderBy(F.desc("value"), "item"))

    def part(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", "value", rank.alias("rank"))

    return part(pairs, "pair").unionByName(part(named, "term").where(F.col("rank") <= top))
