"""Word reports of sources against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from aerofuel.llm import term_divergence


def expected(rows, min_documents, top):
    """The report on (lang, source, text) rows, counted word by word."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((x or "" for x in r) for r in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [w for w, n in documents[lang].items() if n >= min_documents]
        v = len(kept)

        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 2) // (total + 2 * v) for w in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(-sum(gap(p[w], q[w]) for w in kept), t.encode()) for t, q in by_source.items() if t != s]
            terms = [(-gap(p[w], whole[w]), w.encode()) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 4])  # 4 bits: nearly all words share a digest with others
def test_report_equals_plain_count(spark, digest_bits):
    rng = random.Random(3)
    words = ["the", "The", "of", "Ähre", "ähre", "naïve", "日本語", "x1y", "don't", "É", "é", "zz"] + [f"w{chr(97 + i)}" for i in range(14)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words, k=rng.randrange(25))))
            for _ in range(120)]
    rows += [("fr", "a", "seul"), ("fr", "b", None), ("fr", "empty", ""), ("xx", "only", "12 34"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, source string, text string, digest int")
    got = term_divergence.divergence(docs, min_documents=5, top=3, digest_bits=digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 3)


def test_no_documents_no_report(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert term_divergence.divergence(docs).count() == 0


def test_counts_written_out_early_add_up(monkeypatch):
    monkeypatch.setattr(term_divergence, "HELD_TERMS", 2)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 6, "source": [*"ababab"], "text": ["x y z", "x x", "y", "q r s t", "x", ""]})
    parts = pa.Table.from_batches(term_divergence._counted(iter([batch, batch]), {"en": {"a": 0, "b": 1}})).to_pandas()
    x, y = (parts[parts["term"] == t] for t in "xy")
    assert len(x) > 1 and x["documents"].sum() == 6 and sum(map(sum, x["n"])) == 8
    assert sum(n for s, c in zip(y["source"], y["n"]) for i, n in zip(s, c) if i == 0) == 4
