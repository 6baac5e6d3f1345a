"""What the jobs over whole tables return, against plain counts of the same tables."""

import hashlib

from aerofuel.llm import jobs
from tests.llm import test_contamination, test_term_divergence


def test_source_divergence(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{d}/documents.parquet").select("lang", "source", "text").collect()]
    got = jobs.source_divergence(spark, d)
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, got.collect())) == test_term_divergence.expected(rows, 10, 10)


def test_benchmark_contamination(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{d}/benchmark.parquet").select("item_id", "text").collect()]
    # Only words that follow each other in an item can be hit, so its windows are looked up in a set.
    windows = {}
    for k, text in items:
        words = test_contamination.words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(k)
    sizes = {len(w) for w in windows}
    want = {}
    for doc_id, text in docs:
        words, hit, found = test_contamination.words_of(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                here = windows.get(tuple(words[at:at + size]))
                if here:
                    hit |= set(range(at, at + size))
                    found |= here
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    got = jobs.benchmark_contamination(spark, d)
    assert {r.doc_id: tuple(r)[1:6] for r in got.collect()} == want and any(v[4] for v in want.values())
