"""Secret scan that weighs candidates by who owns them across the corpus.

Patterns find credentials with a known form.  Other strings that merely look
random are candidates: their hashes are counted over the whole corpus by
repository and owner.  A value that many owners hold is a copied example; one
that stays with few owners looks live and is reported too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofuel.llm.common import new_name, saved

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
OWNED = len(KINDS) - 1
SPAN = ("start", "kind", "end", "repositories", "owners", "live")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")


def _looks_random(value: str) -> bool:
    """Letters and digits mixed, with over three bits a character."""
    n = len(value)
    return (any(c.isalpha() for c in value) and sum(c.isdigit() for c in value) >= 3
            and -sum(k / n * math.log2(k / n) for k in Counter(value).values()) > 3)


def find(text: str) -> list[tuple[int, int, int, str]]:
    """Kind index, start, end (code points, exclusive) and value of everything secret-like in a text."""
    found = []
    if "=" in text or ":" in text:
        found += [(0, m.start(), m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    # Candidates come in order and apart, so the known spans are walked once beside them.
    covered, at = sorted((a, b) for _, a, b, _ in found), 0
    reach = 0  # where the known spans that start before the candidate's end have ended
    for m in CANDIDATE.finditer(text):
        while at < len(covered) and covered[at][0] < m.end():
            reach = max(reach, covered[at][1])
            at += 1
        if reach <= m.start() and _looks_random(m[0]):
            found.append((OWNED, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def scan(docs: DataFrame, text_column: str = "text", repository_column: str = "doc_id",
         owner_column: str = "source", example_owners: int = 3, keep_text: bool = False) -> DataFrame:
    """``docs`` with a ``secrets`` array of (start, kind, end, repositories, owners, live), by start and kind.

    Whole texts are scanned; a null text has no secrets.  ``repositories`` and
    ``owners`` count the distinct holders of the value in all of ``docs`` (nulls
    count as one holder).  ``live`` is false for a value with ``example_owners``
    or more owners.  Matches of the known forms are always listed; a random-looking
    string only if it is live.  The text column goes unless
    ``keep_text``; a column named ``secrets`` is replaced.
    """
    kept = docs.drop("secrets")
    row, weighed_name = new_name(kept, "row"), new_name(kept, "weighed")
    out = [f for f in kept.schema if keep_text or f.name != text_column]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["secrets"] = [[{"kind": k, "start": a, "end": b, "value": xxhash.xxh3_64_intdigest(v) - (1 << 63)}
                             for k, a, b, v in find(t or "")] for t in f[text_column]]
            yield f if keep_text else f.drop(columns=text_column)

    found = saved(kept.mapInPandas(run, ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in out]
        + ["`secrets` array<struct<kind:int,start:int,end:int,value:bigint>>"]))
        .withColumn(row, F.monotonically_increasing_id()), "secret-candidates")
    some = found.where(F.size("secrets") > 0)
    each = some.select(F.col(row).alias("row"), F.col(repository_column).cast("string").alias("repository"),
                       F.col(owner_column).cast("string").alias("owner"), F.explode("secrets").alias("s"))
    # One step for each level, so that a value in very many rows is summed up before it meets in one task.
    holders = (each.select("s.value", "owner", "repository").distinct()
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners")))
    weighed = (each.select("row", "s.*").join(holders, "value").withColumn("live", F.col("owners") < example_owners)
               .where((F.col("kind") != OWNED) | F.col("live"))
               .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*SPAN))).alias(weighed_name)))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,repositories:bigint,owners:bigint,live:boolean>>")
    names = [f"`{f.name}`" for f in out]
    with_some = (some.select(*names, row).join(weighed.withColumnRenamed("row", row), row, "left")
                 .select(*names, F.coalesce(weighed_name, none).alias("secrets")))
    return with_some.unionByName(found.where(F.size("secrets") == 0).select(*names, none.alias("secrets")))


def redact(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text with every span replaced by ``[SECRET]``; spans that overlap become one."""
    if text is None or not spans:
        return text
    out, at, last = [], 0, None
    for start, end in sorted(spans):
        if last is not None and start < last:
            last = max(last, end)
        else:
            if last is not None:
                at = last
            out += [text[at:start], "[SECRET]"]
            last = end
    return "".join([*out, text[last:]])
