"""Cleaning pipeline for a document corpus.

Each stage takes the documents that the one before kept, and its decisions take
effect: toxic texts and texts in no known language go, one document of each
near-duplicate group stays, secrets are blanked out, and what is left is packed
into training sequences.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerofuel.llm import jobs, language_id, packing, secret_scan, text_duplicates, toxicity
from aerofuel.llm.common import new_name, saved
from aerofuel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, score_column="toxicity_score").where("toxicity_score < 0.5").drop("toxicity_score")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in them and known n-grams of at least one language."""
    found = language_id.predict(docs, language_id.fit(docs), language_column="found_language", score_column="found_score")
    known = (F.col("found_language") != language_id.UNDETERMINED) & (F.col("found_score") > 0)
    return found.where(known).drop("found_language", "found_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, as ids can be null or repeated.
    """
    row = new_name(docs, "row")
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = text_duplicates.near_duplicates(numbered.select(row, "text"), id_column=row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = groups.join(numbered.select(row, "doc_id"), row).groupBy("component_id").agg(F.min_by(row, order).alias(row))
    return numbered.join(saved(first.select(row), "first-documents"), row, "left_semi").select(docs.columns)


@F.pandas_udf(T.StringType())
def _redacted(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([secret_scan.redact(t, list(zip(a, b, strict=True))) for t, a, b in zip(text, starts, ends, strict=True)])


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    found = secret_scan.scan(docs, keep_text=True)
    some = found.where(F.size("secrets") > 0).withColumn("text", _redacted("text", "secrets.start", "secrets.end")).withColumn(
        "n_chars", F.length("text").cast("long"))
    return found.where(F.size("secrets") == 0).unionByName(some).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
