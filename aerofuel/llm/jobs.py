"""Jobs over the landed text, page and embedding tables.

Each function takes (spark, data_dir), applies one operator of this
subpackage to its whole table and returns one row per document, page, vector
or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofuel.llm import (contamination, embedding_duplicates, language_id, language_model, packing, page_text, secret_scan,
                          subwords, term_divergence, text_duplicates, top_k, toxicity)
from aerofuel.llm.common import id_remainder
from aerofuel.sources.tables import read_table

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = language_id.fit(docs.where(~held_out).select("text", "lang"))
    return language_id.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of those spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = secret_scan.scan(docs)
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])

    def spans(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.OWNED)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(spans(known).cast("binary"), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with a byte-level tokenizer and decoded again: token count and digests of both."""
    path = tokenizer_file(BYTE_TOKENIZER)
    ids = subwords.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    texts = subwords.decode(ids.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"), path)
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens: one row for each piece of a document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, on components scaled to integers."""
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").where(finite).selectExpr(
        "vec_id", "transform(embedding, x -> cast(floor(256 * cast(x as double)) as bigint)) as vector")
    return top_k.search(vectors, "vec_id % 50 = 0")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more."""
    return embedding_duplicates.near_duplicates(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles with a similarity of 0.8 or more."""
    return text_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out, and another tunes the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", id_remainder("doc_id", 7).alias("part"))
    scored = language_model.score(docs, "case part when 2 then 2 when 3 then 1 else 0 end")
    return scored.select("doc_id", (F.col("part") == language_model.HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that mark each source."""
    return term_divergence.divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more consecutive words of a benchmark item."""
    indexes = contamination.build(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = contamination.search(indexes, read_table(spark, data_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")
