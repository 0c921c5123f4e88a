"""Runs of the text operators over the tables of one folder.

Each function takes a session and the folder that holds the Parquet tables,
and returns one row per document or page with the figures and digests that
compare two runs cheaply; the operators themselves return texts, ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.llm import (
    chunk_codec, decontamination, filter_audit, jaccard_join, line_dedup, matrix_codec, page_text, resampling, secret_scan,
    sketches, token_counts, toxicity,
)

VOCABULARY = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
#: Longest text, in tokens, that a training window takes.
TOKEN_LIMIT = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded text."""
    encoded = chunk_codec.encode_texts(table(spark, data_dir, "documents"), tokenizer_path())
    digests = encoded.select(
        F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256")).alias("row"),
        "ids",
    )
    decoded = chunk_codec.decode_texts(digests, tokenizer_path(), id_col="row")
    return decoded.select("row.*", sha(F.col("text")).alias("decoded_sha256"))


def line_dedup_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that repeat across documents: line counts and digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha(F.col("text")).alias("kept_sha256"))


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare both and the next document."""
    rows = sketches.compare_with_edit(table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id",
        "n_chars",
        sha(F.col("edited")).alias("edited_sha256"),
        *[F.array_join(F.col(c).cast("array<string>"), ",").alias(c) for c in ("fingerprint", "edited_fingerprint")],
        "near_edited",
        "near_next",
    )


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds and the spans of all."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in secret_scan.KINDS])
    span = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, span), ",")
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])],
        sha(listed(F.filter("secrets", lambda s: s["kind"] < 3))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents connected by near copies."""
    return jaccard_join.link_similar(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and number and digest of the items found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, table(spark, data_dir, "benchmark"))
    hit = F.aggregate(F.sequence(F.lit(1), F.size("hits")), F.lit(0), lambda n, i: n + F.get("hits", i - 1) * F.when(i % 2 == 0, 1).otherwise(-1))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc.doc_id",
        "n_words",
        F.when(F.size("hits") > 0, hit).otherwise(0).cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        sha(items).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, data_dir, "pages")
    found = page_text.extract(pages.select("page_id", "url", "html"), page_text.fit(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def matrix_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the rank file and decode it again: token count and digests of ids and decoded bytes."""
    encoded = matrix_codec.encode_texts(table(spark, data_dir, "documents"), tokenizer_path(RANKS))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select(F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha(ids).alias("ids_sha256")).alias("row"), "ids")
    decoded = matrix_codec.decode_ids(digests, tokenizer_path(RANKS), id_col="row")
    return decoded.select("row.*", sha(F.col("bytes")).alias("decoded_sha256"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_orders(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark texts."""
    return resampling.draw_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
