"""The package's jobs over a folder of tables: one function of (spark, folder) per report."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm import (
    byte_bpe,
    decontamination,
    language_model,
    licences,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    token_shards,
    toxicity,
    web_archives,
)
from tripwright.storage import join, shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _new_folder(spark: SparkSession, purpose: str) -> str:
    return join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both for comparison."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks, keep=["doc_id"])
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their four-word shingles, and keep one of each group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4)
    return groups.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base rules and by its distance from the core of its language and source."""
    return quality.judge_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of each document that lie in benchmark passages, and digest which items occur."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in eight contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), 8)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence statements of every document."""
    found = licences.find_licences(_table(spark, folder, "documents"))
    return found.withColumns({name: F.concat_ws(",", name) for name in ("base_labels", "labels")})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned from labelled ones; a fifth of the ids is held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull())
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.TRAINING_DOCUMENTS)
    lexicon = toxicity.learn_lexicon(documents.join(F.broadcast(sample), "doc_id"))
    scored = toxicity.score_toxicity(documents, lexicon)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to shard files and report each document as read from them."""
    shards = _new_folder(spark, "shards")
    files = token_shards.write_token_shards(_table(spark, folder, "documents"), shards, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_shards.read_token_shards(files, shards).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report each record as read from them."""
    archives = _new_folder(spark, "archives")
    index = web_archives.write_archives(_table(spark, folder, "pages"), archives)
    return web_archives.read_records(index, archives, payloads=False).drop("payload")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the personal data of every document by kind, and list where it stands."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in personal_data.BASE_PATTERNS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of the others; a seventh of the ids is held out of the model."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.train_language_model(documents.where(~held_out))
    scored = language_model.score_texts(documents, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
