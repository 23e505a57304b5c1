"""Report queries that run each corpus operator over a full Parquet table in a directory.

Reports for operators that rewrite text include a hash instead of the text, so two runs can be
compared without storing another copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size
from starwright.llm.decontamination import find_leaks
from starwright.llm.extraction import extract_text
from starwright.llm.frames import select_texts
from starwright.llm.jaccard import find_near_duplicate_groups
from starwright.llm.lines import deduplicate_lines
from starwright.llm.pieces import load_vocabulary
from starwright.llm.quality import score_quality
from starwright.llm.repeats import remove_repeats
from starwright.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from starwright.llm.tokens import encode
from starwright.llm.toxicity import fit_toxicity, score_toxicity

N_SHARDS = 16


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality signals, probability of being clean, and ``kept`` flag."""
    return score_quality(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs, labels = (
        read_table(spark, location, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def common_lines(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the rest."""
    cleaned = deduplicate_lines(read_table(spark, location, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main text and count the blocks dropped by template and markup rules."""
    return extract_text(read_table(spark, location, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_repeated",
        "n_declared",
    )


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    docs = select_texts(read_table(spark, location, "documents")).fillna({"text": ""})
    return encode(docs, load_vocabulary(spark), verify=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to 16 shards, and report their shard after adding a 17th in a new region."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = select_texts(read_table(spark, location, "documents")).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = shard_for_key(col("doc_id"), build_uniform_tree(N_SHARDS + 1))
    return assign_shards(manifest, build_uniform_tree(N_SHARDS)).withColumn(
        "grown_shard", new_shard
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, location, "documents"))


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of 100+ bytes, and hash the rest."""
    return remove_repeats(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Return the contaminated documents and the benchmark items each one leaks."""
    return find_leaks(
        *(read_table(spark, location, name) for name in ("documents", "benchmark"))
    )
