"""Queries that run each corpus operator on the `documents` table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.exact_dedup import mark_exact_duplicates
from basketlab.llm.language_id import identify_languages, train_language_filter
from basketlab.llm.line_dedup import remove_repeated_lines
from basketlab.llm.lm_scoring import score_documents
from basketlab.llm.mixing import Recipe, plan_mix
from basketlab.llm.near_dedup import Similarity, mark_near_duplicates
from basketlab.llm.packing import pack_documents
from basketlab.llm.quality import judge_quality
from basketlab.llm.repeated_spans import remove_repeated_spans
from basketlab.llm.sharding import assign_shards
from basketlab.llm.support.columns import in_fold, text_or_empty

DEFAULT_RECIPE = Recipe(weights=(1, 2, 3), share=1.0, max_repeats=3)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id, text, lang, source, n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spans of 50+ bytes repeated from earlier documents, and hash the remaining text."""
    return remove_repeated_spans(read_documents(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text statistics and rule results. `base_failed` flags short or repetitive texts."""
    base_rules = F.lit(["length", "repeated_words"])
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a recurrent language model trained with 1/7 of documents held out."""
    return score_documents(read_documents(spark, data_dir), held_out=in_fold(2, 7))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    plan = plan_mix(read_documents(spark, data_dir), DEFAULT_RECIPE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest `doc_id` and the size of each document's exact-duplicate group."""
    return mark_exact_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a classifier trained with 1/4 of documents held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_filter(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(), SEQUENCE_TOKENS
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32` to packed pieces."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its expected record size and checksum."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, NUM_SHARDS, order=records.columns).select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a Jaccard threshold of 0.8."""
    return mark_near_duplicates(read_documents(spark, data_dir), Similarity(2, 0.8))
