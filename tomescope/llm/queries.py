"""Predefined corpus queries. Each applies one operator to the full `documents` table in `data_dir`."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from tomescope.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    pii,
    quality,
    sharding,
)

N_SHARDS = 40


def get_reference_sql(name: str) -> str:
    """Return a query's independent DuckDB SQL reference implementation, for use in tests."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group and mark the one with the largest id as kept."""
    return exact_dedup.mark_duplicates(
        read_documents(spark, data_dir), carry=["doc_id"]
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = lm_scoring.train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and whether it passes all rules."""
    broken_rules = col("broken_rules")
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (
            array_contains(broken_rules, "length")
            | array_contains(broken_rules, "repeated_phrases")
        ).alias("base_failed"),
        "kept",
        array_join(broken_rules, ",").alias("broken_rules"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is kept as the representative."""
    return near_dedup.mark_near_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's validated PII counts, a digest of the validated spans, and all detected spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_PATTERNS
        ],
        sha2(format_spans(filter_spans(*pii.SEED_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def add_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of the token ids to each packed piece."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the 1,024-token training sequences."""
    return add_piece_checksums(
        packing.pack_sequences(read_documents(spark, data_dir))
    ).drop("ids")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count."""
    content = coalesce("text", lit("")).cast("binary")
    size = (octet_length(content).cast("long") + 16).alias("size")
    entries = read_documents(spark, data_dir).select(
        "doc_id", size, crc32(content).alias("text_crc32")
    )
    return sharding.assign_shards(entries, N_SHARDS).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur in an earlier document and report how much was removed from each text."""
    return line_dedup.remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    return bpe.decode(bpe.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
