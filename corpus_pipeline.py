"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, redact, pack.

Each stage is a function of (spark, docs, sf_dir) that processes the full output of the previous stage. All but the
last preserve their input columns. The first stage drops null, empty and short texts, and the second drops duplicate
rows. When run on its own, each stage handles such rows as documented by its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.llm import exact_dedup, near_dedup, packing, pii, quality
from tomescope.llm.queries import add_piece_checksums, read_documents
from tomescope.sources.scratch import materialize_result

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. A task holds several off-heap copies of each batch."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows without words are always kept."""
    _limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the text with placeholders. All rows are kept, and null texts stay null."""
    return pii.redact_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces with token ids and positions in 1,024-token sequences. Null is treated as empty."""
    _limit_arrow_batch_size(spark)
    return add_piece_checksums(packing.pack_sequences(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces.

    Stage outputs are materialized as Parquet in the shared directory. Each is deleted as soon as the next is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
