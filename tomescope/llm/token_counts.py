"""Count tokens per document in flat, unindexed token files.

Files are split into blocks, which tasks scan independently for the end-of-document token ID. A prefix scan over the
per-block summaries then gives each block the number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tomescope.sources.scratch import materialize

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in `input_dir`, with `file`, `ordinal`, `start`, `n_tokens` and `terminated`.

    Each file is an array of `dtype` token IDs in which `separator` ends each document. `ordinal` is the document's
    zero-based index in its file, `start` is the offset of its first token, and `n_tokens` excludes the separator.
    Documents may span any number of blocks, and consecutive separators produce an empty document. Tokens after a
    file's last separator form a document with `terminated` set to false. Empty files and directories produce no rows;
    a file truncated mid-token fails the job.

    Tasks read byte ranges through Arrow, so the directory must be on a shared mount, HDFS, S3, GCS or Azure.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    truncation_error = raise_error(
        concat(
            "path", lit(f" does not hold a whole number of {bytes_per_token}-byte ids")
        )
    )
    files_df = files_df.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("file"),
        when(
            col("length") % bytes_per_token == 0, expr(f"length div {bytes_per_token}")
        )
        .otherwise(truncation_error)
        .alias("file_tokens"),
    )
    block_starts = sequence(lit(0), col("file_tokens") - 1, lit(block_tokens))
    blocks_df = files_df.withColumn("first", explode(block_starts))
    n_tasks = max(
        blocks_df.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    find_ends = partial(_find_document_ends, separator, np.dtype(dtype), block_tokens)
    schema = "file string, file_tokens long, first long, ends array<long>"
    scanned_df = materialize(
        blocks_df.repartition(n_tasks).mapInArrow(find_ends, schema)
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats_df = scanned_df.select(
        "file",
        "first",
        size("ends").alias("n_ends"),
        array_max("ends").alias("last_end"),
    )
    prefix_stats_df = block_stats_df.select(
        "file",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), "end_before") + 1
        return struct(
            (col("documents_before") + index).alias("ordinal"),
            start.alias("start"),
            (end - start).alias("n_tokens"),
            (end < col("file_tokens")).alias("terminated"),
        )

    return scanned_df.join(prefix_stats_df, ["file", "first"]).select(
        "file", inline(transform("ends", build_document_struct))
    )


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _find_document_ends(
    separator: int,
    dtype: np.dtype,
    block_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add an `ends` column with the file-relative token offsets at which documents end in each block."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            block_end = min(block["first"] + block_tokens, block["file_tokens"])
            file_system, path = open_file_system(block["file"])
            with file_system.open_input_file(path) as input_file:
                block_bytes = input_file.read_at(
                    (block_end - block["first"]) * dtype.itemsize,
                    block["first"] * dtype.itemsize,
                )
            token_ids = np.frombuffer(
                block_bytes, dtype, count=block_end - block["first"]
            )
            document_ends = np.flatnonzero(token_ids == separator) + block["first"]
            if block_end == block["file_tokens"] and token_ids[-1] != separator:
                document_ends = np.append(document_ends, block_end)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([document_ends], pa.list_(pa.int64()))
            )
