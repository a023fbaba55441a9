"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from tomescope.operators.relational import join_broadcast_or_salted
from tomescope.sources.scratch import materialize

# Kept low because a single operator may create dozens of broadcasts before Spark frees any.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def pack_columns(col_names: Sequence[str]) -> Column:
    """Pack the given columns into a `carried` struct to avoid name collisions with intermediate columns."""
    return struct(
        *[col("`" + name.replace("`", "``") + "`") for name in col_names]
    ).alias("carried")


def unpack_columns(
    col_names: Sequence[str], result_cols: Mapping[str, Column] | None = None
) -> list[Column]:
    """Unpack the `carried` struct and append `result_cols`, which replace any input columns of the same name."""
    columns = {
        name.lower(): col("carried").getField(name).alias(name) for name in col_names
    }
    columns.update(
        {name.lower(): expr.alias(name) for name, expr in (result_cols or {}).items()}
    )
    return list(columns.values())


def text_update_columns(docs_df: DataFrame, text: Column) -> dict[str, Column]:
    """Return columns that replace the original text where `text` is non-null and keep an integer `n_chars` in sync."""
    result_cols = {"text": coalesce(text, "carried.text")}
    length_type = dict(docs_df.dtypes).get("n_chars")
    if length_type in ("int", "bigint"):
        result_cols["n_chars"] = coalesce(
            length(text).cast(length_type), "carried.n_chars"
        )
    return result_cols


def with_row_id(rows: DataFrame, name: str = "row") -> DataFrame:
    """Add a unique ID to distinguish duplicate rows, and materialise so the IDs are stable across task retries."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def join_stats(
    rows: DataFrame, stats_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join materialised per-key statistics to `rows`. Broadcasts them if small, otherwise salts to handle skew."""
    return join_broadcast_or_salted(
        rows, stats_df, [key], spread_by, how, BROADCAST_LIMIT_BYTES
    )
