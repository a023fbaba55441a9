"""Filters, joins and unions whose plain form would be slow or unsafe on large, skewed input."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tomescope.sources.literals import create_literal_df
from tomescope.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_SALTS = 4096
MAX_IN_LIST_KEYS = 200

_BYTES_PER_HASHED_ROW = 64
_KEY_HASH_BUCKETS = 16 * MAX_SALTS
_MIN_ROWS_PER_SALT = 64


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on costly derived columns without computing them again.

    Catalyst pushes a plain filter below the projections that define its columns and pastes their
    expressions into it, which would repeat every regex search and JSON parse. A generator that
    emits one row or none stays where it is, and unused columns are still pruned.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def melt(
    rows: DataFrame,
    keep: Sequence[str],
    values: Mapping[str, Column],
    name: str,
    value: str,
) -> DataFrame:
    """One row per input row and named expression, so that one aggregation serves them all."""
    pairs = [
        struct(lit(label).alias(name), column.alias(value))
        for label, column in values.items()
    ]
    return rows.select(*keep, inline(array(*pairs)))


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Measure whether `rows` are small enough to send to every executor. Runs a job over them."""
    row_bytes = octet_length(concat_ws("", *rows.columns)) + _BYTES_PER_HASHED_ROW
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def build_key_filter(
    keys: DataFrame, max_listed: int = MAX_IN_LIST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the rows with one of these keys. `keys` is one column of a stored table.

    A few keys become a filter that reaches the scan, where sorted files skip most of their pages. More keys are joined,
    by broadcast if they measure small.
    """
    (key,) = keys.columns
    listed = [value for (value,) in keys.take(max_listed + 1)]
    if len(listed) <= max_listed:
        wanted = col(key).isin(listed)
        return lambda rows: rows.filter(wanted)
    lookup = broadcast(keys) if fits_broadcast(keys) else keys
    return lambda rows: rows.join(lookup, key, "left_semi")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner-, left- or semi-join `rows` with hot keys to a `lookup` of any size with one row per key.

    A first job counts the keys of `rows` in a fixed number of hash cells. The heavy cells share `SALTS`
    salts, over which their rows are spread by the column `spread_by`; it should have many distinct values.
    Each side is shuffled once, and the expected copies add no more than a sixteenth to the lookup.
    """
    # Equal keys of different types would hash differently.
    cell = pmod(
        xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in on]),
        lit(_KEY_HASH_BUCKETS),
    )
    shares = _allocate_salts_to_hot_buckets(rows, cell)
    if not shares:
        return rows.join(lookup, list(on), how)
    heavy = broadcast(
        create_literal_df(rows.sparkSession, shares, "_cell long, _salts int")
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(heavy, cell == col("_cell"), "left")
            .withColumn("_salt", salt)
            .drop("_cell", "_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    salted = with_salt(rows, pmod(F.hash(spread_by), n_salts))
    copies = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def _allocate_salts_to_hot_buckets(
    rows: DataFrame, cell: Column
) -> list[tuple[int, int]]:
    """The cells that deserve several salts, with their numbers of them, which add up to `SALTS` at most."""
    sizes = rows.groupBy(cell).count().filter(col("count") >= 2 * _MIN_ROWS_PER_SALT)
    heaviest = sizes.orderBy(desc("count")).take(MAX_SALTS)
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, math.ceil(sum(size for _, size in heaviest) / MAX_SALTS)
    )
    return [
        (number, size // rows_per_salt)
        for number, size in heaviest
        if size >= 2 * rows_per_salt
    ]


def join_broadcast_or_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a stored table with one row per key: by broadcast if it measures small, else by `join_salted`."""
    if fits_broadcast(lookup, limit_bytes):
        return rows.join(broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, spread_by, how)


def materialize_and_join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute per-group figures once, and join them back to rows by `join_stored`."""
    return join_broadcast_or_salted(
        rows, materialize(lookup), on, spread_by, how, limit_bytes
    )
