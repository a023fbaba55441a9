"""Helpers for composing expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, md5, transform, try_divide, when


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is 0."""
    return try_divide(part * 100.0, total)


def seeded_hash(key: Column, seed: int) -> Column:
    """Return the 32-character MD5 hex digest of the seed and key, reproducible across engines."""
    return md5(concat(lit(str(seed)), key))
