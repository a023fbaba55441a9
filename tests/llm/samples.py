"""Sample documents and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tomescope.sources.literals import create_literal_df

Document = tuple[int | None, str | None]

# Covers null, empty and blank texts, null and duplicate ids, duplicate rows, and non-ASCII whitespace and letters.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, "a text without an id"),
    (None, "a text without an id"),
    (-4, "a repeated row"),
    (-4, "a repeated row"),
    (-4, "another text under the same id"),
    (None, "a repeated row"),
    (-5, "A Repeated  ROW"),
    (
        2**62 + 1,
        "\ufeffÉcole école\u00a0ÉCOLE \u3000 月の配達人 📦\x85x\u2028y\x00z\x1cw\n",
    ),
]

# Names the operators use for output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "carried",
    "row",
    "kept",
    "Keep_ID",
    "count",
    "text_hash",
    "filter_block",
    "lane_0",
    "_salt",
    "verdict",
    "n_words",
    "spans",
    "digest",
    "component",
    "shard",
    "position",
    "slice",
    "cut",
    "removed_lines",
    "ids",
    "part",
    "step",
    "a.b`c",
)


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, documents, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, set to 'mine' for even ids and null otherwise."""
    return docs.withColumns(
        {name: when(col("doc_id") % 2 == 0, "mine") for name in CONFLICTING_COLUMNS}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_clean_text(rng: random.Random, n_words: int) -> str:
    """Generate clean-looking text from random words, making every fifth word a stop word."""
    words = random_words(rng, n_words)
    words[::5] = rng.choices(["the", "and", "of"], k=len(words[::5]))
    return " ".join(words)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
