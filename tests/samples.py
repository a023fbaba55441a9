"""Test input rows. All data is synthetic, including the malformed JSON and HTML."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tomescope.operators import features
from tomescope.sources.literals import create_literal_df
from tomescope.sources.tables import ALL_TABLES, InputTable

START = datetime(2025, 10, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def aspects(*pairs: tuple) -> list[dict]:
    return [{"name": name, "type": "STRING", "value": value} for name, value in pairs]


def make_listing(
    item_id: str | None, title: str | None = "Moon Courier Vol. 3", **overrides
) -> dict:
    defaults = {
        "price": 12.5,
        "currency": "USD",
        "condition": "Good",
        "seller_location": "US",
        "description": "Clean pages.",
        "localized_aspects": "[]",
        "created_at": at(-1000),
    }
    return {"item_id": item_id, "title": title, **defaults, **overrides}


def document(
    item_id: str | None, title: str | None = "Moon Courier Vol. 4", **overrides
) -> str:
    defaults = {
        "price": {"value": "14.00", "currency": "USD"},
        "condition": "New",
        "itemLocation": {"country": "US"},
        "description": "<p>Unread.</p>",
    }
    return json.dumps({"itemId": item_id, "title": title, **defaults, **overrides})


def make_response(
    fetch_id: int,
    item_id: str,
    payload: str | None,
    run: int = 1,
    hour: float = 0,
    status=200,
) -> dict:
    columns = ("fetch_id", "run_id", "item_id", "fetched_at", "http_status", "payload")
    return dict(zip(columns, (fetch_id, run, item_id, at(hour), status, payload)))


def hit(
    search_id: int,
    rank: int,
    item_id: str | None,
    run: int = 1,
    hour: float = 0,
    **overrides,
) -> dict:
    columns = (
        "search_id",
        "hit_rank",
        "run_id",
        "keyword_id",
        "search_term",
        "item_id",
        "searched_at",
    )
    return (
        dict(zip(columns, (search_id, rank, run, 1, "moon courier", item_id, at(hour))))
        | overrides
    )


def create_arrow_table(table: InputTable, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in table.schema.split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def create_df(spark: SparkSession, table: InputTable, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Tables not in `rows` are empty."""
    folder.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.get(table.name, [])), table.path(str(folder))
        )
    return str(folder)


def evaluate(spark: SparkSession, column_fn, texts: list[str | None]) -> list:
    """Apply a column function to each text and return the results in input order."""
    result: Column = column_fn(col("text"))
    df = create_literal_df(
        spark, enumerate(texts), "place int, text string"
    ).repartition(2)
    return [
        value
        for _, value in sorted(
            df.select("place", result).collect(), key=lambda row: row[0]
        )
    ]


EDGE_CASE_TITLES = [
    None,
    "",
    "   ",
    "\t",
    "Moon Courier Vol. 3",
    "  Moon  Courier\tVOL.03 ",
    "Moon Courier Volumes 1-12",
    "Moon Courier vols. 5 - vol 2",
    "Moon Courier Vol 3-2",
    "Moon Courier Vol. 2-9.5",
    "Moon Courier Vol 1, 15-16",
    "Moon Courier Full Set",
    "Moon Courier Complete Set 2019",
    "Moon Courier #6-1ST",
    "Moon Courier #5550123",
    "Moon Courier #12th #7.5 TH",
    "月の配達人 #4巻",
    "Moon Courier Part 2 - Part 4",
    "Moon Courier Vol. 4.5",
    "Moon Courier Vol\n 4.5",
    "Moon Courier Vol. 4.5 and Vol., 1-3",
    "Moon Courier Vol\x0b7 Design Works",
    "Moon Courier MANGA poster",
    " statue of the Moon Vol 1",
    "Moon statue",
    "Moon Courier pdf Vol 2",
    "Moon Courier Vol 2 never a cheap bootleg",
    "\N{KELVIN SIGN}eychain Diaries Vol 8 📦",
    "Moon Courier Vol ３",
]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    "\N{NO-BREAK SPACE}\n",
    "Volumes 1-3 plus story 1.5",
    "This is vol 3.",
    "Vol 1 - Vol 12, postage 4.99",
    "A fan-translated reprint",
    "It isn't a fan\ntranslated reprint",
    "Loose sheets",
    "Casino royal reprint",
    "No one two three four five reprint",
    " \tOfficial café édition, the official release_2 ",
    "Volume 5-2",
]
EDGE_CASE_ASPECTS = [
    None,
    "[]",
    "",
    "null",
    '{"name": "Issue Number", "value": "9"}',
    '[{"name": "Issue Number", "val',
    "[] x",
    *(
        json.dumps(aspects(("Issue Number", value)))
        for value in (
            "1-26",
            "2 to 6.5",
            " 24 ",
            "6-1ST",
            "4-11TH",
            "Vol. 1-1.5",
            "7\n",
            "7\x85",
        )
    ),
    json.dumps(
        aspects(
            ("Book Title", None),
            ("Book Title", "Vol. 9"),
            ("Unit of Sale", "Single Set"),
        )
    ),
    json.dumps(
        [
            {},
            *aspects(
                ("book title", "Vol 1"),
                ("Book Title", "Moon, Vol.6"),
                ("Unit of Sale", "unit"),
            ),
        ]
    ),
]
EDGE_CASE_PRICES = [
    12.5,
    9.99,
    10.0,
    None,
    0.0,
    -1.0,
    24.0,
    float("nan"),
    float("inf"),
    250.0,
    300.0,
]
EDGE_CASE_CONDITIONS = [
    "Good",
    None,
    "",
    " PRE-OWNED",
    "brand new",
    "unused",
    "très bon (2nd)",
]
EDGE_CASE_LOCATIONS = ["US", " us", None, "", "JP"]
EDGE_CASE_CURRENCIES = ["usd", None, " GBP ", "USD"]


def edge_case_listings() -> list[dict]:
    """Return listings that combine edge-case values, plus versions that exercise every deduplication tiebreaker."""
    values_by_column = {
        "title": EDGE_CASE_TITLES,
        "description": EDGE_CASE_DESCRIPTIONS,
        "localized_aspects": EDGE_CASE_ASPECTS,
        "price": EDGE_CASE_PRICES,
        "condition": EDGE_CASE_CONDITIONS,
        "seller_location": EDGE_CASE_LOCATIONS,
        "currency": EDGE_CASE_CURRENCIES,
    }
    combinations = zip(range(600), zip(*map(cycle, values_by_column.values())))
    rows = [
        make_listing(f"v1|{index}|0", **dict(zip(values_by_column, values)))
        for index, values in combinations
    ]
    return [
        *rows,
        *rows[:40],
        make_listing(None),
        make_listing(""),
        make_listing("undated", "Newest Vol 2", created_at=None),
        make_listing("undated", "Older Vol 1"),
        make_listing("turned", "Moon Courier Vol 1"),
        make_listing("turned", "Moon Courier figure", created_at=at(-1)),
        make_listing("returned", "Moon Courier poster"),
        *(
            make_listing("priced", price=price)
            for price in (None, 5.0, float("nan"), 7.0)
        ),
        *(
            make_listing("tied", title, description=text)
            for title in ("B Vol 1", "A Vol 1")
            for text in ("x", None)
        ),
        *(
            make_listing("hot", price=float(index), created_at=at(-index))
            for index in range(1, 300)
        ),
    ]


def edge_case_responses() -> list[dict]:
    item_aspects = aspects(
        ("Features", "Signed"),
        ("Genre", "Fantasy"),
        ("Features", None),
        ("", "x"),
        (None, "y"),
    )
    html = '<!DOCTYPE html><STYLE>p{}</STYLE><a title="a>b">x &amp;lt; y</a>&nbsp;<!-- <b>no</b> -->1 < 2&#x1F4E6;'
    rows = [
        make_response(1, "gone", None, status=None),
        make_response(2, "gone", document("gone"), status=404),
        *(
            make_response(10 + index, "broken", payload, hour=1)
            for index, payload in enumerate(
                [
                    None,
                    "",
                    "null",
                    "[]",
                    f"[{document('broken')}]",
                    document("broken")[:-9],
                    "<html></html>",
                    document("broken") + " x",
                    "{}",
                    document(None),
                    '{"ItemId": "broken"}',
                ]
            )
        ),
        make_response(
            30,
            "bare",
            '{\n"itemId": "bare",\n"price": null, "seller": {}, "localizedAspects": null}',
        ),
        make_response(
            31,
            "a|b",
            document(
                "a|b",
                None,
                description=html,
                localizedAspects=item_aspects,
                categoryPath="A|B",
            ),
        ),
        make_response(
            32,
            "a/b",
            document(
                "a/b",
                ' "Q"\r\né ',
                description="<br>",
                categoryPath="",
                localizedAspects=aspects(("Genre", "Fantasy"), ("Format", "")),
            ),
        ),
        make_response(
            33,
            "asked",
            document("answered", description="", price={"value": "1,299.00"}),
        ),
        make_response(34, "", document("", price={"value": "-1.00"})),
        make_response(35, "undated", document("undated", price={"value": "12\n"})),
        make_response(36, "returned", document("returned")),
        make_response(37, "v1|4|0", document("v1|4|0", "Moon Courier acrylic stand")),
        make_response(
            38,
            "unsearched",
            document("unsearched", "Moon Courier bootleg", price={"value": "3"}),
            run=9,
        ),
        make_response(40, "new", document("new", "First run, late"), hour=500),
        make_response(41, "new", document("new", "First run, early"), hour=200),
        make_response(42, "new", document("new", "Second run, tie"), run=2, hour=170),
        make_response(
            43,
            "new",
            document("new", "Second run reprint", condition=None),
            run=2,
            hour=170,
        ),
        make_response(44, "new", "Too many requests", run=2, hour=600, status=429),
        # DST transitions in the test session time zone: clocks fall back on this day and spring forward in March.
        make_response(45, "new", None, run=2, hour=32 * 24 + 1.5, status=500),
        make_response(46, "new", None, run=2, hour=158 * 24 + 2.5, status=500),
        *(
            make_response(
                100 + n, "hot", document("hot", f"Hot Vol {n}"), 1 + n % 2, n % 7
            )
            for n in range(30)
        ),
    ]
    return rows * 2


def edge_case_hits() -> list[dict]:
    first_run_item_ids = [
        "gone",
        "broken",
        "bare",
        "a|b",
        "a/b",
        "asked",
        "",
        "undated",
        "new",
        None,
        "new",
        "unfetched",
    ]
    rows = [
        *(
            hit(7, rank, item_id, hour=5)
            for rank, item_id in enumerate(first_run_item_ids, start=1)
        ),
        *(
            hit(
                3 + n // 20,
                1 + n % 20,
                f"v1|{n}|0",
                search_term="moon courier special edition",
            )
            for n in range(60)
        ),
        *(
            hit(20 + n, 1, "hot", run=2, keyword_id=2, search_term="Tide Clerk")
            for n in range(30)
        ),
        hit(19, 2, "new", run=2, hour=1, keyword_id=99),
        hit(90, 1, None, run=4),
    ]
    return rows + rows[::4]


def edge_case_tables() -> dict[str, list[dict]]:
    keywords = ["moon courier", "tide clerk", "nothing found"]
    return {
        "raw_listings": edge_case_listings(),
        "item_responses": edge_case_responses(),
        "search_hits": edge_case_hits(),
        "search_keywords": [
            {"keyword_id": n, "keyword": keyword}
            for n, keyword in enumerate(keywords, start=1)
        ],
        "ingest_runs": [
            {"run_id": run, "started_at": at(168 * (run - 1))} for run in (1, 2, 3)
        ],
        "stop_words": [
            {"word": word} for word in ("the", "is", "it", "no", "never", "and")
        ],
    }


def make_price_features(spark: SparkSession, n_listings: int) -> DataFrame:
    """Generate synthetic train and test sets for the price models."""
    rng, rows = random.Random(1), []
    for index in range(n_listings):
        row = {name: rng.randint(1, 200) for name in features.NUMERIC_FEATURES}
        row |= {name: rng.random() < 0.3 for name in features.BOOLEAN_FEATURES}
        location = rng.choice(["US", "JP", "GB"]) if index % 100 else f"rare {index}"
        base_price = (
            (20 + row["volume_count"])
            * (1 + row["is_boxset"])
            * (3 if location == "JP" else 1)
        )
        row |= {
            "item_id": str(index),
            "title": "",
            "currency": rng.choice(["USD", "EUR"]),
        }
        rows.append(
            row
            | {"seller_location": location, "price": base_price * rng.uniform(0.5, 1.5)}
        )
    # Duplicate some listings under a different item ID.
    rows += [row | {"item_id": f"again {row['item_id']}"} for row in rows[::5]]
    return features.with_split(spark.createDataFrame(rows))
