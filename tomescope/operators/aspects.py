"""Profile the structured data in item documents to identify fields worth extracting.

All functions expect one document per listing, as returned by `responses.get_latest_documents` or the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    asc,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tomescope.functions.documents import (
    deduplicate_aspects,
    first_aspect,
    parse_aspects,
)
from tomescope.functions.expressions import percent
from tomescope.operators.ordering import top_k_per_key
from tomescope.operators.relational import filter_without_pushdown
from tomescope.sources.scratch import materialize

# Maps each coverage report column to the aspect it measures.
AUDITED_ASPECTS = {
    "pct_with_features": "Features",
    "pct_with_issue_number": "Issue Number",
    "pct_with_series_title": "Series Title",
}
# Aspects that may distinguish lots from single books, and novels from comics.
PROFILED_ASPECTS = ("Unit of Sale", "Style", "Format", "Genre", "Intended Audience")


def _aspects() -> Column:
    return deduplicate_aspects(parse_aspects(col("localized_aspects")))


def _with_aspects(documents: DataFrame) -> DataFrame:
    return documents.withColumn("aspects", _aspects())


def explode_aspects(documents: DataFrame) -> DataFrame:
    """Return one row per listing and aspect name, keeping the last value for duplicate names."""
    return documents.select(
        "item_id", inline(_aspects()).alias("aspect_name", "aspect_value")
    )


def compute_aspect_coverage(documents: DataFrame) -> DataFrame:
    """Return one row with the percentage of listings that have any aspect and each audited aspect."""
    conditions = {"pct_with_aspects": size("aspects") > 0}
    conditions |= {
        column: array_contains("aspects.name", name)
        for column, name in AUDITED_ASPECTS.items()
    }
    percentages = [
        coalesce(bround(percent(count_if(condition), count("*")), 1), lit(0.0)).alias(
            column
        )
        for column, condition in conditions.items()
    ]
    return _with_aspects(documents).agg(count("*").alias("total_items"), *percentages)


def top_counts(
    documents: DataFrame, max_names: int = 20, max_paths: int = 10
) -> DataFrame:
    """Return the most frequent aspect names and category paths, ranked within each `kind`."""
    name_entries = transform(
        "aspects.name",
        lambda name: struct(lit("aspect_name").alias("kind"), name.alias("entry")),
    )
    path_entry = struct(
        lit("category_path").alias("kind"), col("category_path").alias("entry")
    )
    counts = (
        _with_aspects(documents)
        .select(inline(concat(name_entries, array(path_entry))))
        .filter(col("entry") != "")
        .groupBy("kind", "entry")
        .agg(count("*").alias("listings"))
    )
    order_by = [desc("listings"), asc("entry")]
    ranked = top_k_per_key(
        counts, ["kind"], order_by, max(max_names, max_paths), "entry_rank"
    )
    return ranked.filter(
        col("entry_rank")
        <= when(col("kind") == "aspect_name", max_names).otherwise(max_paths)
    )


def examples(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the first `k` listings fetched with a 'Features' aspect and the first `k` with no aspects."""
    has_features = array_contains("aspects.name", "Features")
    kind = when(has_features, "with_features").when(
        size("aspects") == 0, "without_aspects"
    )
    classified = _with_aspects(documents).withColumns(
        {"kind": kind, "features": first_aspect(col("aspects"), "Features")}
    )
    candidates = filter_without_pushdown(classified, col("kind").isNotNull())
    ranked = top_k_per_key(
        candidates, ["kind"], [asc("fetched_at"), asc("fetch_id")], k, "example_rank"
    )
    return ranked.select("kind", "example_rank", "item_id", "title", "features")


def profile_aspect_values(
    documents: DataFrame,
    aspect_names: Sequence[str] = PROFILED_ASPECTS,
    max_values: int = 15,
    max_titles: int = 3,
) -> DataFrame:
    """Return the most frequent non-empty values of the given aspects, with example titles for each."""
    key_cols = ["aspect_name", "aspect_value"]
    selected_aspects = F.filter(
        "aspects",
        lambda aspect: aspect["name"].isin(*aspect_names) & (aspect["value"] != ""),
    )
    listings = materialize(
        _with_aspects(documents).select(
            "item_id", "title", selected_aspects.alias("aspects")
        )
    )
    exploded = listings.select("item_id", "title", inline("aspects").alias(*key_cols))

    counts = exploded.groupBy(*key_cols).agg(count("*").alias("listings"))
    order_by = [desc("listings"), asc("aspect_value")]
    top_values = top_k_per_key(
        counts, ["aspect_name"], order_by, max_values, "value_rank"
    )
    aspect_totals = counts.groupBy("aspect_name").agg(
        F.sum("listings").alias("present_in")
    )
    # Both broadcast sizes are bounded by the arguments: one row and `max_values` rows per aspect, respectively.
    profile = top_values.join(broadcast(aspect_totals), "aspect_name")
    samples = top_k_per_key(
        exploded.join(broadcast(profile), key_cols),
        key_cols,
        [asc("item_id")],
        max_titles,
        "place",
    )

    sorted_titles = sort_array(
        collect_list(struct("place", coalesce("title", lit("")).alias("title")))
    )
    with_titles = samples.groupBy(*profile.columns).agg(
        sorted_titles["title"].alias("example_titles")
    )
    total_items = listings.agg(count("*")).scalar()
    return with_titles.select(
        *profile.columns, total_items.alias("total_items"), "example_titles"
    )


def count_top_level_fields(documents: DataFrame) -> DataFrame:
    """Count the documents where each top-level key is present and where it is non-null, regardless of schema."""
    parsed = documents.select(
        from_json("payload", "map<string, string>").alias("fields")
    )
    non_null_keys = F.filter(
        map_entries("fields"), lambda field: field["value"].isNotNull()
    )["key"]
    # There are few distinct key sets, so aggregating first reduces the data to materialize and explode.
    key_set_counts = materialize(
        parsed.groupBy(
            sort_array(array_distinct(map_keys("fields"))).alias("names"),
            sort_array(array_distinct(non_null_keys)).alias("filled"),
        ).count()
    )
    occurrences = key_set_counts.select(
        explode("names").alias("field_name"), "filled", "count"
    )
    has_value = array_contains("filled", col("field_name"))
    field_counts = occurrences.groupBy("field_name").agg(
        F.sum("count").alias("documents"),
        F.sum(when(has_value, col("count")).otherwise(0)).alias("non_null"),
    )
    return field_counts.withColumn(
        "share", col("documents") / key_set_counts.agg(F.sum("count")).scalar()
    )
