"""Search terms, per-run fetch queues and fetch outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from tomescope.operators.ordering import with_row_number
from tomescope.operators.relational import join_salted
from tomescope.operators.responses import classify, drop_duplicate_fetches

# Each keyword is searched alone and with these suffixes, since rare editions seldom reach the first results page.
TERM_SUFFIXES = ("", " special edition", " limited edition")


def build_search_terms(keywords: DataFrame) -> DataFrame:
    """Expand each keyword into one row per search term."""
    terms = array(*[concat("keyword", lit(suffix)) for suffix in TERM_SUFFIXES])
    return keywords.select("keyword_id", explode(terms).alias("search_term"))


def _deduplicate_hits(hits: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop hits with a null `item_id` and deduplicate the rest."""
    valid_hits = hits.filter(col("item_id").isNotNull())
    return valid_hits.select(
        "search_id", "hit_rank", "run_id", "item_id", *extra_cols
    ).distinct()


def compute_term_yield(keywords: DataFrame, hits: DataFrame) -> DataFrame:
    """Count hits, distinct listings and distinct runs per search term, including terms with no hits."""
    term_keys = ["keyword_id", "search_term"]
    term_counts = (
        _deduplicate_hits(hits, *term_keys)
        .groupBy(*term_keys)
        .agg(
            count("*").alias("hits"),
            count_distinct("item_id").alias("listings"),
            count_distinct("run_id").alias("runs"),
        )
    )
    return (
        build_search_terms(keywords)
        .join(term_counts, term_keys, "left")
        .fillna(0, ["hits", "listings", "runs"])
    )


def build_fetch_queues(hits: DataFrame) -> DataFrame:
    """Return each run's distinct listings, numbered in first-seen order."""
    earliest_hits = (
        _deduplicate_hits(hits)
        .groupBy("run_id", "item_id")
        .agg(
            F.min(struct("search_id", "hit_rank")).alias("first"),
            count("*").alias("hits"),
        )
        .select("run_id", "item_id", "first.*", "hits")
    )
    queues = with_row_number(
        earliest_hits, ["run_id"], ["search_id", "hit_rank"], "queue_position"
    )
    return queues.select(
        "run_id", "item_id", "search_id", "hit_rank", "queue_position", "hits"
    )


def filter_queued_fetches(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return deduplicated responses for listings that appear in the same run's search hits.

    Queue membership is checked on the id columns only, so payloads are shuffled once, by `fetch_id`.
    """
    join_keys = ["run_id", "item_id"]
    requests = responses.select("fetch_id", *join_keys).distinct()
    queued_requests = join_salted(
        requests, hits.select(*join_keys).distinct(), join_keys, "fetch_id", "left_semi"
    )
    return drop_duplicate_fetches(responses).join(
        queued_requests.select("fetch_id"), "fetch_id", "left_semi"
    )


def build_run_report(
    runs: DataFrame, hits: DataFrame, responses: DataFrame
) -> DataFrame:
    """Reconcile hits with responses per run, counting listings loaded, failed, not fetched and not queued."""
    # Hits with a null id are not counted, but are kept so that their run still appears in the report.
    distinct_hits = hits.select("search_id", "hit_rank", "run_id", "item_id").distinct()
    hit_items = distinct_hits.select("run_id", "item_id", col("item_id").alias("hit"))
    fetch_outcomes = classify(responses).select(
        "run_id", "item_id", col("reason").isNull().alias("usable")
    )
    listings = (
        hit_items.unionByName(fetch_outcomes, allowMissingColumns=True)
        .groupBy("run_id", "item_id")
        .agg(count("hit").alias("hits"), bool_or("usable").alias("usable"))
    )
    is_queued = col("hits") > 0
    is_valid = col("usable")
    run_counts = listings.groupBy("run_id").agg(
        F.sum("hits").alias("hits"),
        count_if(is_queued).alias("unique_ids"),
        count_if(is_queued & is_valid).alias("loaded"),
        count_if(is_queued & ~is_valid).alias("failed"),
        count_if(is_queued & is_valid.isNull()).alias("not_fetched"),
        count_if(~is_queued & is_valid.isNotNull()).alias("not_queued"),
    )
    return runs.join(run_counts, "run_id", "full").fillna(0, run_counts.columns[1:])
