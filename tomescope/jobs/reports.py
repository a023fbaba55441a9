"""Jobs that publish human-readable reports: the aspect audit and the fact table profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from tomescope.concurrency import run_concurrently
from tomescope.operators import aspects, profiling, responses
from tomescope.sources import archive
from tomescope.sources.literals import create_literal_df
from tomescope.sources.scratch import materialize
from tomescope.sources.warehouse import Warehouse


def archive_responses(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive the latest full document for each listing, then read back and return the archive."""
    with warehouse.archive.publishing() as archive_dir:
        archive.write_archive(responses.get_latest_documents(responses_df), archive_dir)
    return archive.read_archive(warehouse.spark, archive_dir)


def audit_aspects(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive the responses, write a JSON summary of their aspects, and return the coverage metrics."""
    documents_df = materialize(
        archive_responses(responses_df, warehouse).drop("payload", "safe_name")
    )

    def to_sorted_array(small_report_df: DataFrame, *sort_cols: str) -> Column:
        row_struct = struct(*sort_cols, *small_report_df.drop(*sort_cols).columns)
        return small_report_df.agg(sort_array(collect_list(row_struct))).scalar()

    coverage_df = aspects.compute_aspect_coverage(documents_df)
    summary_df = coverage_df.withColumns(
        {
            "top_counts": to_sorted_array(
                aspects.top_counts(documents_df), "kind", "entry_rank"
            ),
            "examples": to_sorted_array(
                aspects.examples(documents_df), "kind", "example_rank"
            ),
        }
    )
    return (
        warehouse.report("aspect_audit", "json")
        .replace(summary_df)
        .select(*coverage_df.columns)
    )


def profile_mart(warehouse: Warehouse) -> DataFrame:
    """Write all profiling reports from the same fact table snapshot and return their row counts."""
    facts_df = warehouse.mart.read()

    def publish_report(name: str) -> tuple[str, int]:
        return (
            name,
            warehouse.report(name).replace(profiling.REPORTS[name](facts_df)).count(),
        )

    row_counts = run_concurrently(warehouse.spark, publish_report, profiling.REPORTS)
    return create_literal_df(
        warehouse.spark, row_counts, "report string, row_count bigint"
    )
