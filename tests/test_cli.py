"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, reference_rows, records
from tests.samples import write_tables
from tomescope.cli import main
from tomescope.operators import mart


def test_query_writes_results_to_output_directory(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "review_queue",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "queue"),
        ]
    )
    assert_same_rows(
        records(spark.read.parquet(str(tmp_path / "queue"))),
        reference_rows("review_queue", odd_dir),
    )


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("listing_mart ") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])
