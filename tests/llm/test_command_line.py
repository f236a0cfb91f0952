"""Tests for the corpus report CLI."""

from enrichflow.llm.__main__ import main
from enrichflow.llm.queries import license_scan
from tests.support import to_multiset


def test_cli_runs_report_by_name(spark, small_tables, folder):
    main(["license_scan", "--data", small_tables, "--output", f"{folder}/report"])
    assert to_multiset(spark.read.parquet(f"{folder}/report")) == to_multiset(
        license_scan(spark, small_tables)
    )
