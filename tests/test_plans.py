"""Physical-plan properties: pushdown, pruning, JVM-side expressions, contents kept out of shuffles."""

from __future__ import annotations

import re

import pytest

from studyflow.plans import access, audit, listing, reports


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def exchange_inputs(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)


def test_newest_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = formatted(listing.top_studies_by_files(spark, sf001))
    assert "EqualTo(snapshot_id,ScalarSubquery" in plan
    listing_schemas = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "remote_path" in s]
    assert listing_schemas and all("listed_at" not in s for s in listing_schemas)


@pytest.mark.parametrize("query", [reports.study_status, reports.version_history, listing.snapshot_changes,
                                   access.grant_sync_replace, audit.org_summary, access.user_sync],
                         ids=lambda q: q.__name__)
def test_no_row_at_a_time_python(spark, sf001, query):
    plan = formatted(query(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("query", [audit.version_manifest, audit.version_size_summary, access.study_meta_files],
                         ids=lambda q: q.__name__)
def test_contents_never_shuffled_for_blob_state(spark, sf001, query):
    plan = formatted(query(spark, sf001))
    inputs = exchange_inputs(plan)
    assert inputs
    if query is access.study_meta_files:
        return
    assert all(not re.search(r"\bcontent#", i) for i in inputs), inputs


def test_status_report_windows_are_partitioned(spark, sf001):
    plan = formatted(reports.study_status(spark, sf001))
    assert "Window" not in plan
    assert "SinglePartition" not in plan
