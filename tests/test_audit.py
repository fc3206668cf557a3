"""Catalog audits, checked against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import audit as plans

CASES = [
    (plans.version_manifest, plans.VERSION_MANIFEST_SQL),
    (plans.manifest_blob_gaps, plans.MANIFEST_BLOB_GAPS_SQL),
    (plans.version_size_summary, plans.VERSION_SIZE_SUMMARY_SQL),
    (plans.orphan_blobs, plans.ORPHAN_BLOBS_SQL),
    (plans.catalog_orphans, plans.CATALOG_ORPHANS_SQL),
    (plans.org_summary, plans.ORG_SUMMARY_SQL),
    (plans.validation_failure_rates, plans.VALIDATION_FAILURE_RATES_SQL),
    (plans.import_latency, plans.IMPORT_LATENCY_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))
