"""Queries beyond the dashboard's: stale access lists, version sightings, fetch backlog."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import access, catalog, contents, history, listing, lookup

CASES = [
    (access.stale_access_lists, access.STALE_ACCESS_LISTS_SQL),
    (listing.version_first_seen, listing.VERSION_FIRST_SEEN_SQL),
    (catalog.fetch_backlog_by_org, catalog.FETCH_BACKLOG_BY_ORG_SQL),
    (contents.gene_mutation_frequency, contents.GENE_MUTATION_FREQUENCY_SQL),
    (access.access_periods, access.ACCESS_PERIODS_SQL),
    (contents.release_preview, contents.RELEASE_PREVIEW_SQL),
    (contents.sample_reference_check, contents.SAMPLE_REFERENCE_CHECK_SQL),
    (lookup.lookup_catalog, lookup.LOOKUP_CATALOG_SQL),
    (history.moved_studies, history.MOVED_STUDIES_SQL),
    (history.serving_periods, history.SERVING_PERIODS_SQL),
    (history.open_data_problems, history.OPEN_DATA_PROBLEMS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))
