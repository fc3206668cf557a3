"""Listing splits and snapshot analyses, checked against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import listing as plans

CASES = [
    (plans.split_listing, plans.SPLIT_LISTING_SQL),
    (plans.rejected_listing_rows, plans.REJECTED_LISTING_ROWS_SQL),
    (plans.allowed_folder_listing, plans.ALLOWED_FOLDER_LISTING_SQL),
    (plans.distinct_blobs, plans.DISTINCT_BLOBS_SQL),
    (plans.study_fingerprints, plans.STUDY_FINGERPRINTS_SQL),
    (plans.snapshot_changes, plans.SNAPSHOT_CHANGES_SQL),
    (plans.file_change_log, plans.FILE_CHANGE_LOG_SQL),
    (plans.modified_only_changes, plans.MODIFIED_ONLY_CHANGES_SQL),
    (plans.availability_timeline, plans.AVAILABILITY_TIMELINE_SQL),
    (plans.version_churn, plans.VERSION_CHURN_SQL),
    (plans.storage_dedup_report, plans.STORAGE_DEDUP_REPORT_SQL),
    (plans.shared_content, plans.SHARED_CONTENT_SQL),
    (plans.late_listing_rows, plans.LATE_LISTING_ROWS_SQL),
    (plans.top_studies_by_files, plans.TOP_STUDIES_BY_FILES_SQL),
    (plans.path_hash_conflicts, plans.PATH_HASH_CONFLICTS_SQL),
    (plans.case_conflicting_paths, plans.CASE_CONFLICTING_PATHS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))


def test_approx_distinct_blobs_within_five_percent(spark, sf001):
    got = {r.org_name: r for r in plans.approx_distinct_blobs(spark, sf001).collect()}
    exact = duckdb_frame(sf001, """
        SELECT string_split(remote_path, '/')[2] AS org_name, count(DISTINCT content_hash) AS n,
               count(*) AS rows FROM listing_snapshots GROUP BY 1""")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        row = got[rec.org_name]
        assert row.files_listed == rec.rows
        assert abs(row.distinct_hashes - rec.n) <= 0.05 * rec.n


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.org_name: r for r in plans.approx_file_size_quantiles(spark, sf001).collect()}
    sizes = duckdb_frame(sf001, """
        SELECT string_split(remote_path, '/')[2] AS org_name, max(size_bytes) AS size
        FROM listing_snapshots WHERE snapshot_id = (SELECT max(snapshot_id) FROM listing_snapshots)
        GROUP BY remote_path""")
    for org, frame in sizes.groupby("org_name"):
        ordered = sorted(frame["size"].tolist())
        n = len(ordered)
        row = got[org]
        assert row.files == n
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i for i, v in enumerate(ordered) if v == value]
            assert ranks, (org, q, value)
            target = q * (n - 1)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
