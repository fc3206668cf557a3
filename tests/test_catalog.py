"""Catalog sync pieces and blob checks, checked against DuckDB, plus sync laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import catalog as plans

CASES = [
    (plans.new_orgs, plans.NEW_ORGS_SQL),
    (plans.new_studies, plans.NEW_STUDIES_SQL),
    (plans.study_availability, plans.STUDY_AVAILABILITY_SQL),
    (plans.new_versions, plans.NEW_VERSIONS_SQL),
    (plans.new_version_manifests, plans.NEW_VERSION_MANIFESTS_SQL),
    (plans.content_hashes, plans.CONTENT_HASHES_SQL),
    (plans.verify_blobs, plans.VERIFY_BLOBS_SQL),
    (plans.blobs_to_fetch, plans.BLOBS_TO_FETCH_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))


def test_assign_version_ids_rank_above_and_repeat(spark, sf001):
    first = plans.assign_version_ids(spark, sf001)
    again = plans.assign_version_ids(spark, sf001)
    top = duckdb_frame(sf001, "SELECT max(id) AS m FROM study_versions")["m"][0]
    rows = first.collect()
    ids = [r.study_version_id for r in rows]
    assert len(ids) == len(set(ids)) == plans.new_versions(spark, sf001).count()
    assert min(ids) > top
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_catalog_sync_matches_sql_and_rerun_adds_nothing(spark, root_name):
    from studyflow.operators import catalog as ops
    from studyflow.session import run_folder
    from studyflow.sources.listing import newest
    from studyflow.sources.tables import Catalog, Tables

    root = os.path.join(data_root(), root_name)
    out = run_folder(spark, "sync-test")
    summary = plans.catalog_sync(spark, root, out)
    assert_same(summary, duckdb_frame(root, plans.CATALOG_SYNC_SQL))

    t = Tables(spark, root)
    after = Catalog.read(spark, f"{out}/catalog")
    again = ops.sync(newest(t.listing_snapshots), t.blobs, after)
    assert again.summary.filter(F.col("new_version")).count() == 0
    for name in ("orgs", "studies", "study_versions", "version_files", "study_access"):
        assert getattr(again.catalog, name).count() == getattr(after, name).count()
    ids = after.study_versions.select("id")
    assert ids.count() == ids.distinct().count()
    studies = after.studies
    assert studies.count() == studies.select("id").distinct().count()


def test_sync_fetch_list_equals_blobs_to_fetch(spark, sf001):
    from studyflow.session import run_folder

    out = run_folder(spark, "fetch-test")
    plans.catalog_sync(spark, sf001, out)
    written = spark.read.parquet(f"{out}/to_fetch")
    assert_same(written, duckdb_frame(sf001, plans.BLOBS_TO_FETCH_SQL))
