"""Streaming jobs: results equal their batch statements, and restarts repeat nothing."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import streams as plans
from studyflow.session import run_folder

CASES = [
    (plans.streaming_new_versions, plans.STREAMING_NEW_VERSIONS_SQL),
    (plans.streaming_blob_verify, plans.STREAMING_BLOB_VERIFY_SQL),
    (plans.streaming_listing_dedup, plans.STREAMING_LISTING_DEDUP_SQL),
    (plans.incremental_catalog_sync, plans.INCREMENTAL_CATALOG_SYNC_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))


@pytest.mark.parametrize("query", [plans.streaming_new_versions, plans.streaming_listing_dedup,
                                   plans.streaming_blob_verify],
                         ids=["new_versions", "listing_dedup", "blob_verify"])
def test_restart_repeats_nothing(spark, query):
    root = os.path.join(data_root(), "sf0.001")
    out = run_folder(spark, "restart-test")
    first = sorted(map(tuple, query(spark, root, out).collect()))
    again = sorted(map(tuple, query(spark, root, out).collect()))
    assert first == again


def test_incremental_sync_restart_changes_nothing(spark):
    root = os.path.join(data_root(), "sf0.001")
    out = run_folder(spark, "incremental-restart")
    first = sorted(map(tuple, plans.incremental_catalog_sync(spark, root, out).collect()))
    again = sorted(map(tuple, plans.incremental_catalog_sync(spark, root, out).collect()))
    assert first == again
    assert any(r[3] > 0 for r in first)


def test_incremental_sync_equals_repeated_batch_syncs(spark):
    from pyspark.sql import functions as F

    from studyflow.operators import catalog as ops
    from studyflow.sources.tables import Catalog, Tables
    from studyflow.streaming.jobs import sync_outcome

    root = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, root)
    initial = Catalog.read(spark, root)
    current = initial
    ids = [r[0] for r in t.listing_snapshots.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    for k in ids:
        result = ops.sync(t.listing_snapshots.filter(F.col("snapshot_id") == k), t.blobs, current)
        folder = run_folder(spark, "batch-sync")
        result.catalog.write(folder)
        current = Catalog.read(spark, folder)
    batch = sorted(map(tuple, sync_outcome(initial, current).collect()))
    stream = sorted(map(tuple, plans.incremental_catalog_sync(spark, root).collect()))
    assert batch == stream


def test_a_snapshot_writes_only_the_rows_it_adds(spark):
    from studyflow.sources.tables import Tables

    root, out = os.path.join(data_root(), "sf0.001"), run_folder(spark, "added-rows")
    plans.incremental_catalog_sync(spark, root, out)
    for name, key in (("study_versions", "id"), ("version_files", "study_version_id"), ("study_access", "id")):
        written = spark.read.parquet(f"{out}/state/snapshot=*/*/{name}.parquet")
        assert written.join(getattr(Tables(spark, root), name), key, "left_semi").count() == 0
        assert written.count() == written.distinct().count() > 0
