"""The blob index and imports by recorded outcomes."""

from __future__ import annotations

import hashlib
import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import catalog
from studyflow.session import run_folder
from studyflow.sources.blobs import add_to_index, read_index
from studyflow.sources.tables import Tables

BLOCK = 4 << 20


def test_blob_index(spark):
    root, out = os.path.join(data_root(), "sf0.001"), run_folder(spark, "index-test")
    t, want = Tables(spark, root), {}
    for row in t.blobs.unionByName(t.fetched_blobs).select("content_hash", "content").toLocalIterator():
        data = bytes(row["content"])
        parts = b"".join(hashlib.sha256(data[i:i + BLOCK]).digest() for i in range(0, len(data), BLOCK))
        good = hashlib.sha256(parts).hexdigest() == row["content_hash"]
        want[row["content_hash"]] = (True, len(data)) if good else want.get(row["content_hash"], (False, None))
    got = {r["content_hash"]: (r["verified"], r["size_bytes"]) for r in catalog.blob_store_index(spark, root, out).collect()}
    assert got == want
    add_to_index(t.fetched_blobs, out)
    some = sorted(want)[:3]
    assert {r["content_hash"]: (r["verified"], r["size_bytes"]) for r in read_index(spark, out, some).collect()} == \
        {h: want[h] for h in some}


def test_new_studies_are_appended_with_their_new_orgs(spark):
    root, out = os.path.join(data_root(), "sf0.01"), run_folder(spark, "new-studies-test")
    found = {(r["org_name"], r["study_name"]) for r in catalog.new_studies(spark, root, out).collect()}
    orgs = {r["id"]: r["org_name"] for r in spark.read.parquet(f"{out}/orgs.parquet").collect()}
    before = {r["id"] for r in Tables(spark, root).studies.collect()}
    after = spark.read.parquet(f"{out}/studies.parquet").collect()
    added = [r for r in after if r["id"] not in before]
    assert {(orgs[r["org_id"]], r["study_name"]) for r in added} == found and len(added) == len(found) > 0
    assert min(r["id"] for r in added) > max(before) and all(r["available"] for r in added)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fetch_lists_from_the_index_read_no_contents(spark, name):
    root, out = os.path.join(data_root(), name), run_folder(spark, "index-test")
    add_to_index(Tables(spark, root).blobs, out)
    for job, sql in ((catalog.blobs_to_fetch, catalog.BLOBS_TO_FETCH_SQL),
                     (catalog.fetch_backlog_by_org, catalog.FETCH_BACKLOG_BY_ORG_SQL)):
        found = job(spark, root, out)
        assert not any(file.endswith("blobs.parquet") for file in found.inputFiles())
        assert_same(found, duckdb_frame(root, sql))
