"""Jobs that continue from the tables an earlier run wrote."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import catalog, cycles
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_access_lists_are_recorded_once(spark, root_name):
    root, out = os.path.join(data_root(), root_name), run_folder(spark, "access-test")
    first = catalog.study_access_table(spark, root, out)
    assert_same(first.select("org_name", "study_name", "content_hash", "added"),
                duckdb_frame(root, catalog.STUDY_ACCESS_TABLE_SQL))
    again = catalog.study_access_table(spark, root, state=out)
    assert again.where("added").count() == 0
    assert sorted(map(tuple, again.drop("added").collect())) == sorted(map(tuple, first.drop("added").collect()))


def test_new_versions_and_their_files_are_all_appended(spark):
    root, out = os.path.join(data_root(), "sf0.001"), run_folder(spark, "manifest-test")
    found = catalog.new_version_manifests(spark, root, out)
    before, after = Tables(spark, root), Tables(spark, root, state=out)
    assert found.count() and after.version_files.count() == before.version_files.count() + found.count()
    fresh = after.study_versions.join(before.study_versions.select("id"), "id", "left_anti")
    assert fresh.join(after.studies.select(after.studies["id"].alias("study_id")), "study_id").count() == fresh.count()
    assert fresh.count() == found.select("org_name", "study_name").distinct().count()
    assert catalog.new_versions(spark, root, run_folder(spark, "versions-test")).count() == fresh.count()


def test_a_second_cycle_on_the_same_listing_adds_nothing(spark):
    root, first, second = os.path.join(data_root(), "sf0.001"), run_folder(spark, "cycle-1"), run_folder(spark, "cycle-2")
    cycles.auth_sync_cycle(spark, root, first)
    cycles.auth_sync_cycle(spark, root, second, state=cycles.next_state(spark, first))
    start = Tables(spark, root)
    one, two = (Tables(spark, root, state=cycles.next_state(spark, out)) for out in (first, second))
    assert one.authorities.count() > start.authorities.count()
    assert one.study_access.count() >= start.study_access.count()
    for name in ("orgs", "studies", "study_versions", "version_files", "study_access", "authorities", "portal_users"):
        assert sorted(map(tuple, getattr(one, name).collect()), key=repr) == sorted(
            map(tuple, getattr(two, name).collect()), key=repr), name


def test_the_publish_cycle_reads_texts_once(spark, monkeypatch):
    from studyflow.operators import access

    reads, entries = [], access.metadata_entries
    monkeypatch.setattr(access, "metadata_entries", lambda files, blobs: reads.append(1) or entries(files, blobs))
    assert cycles.publish_cycle(spark, os.path.join(data_root(), "sf0.001"), time_added=1).count() > 0
    assert not reads  # each of these would read the blob store again
