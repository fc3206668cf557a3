"""Nights that follow one another, and what each leaves behind."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_root
from studyflow.operators import access
from studyflow.operators import catalog as cat
from studyflow.plans.nightly import Nights, consecutive_nightly_cycles
from studyflow.schemas import TABLES
from studyflow.session import run_folder
from studyflow.sources.blobs import verified_texts
from studyflow.sources.tables import Catalog, Tables


def test_a_stopped_run_goes_on_after_the_last_night(spark, tmp_path):
    root, whole, parts = str(tmp_path), run_folder(spark, "nights-test"), run_folder(spark, "nights-test")
    source = Tables(spark, os.path.join(data_root(), "sf0.001"))
    for name in TABLES:
        rows = getattr(source, name)
        rows = rows.filter("snapshot_id <= 3") if name == "listing_snapshots" else rows
        rows.write.parquet(f"{root}/{name}.parquet")
    want = sorted(map(tuple, consecutive_nightly_cycles(spark, root, whole, time_added=1).collect()), key=repr)
    consecutive_nightly_cycles(spark, root, parts, time_added=1, most_nights=1)
    first = Nights(spark, root, parts).finished()
    got = sorted(map(tuple, consecutive_nightly_cycles(spark, root, parts, time_added=1).collect()), key=repr)
    assert got == want and len(first) == 2
    assert {k: v for k, v in Nights(spark, root, parts).finished().items() if k in first} == first

    start, end = Tables(spark, root), Nights(spark, root, whole).tables()
    for name in ("validation_runs", "import_runs", "study_access"):
        rows = getattr(end, name)
        assert rows.select("id").distinct().count() == rows.count() >= getattr(start, name).join(
            rows.select("id"), "id", "left_semi").count()
    assert end.study_versions.filter("currently_loaded").groupBy("study_id").count().filter("count > 1").count() == 0
    # Every version that a night before the last one saw has been checked.
    assert end.import_runs.count() > start.import_runs.count()
    last = start.listing_snapshots.agg(F.max("snapshot_id")).first()[0]
    again = cat.sync(start.listing_snapshots.filter(F.col("snapshot_id") == last), start.blobs, Catalog.of(end)).catalog
    assert again.study_versions.count() == end.study_versions.count()
    assert again.study_access.count() == end.study_access.count()


def test_metadata_is_parsed_once_for_all_nights(spark, monkeypatch):
    t, parsed, lines_of = Tables(spark, os.path.join(data_root(), "sf0.001")), [], access.lines_of
    texts = verified_texts(t.blobs, t.version_files)
    want = sorted(map(tuple, access.study_meta_files(t.version_files, t.blobs).collect()))
    monkeypatch.setattr(access, "lines_of", lambda contents: parsed.append(1) or lines_of(contents))
    for _ in range(2):
        assert sorted(map(tuple, access.study_meta_files(t.version_files, texts).collect())) == want != []
    assert len(parsed) == 1
