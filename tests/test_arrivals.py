"""Tables kept as folders, pages that arrive late, and small rules, on made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from studyflow import schemas
from studyflow.functions.labels import format_epoch
from studyflow.operators import grants, ids, users
from studyflow.plans import streams
from studyflow.session import run_folder
from studyflow.sources.blobs import store_blobs
from studyflow.sources.roster import read_roster


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_root(spark):
    """The smallest tables, with listing and blobs as folders of three files, snapshots spread over all."""
    source, root = os.path.join(data_root(), "sf0.001"), run_folder(spark, "split-tables")
    for name in schemas.TABLES:
        if os.path.exists(f"{source}/{name}.parquet"):
            table = spark.read.parquet(f"{source}/{name}.parquet")
            if name in ("listing_snapshots", "blobs"):
                table = table.repartition(3)
            table.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", [streams.streaming_listing_dedup, streams.streaming_blob_verify,
                                   streams.streaming_new_versions], ids=lambda q: q.__name__)
def test_folder_tables_and_late_pages(spark, split_root, query):
    want = sorted_rows(query(spark, os.path.join(data_root(), "sf0.001")))
    assert want
    assert sorted_rows(query(spark, split_root, max_files=2)) == want


def test_the_catalog_takes_late_pages_into_their_snapshot(spark, split_root):
    whole, late = run_folder(spark, "whole-listing"), run_folder(spark, "late-listing")
    for name in ("blobs", "orgs", "studies", "study_versions", "version_files", "validation_runs", "import_runs",
                 "study_access"):
        for root in (whole, late):
            spark.read.parquet(f"{split_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    pages = spark.read.parquet(f"{split_root}/listing_snapshots.parquet").where("snapshot_id <= 2")
    pages.coalesce(1).write.parquet(f"{whole}/listing_snapshots.parquet")
    pages.repartition(2).write.parquet(f"{late}/listing_snapshots.parquet")
    assert sorted_rows(streams.incremental_catalog_sync(spark, late, max_files=1).select(
        "org_name", "study_name", "available", "newest_hash")) == sorted_rows(
        streams.incremental_catalog_sync(spark, whole).select("org_name", "study_name", "available", "newest_hash"))


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        streams.streaming_listing_dedup(spark, run_folder(spark, "nothing"))


def test_an_empty_blob_store(spark):
    assert store_blobs(spark.createDataFrame([], schemas.BLOBS), run_folder(spark, "no-blobs")).count() == 0


def test_times_do_not_pass_through_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 UTC on a day when New York clocks skip from 2:00 to 3:00.
        assert spark.range(1).select(format_epoch(F.lit(1615689000))).first()[0] == "14 Mar 2021 2:30:0"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_doubled_quotes_in_a_roster(spark, tmp_path):
    (tmp_path / "roster.csv").write_text('name,email\n"Lee ""Bo"" Li",a@example.org\n')
    assert read_roster(spark, str(tmp_path / "roster.csv")).first()["name"] == 'Lee "Bo" Li'


def test_a_backslash_in_an_identifier(spark):
    want = spark.createDataFrame([("a@example.org", "x\\y", "portal:X\\Y"), ("a@example.org", "x\\", "portal:X\\")],
                                 "email string, identifier string, authority string")
    held = spark.createDataFrame([("a@example.org", "portal:X\\Y_2")], "email string, authority string")
    assert grants.missing_grants_substring(want, held).count() == 0


def test_positions_are_consecutive_over_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = ids.ordinal(rows, [F.col("k")]).collect()
    assert all(r["position"] == r["k"] + 1 for r in got) and len(got) == 5000
    assert users.public_grants(spark.createDataFrame([("a@example.org", True)], "email string, enabled boolean"),
                               spark.createDataFrame([("s",)], "cancer_study_identifier string"),
                               spark.createDataFrame([], "email string, authority string")).count() == 1
