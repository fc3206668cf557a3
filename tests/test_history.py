"""Small made-up cases for moved studies, served versions, data problems, sample references and lookups."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from studyflow.functions.hashing import block_hash
from studyflow.operators import contents, history, lookup
from studyflow.plans.lookup import lookup_catalog
from studyflow.sources.tables import Tables

VERSIONS = "id long, study_id long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_moved_studies(spark):
    listing = [(1, "/o/a/x", "h"), (1, "/o/b/x", "h"), (1, "/o/kept/y", "k"), (1, "/o/bare/access.txt", "e"),
               # Snapshot 2 is missing. Both equal folders are gone; a copy of one that stays is no move.
               (3, "/p/new/x", "h"), (3, "/p/new/access.txt", "e"), (3, "/o/kept/y", "k"), (3, "/p/copy/y", "k"),
               (3, "/p/bare/access.txt", "e"), (4, "/p/NEW/x", "h"), (4, "/o/kept/y", "k")]
    df = spark.createDataFrame(listing, "snapshot_id long, remote_path string, content_hash string").selectExpr(
        "*", "1L AS size_bytes", "timestamp'2024-01-01' AS server_modified", "timestamp'2024-01-01' AS listed_at")
    assert rows(history.moved_studies(df)) == [(3, "p", "new", "o", "a", 2), (4, "p", "NEW", "p", "new", 1)]


def test_serving_periods(spark):
    versions = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], VERSIONS)
    imports = [(1, 1, False, 5), (2, 1, True, 10), (3, 1, True, 20), (4, 2, True, None), (5, 1, False, 40),
               (6, 9, True, 45), (7, 2, True, 50), (8, 3, True, 1)]
    df = spark.createDataFrame(imports, "id long, study_version_id long, success boolean, time_added long")
    assert rows(history.serving_periods(versions, df)) == [
        (2, 7, 1, 10, None, False), (4, 7, 2, None, 40, False), (7, 7, 2, 50, None, True), (8, 8, 3, 1, None, True)]
    assert rows(history.serving_periods(versions, df.limit(0))) == []


def test_open_data_problems(spark):
    versions = spark.createDataFrame([(i, 7) for i in range(1, 6)], VERSIONS)
    old, back = "ERROR: a.txt: line 3: bad: value", "WARNING: b.txt: line 1: odd"
    logs = [(1, 1, f"{old}\n{back}"), (2, 2, old), (3, 3, None), (4, 4, "gone"),
            (5, 4, f"{old}\r\n{old.replace('3', '12')}\r{back}\nERROR: a.txt: line x: no\nINFO: a: line 1: no")]
    df = spark.createDataFrame(logs, "id long, study_version_id long, output string")
    assert rows(history.open_data_problems(versions, df)) == [
        (7, "ERROR", "a.txt", "bad: value", 4, 2, 1), (7, "WARNING", "b.txt", "odd", 4, 1, 4)]


def test_sample_reference_check(spark):
    files = [(1, "data_clinical_sample.txt", "#c\nSAMPLE_ID\tAGE\ns1\t4\n"),
             (1, "data_mutations_extended.txt", "Tumor_Sample_Barcode\tHugo_Symbol\ns1\tG\ns2\tG\ns2\tH\ns3\t\n"),
             (1, "case_lists/all.txt", "name: x\ncase_list_ids: s1\ts4\n#s5\ns4\t s6 \nend: s7\ns8\n"),
             (1, "case_lists/none.txt", "name: x\n"), (1, "case_lists/empty.txt", ""),
             (2, "case_lists/all.txt", "case_list_ids:s9")]  # a version without a clinical file
    df = spark.createDataFrame(files, "study_version_id long, file_path string, text string").selectExpr(
        "*", "cast(text AS binary) AS content").withColumn("content_hash", block_hash("content"))
    blobs = df.selectExpr("content_hash", "content", "timestamp'2024-01-01' AS fetched_at")
    assert rows(contents.sample_reference_check(df.drop("text", "content"), blobs)) == [
        (1, "case_lists/all.txt", "s4", 2), (1, "case_lists/all.txt", "s6", 1), (1, "data_mutations_extended.txt", "s2", 2)]


@pytest.mark.parametrize("few", [1000, 0])
def test_lookup_reads_part_of_the_manifest(monkeypatch, tmp_path, spark, few):
    monkeypatch.setattr(lookup, "FEW", few)
    root, index = os.path.join(data_root(), "odd"), str(tmp_path / "index")
    files = Tables(spark, root).version_files
    lookup.index_manifest(files, index)
    one = files.select("content_hash").limit(1).collect()[0][0]
    wanted = spark.createDataFrame([(one,), (one,), ("none",)], "content_hash string")
    found = lookup_catalog(spark, root, wanted, index)
    assert found.count() == files.filter(files.content_hash == one).count() > 0
    plan = lookup.indexed_files(wanted, index)._jdf.queryExecution().toString()
    assert "PartitionFilters: [prefix" in plan
