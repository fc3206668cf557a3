"""The portal's studies and samples after a night of imports."""

from __future__ import annotations

import datetime
import hashlib
import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.operators.portal import load_studies
from studyflow.plans import portal
from studyflow.schemas import TABLES
from studyflow.session import run_folder

NOW = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_portal_matches_its_statement(spark, name):
    root = os.path.join(data_root(), name)
    assert_same(portal.portal_study_load(spark, root), duckdb_frame(root, portal.PORTAL_STUDY_LOAD_SQL))


def block_hash(data: bytes) -> str:
    return hashlib.sha256(hashlib.sha256(data).digest()).hexdigest()


def test_failures_fallbacks_and_shared_identifiers(spark):
    # Made-up studies: "a" fails and falls back, "b" fails for good, "c" is loaded by two studies, "d" is left alone.
    texts, files = {}, []

    def version(number: int, identifier: str, samples: str) -> None:
        for path, text in (("meta_study.txt", f"cancer_study_identifier: {identifier}\ntype_of_cancer: x\nname: v{number}"),
                           ("data_clinical_sample.txt", samples)):
            texts[block_hash(text.encode())] = text.encode()
            files.append((number, block_hash(text.encode()), path, None))

    version(1, "a", "#ID\tAge\nS1\t4\r\nS2\t5\nS1\t6")
    version(2, "a", "S9")
    version(3, "b", "S3")
    version(4, "c", "S4")
    version(5, "c", "S5\n\nS6")
    attempts = [(2, False), (1, True), (3, False), (4, True), (5, True), (6, True)]
    held = [("a", "old", "x", "PUBLIC", NOW), ("b", "old", "x", None, NOW), ("d", "old", "y", "PUBLIC", NOW)]
    studies, samples, loaded = load_studies(
        spark.createDataFrame(attempts, "study_version_id long, success boolean"),
        spark.createDataFrame(files, TABLES["version_files"]),
        spark.createDataFrame([(h, t, NOW) for h, t in texts.items()], TABLES["blobs"]),
        spark.createDataFrame(held, TABLES["cancer_study"]),
        spark.createDataFrame([("a", "S7"), ("b", "S3"), ("d", "S8")], portal.STUDY_SAMPLES), NOW)
    assert sorted((r[0], r[1], r[3]) for r in studies.collect()) == [("a", "v1", None), ("c", "v5", None), ("d", "old", "PUBLIC")]
    assert sorted(map(tuple, samples.collect())) == [("a", "S1"), ("a", "S2"), ("c", "S5"), ("c", "S6"), ("d", "S8")]
    assert sorted(map(tuple, loaded.collect())) == [("a", 1), ("c", 5)]


def test_a_second_load_keeps_the_samples_of_the_first(spark):
    root, out = os.path.join(data_root(), "sf0.001"), run_folder(spark, "load-test")
    first = portal.portal_study_load(spark, root, out)
    then = portal.portal_study_load(spark, root, state=out)
    assert then.where("study_version_id IS NOT NULL").count() < first.where("study_version_id IS NOT NULL").count()
    assert then.select("cancer_study_identifier").distinct().count() == then.count()
