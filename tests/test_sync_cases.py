"""Catalog sync over made-up successive listings: versions, availability and rejects."""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import functions as F

from studyflow import schemas
from studyflow.operators import catalog as ops
from studyflow.session import run_folder
from studyflow.sources.tables import Catalog


def block(data: bytes) -> str:
    return hashlib.sha256(hashlib.sha256(data).digest()).hexdigest() if data else hashlib.sha256(b"").hexdigest()


A, B, C = "a" * 64, "b" * 64, "c" * 64
ACCESS = b"a@x.org\n"


def listing(spark, k, files):
    ts = datetime.datetime(2025, 1, k, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(k, ts, path, h, ts, 1) for path, h in files], schemas.LISTING)


def written(spark, result):
    folder = run_folder(spark, "sync-case")
    result.catalog.write(folder)
    return Catalog.read(spark, folder)


def test_sync_sequence(spark):
    empty = Catalog(**{name: spark.createDataFrame([], schemas.TABLES[name])
                       for name in ("orgs", "studies", "study_versions", "version_files", "validation_runs",
                                    "import_runs", "study_access")})
    blobs = spark.createDataFrame([(block(ACCESS), ACCESS, datetime.datetime(2025, 1, 1))], schemas.BLOBS)
    first = [("/o1/s1/a.txt", A), ("/o1/s2/access.txt", block(ACCESS)), ("/o1/s3/b.txt", B),
             ("/o2/t1/c.txt", C), ("/o1/loose.txt", A)]
    r1 = ops.sync(listing(spark, 1, first), blobs, empty)
    assert [tuple(r) for r in r1.rejects.select("remote_path", "reason").collect()] == [("/o1/loose.txt",
                                                                                       "no_study_path")]
    c1 = written(spark, r1)
    s1 = {r.study_name: r for r in r1.summary.collect()}
    assert set(s1) == {"s1", "s2", "s3", "t1"} and all(r.new_version and r.available for r in s1.values())
    assert s1["s2"].newest_hash == hashlib.sha256(b"").hexdigest()
    assert c1.study_access.count() == 1

    second = [("/o1/s1/a.txt", B), ("/o1/s2/access.txt", block(ACCESS))]
    r2 = ops.sync(listing(spark, 2, second), blobs, c1)
    c2 = written(spark, r2)
    s2 = {r.study_name: r for r in r2.summary.collect()}
    assert s2["s1"].new_version and s2["s1"].newest_hash == hashlib.sha256(("a.txt" + B).encode()).hexdigest()
    assert not s2["s3"].available and not s2["s3"].new_version
    assert s2["t1"].available
    assert not s2["s2"].new_version and c2.study_access.count() == 1

    third = [("/o1/s1/a.txt", A), ("/o1/s2/access.txt", block(ACCESS)), ("/o1/s3/b.txt", B)]
    r3 = ops.sync(listing(spark, 3, third), blobs, c2)
    c3 = written(spark, r3)
    s3 = {r.study_name: r for r in r3.summary.collect()}
    assert not s3["s1"].new_version
    assert s3["s1"].newest_hash == hashlib.sha256(("a.txt" + B).encode()).hexdigest()
    assert s3["s3"].available
    versions = c3.study_versions
    assert versions.count() == 5
    assert versions.select("id").distinct().count() == 5
    assert versions.filter(F.col("passes_validation").isNotNull()).count() == 0
    manifest = c3.version_files.join(versions.select(F.col("id").alias("study_version_id"), "study_id"),
                                     "study_version_id")
    assert manifest.filter(F.col("file_path") == "access.txt").count() == 1
