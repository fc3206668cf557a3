"""Validation, import with fallback, materialization and retraction."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from studyflow.session import run_folder


def naive_fallback(rows):
    """The plain loop: choose the newest eligible candidate, load it, repeat."""
    by_study = {}
    for r in rows:
        by_study.setdefault(r["study_id"], []).append(r)
    attempts = []
    for study, versions in by_study.items():
        state = {v["id"]: dict(v) for v in versions}
        first = True
        n = 0
        while True:
            eligible = sorted((v for v in state.values() if v["loads"] is not False), key=lambda v: -v["id"])
            if not eligible:
                break
            top = eligible[0]
            if top["loaded"] is True and (first or top.get("done")):
                break
            first = False
            n += 1
            if n == 1:
                for v in state.values():
                    if v["loaded"] is not None:
                        v["loaded"] = False
            ok = top["ok"]
            top["loads"] = ok
            attempts.append((study, top["id"], n, ok))
            if ok:
                for v in state.values():
                    v["loaded"] = False
                top["loaded"] = True
                top["done"] = True
                break
            top["loaded"] = False
    return sorted(attempts)


def test_fallback_equals_naive_loop(spark):
    from studyflow.operators.versions import resolve_fallback

    # Small invented versions: id, study, loaded flag and loader outcome, with odd cases
    # (already loaded newest, all failing, loaded older version reached by fallback).
    data = [
        (1, 1, None, True), (2, 1, None, False), (3, 1, None, False),
        (4, 2, True, True), (5, 2, None, True),
        (6, 3, True, False),
        (7, 4, None, False), (8, 4, False, False),
        (9, 5, True, True), (10, 5, None, False), (11, 5, None, False),
    ]
    df = spark.createDataFrame(data, "id bigint, study_id bigint, currently_loaded boolean, ok boolean")
    got = sorted((r.study_id, r.study_version_id, r.attempt_no, r.success)
                 for r in resolve_fallback(df, F.col("ok")).collect())
    rows = [{"id": i, "study_id": s, "loaded": l, "ok": o, "loads": None} for i, s, l, o in data]
    assert got == naive_fallback(rows)


def test_publish_cycle_invariants(spark):
    from studyflow.plans import cycles

    root = os.path.join(data_root(), "sf0.01")
    out = run_folder(spark, "publish-test")
    status = cycles.publish_cycle(spark, root, out, time_added=1700000000)
    final = spark.read.parquet(f"{out}/resync/catalog/study_versions.parquet")
    assert final.filter("currently_loaded").groupBy("study_id").count().filter("count > 1").count() == 0
    assert status.count() == status.select("study_id").distinct().count()
    validated = spark.read.parquet(f"{out}/validate/study_versions.parquet")
    start = spark.read.parquet(f"{root}/study_versions.parquet")
    studies = spark.read.parquet(f"{root}/studies.parquet").select(F.col("id").alias("study_id"))
    pending_before = start.join(studies, "study_id", "left_semi").filter(F.col("passes_validation").isNull()).count()
    pending_after = validated.join(studies, "study_id", "left_semi").filter(F.col("passes_validation").isNull()).count()
    assert pending_before > 0 and pending_after == 0
    # The resync sees the same listing as the first sync, so it adds no version.
    imported = spark.read.parquet(f"{out}/import/study_versions.parquet")
    assert final.count() == imported.count()
    assert final.select("id").distinct().count() == final.count()
