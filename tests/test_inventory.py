"""A catalog from all inventory reports at once."""

from __future__ import annotations

from datetime import datetime

from studyflow.plans.inventory import build_catalog
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


def test_reports_make_the_same_catalog_as_one_by_one(spark):
    # Made-up reports: "one" changes, goes back and vanishes; "late" appears in the second; a stray file has no study.
    rows = [(1, "lab", "one/a", '"x"'), (1, "lab", "one/b", '"y"'), (1, "lab", "stray", '"x"'), (1, "lab", None, '"x"'),
            (2, "lab", "one/a", '"z"'), (2, "lab", "late/a", "z"), (2, "lab", "late/a", "z"),
            (3, "lab", "one/a", '"x"'), (3, "lab", "one/b", '"y"'), (3, "hub", "one/a", '"x"'), (4, "lab", "late/a", '"z"')]
    reports = spark.createDataFrame([(*r, datetime(2024, 1, r[0])) for r in rows], "n long, b string, k string, e string, t timestamp")
    out = run_folder(spark, "inventory-test")
    got = build_catalog(reports, {"report": "n", "bucket": "b", "key": "k", "checksum": "e", "modified": "t"}, out)
    assert sorted(r[:4] for r in got.collect()) == [("hub", "one", True, 1), ("lab", "late", True, 1), ("lab", "one", False, 2)]
    t = Tables(spark, out)
    assert sorted(map(tuple, t.orgs.collect())) == [(1, "lab"), (2, "hub")]
    assert sorted(map(tuple, t.studies.collect())) == [(1, 1, "one", False), (2, 1, "late", True), (3, 2, "one", True)]
    assert [r[0] for r in t.study_versions.select("study_id").orderBy("id").collect()] == [1, 2, 1, 3]
    assert t.version_files.count() == 5 and spark.read.parquet(f"{out}/rejects").count() == 2
