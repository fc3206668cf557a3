"""Roster CSV, portal tables, lookups, history order and the Python check harness."""

from __future__ import annotations

from pyspark.sql import functions as F
from studyflow.operators.lookup import lookup
from studyflow.session import run_folder
from studyflow.sources.portal import read_portal_table, write_portal_changes
from studyflow.sources.roster import read_roster, write_roster
from studyflow.sources.tables import Tables


def test_roster_csv_keeps_sheet_order_and_text(spark, tmp_path):
    # A made-up sign-up sheet, with a repeated email and a blank row.
    sheet = tmp_path / "roster.csv"
    sheet.write_text("First Name,Last Name,Email,Approved,Approved in portal\n"
                     "Ann,Lee,a@x.org,Yes,\n"
                     "Bo,,b@x.org,yes,Yes\n"
                     ",,,,\n"
                     "Ann,Li,a@x.org,Yes,\n")
    mapping = {"First Name": "first_name", "Last Name": "last_name", "Email": "email", "Approved": "approved",
               "Approved in portal": "approved_in_portal"}
    roster = read_roster(spark, str(sheet), mapping)
    rows = [tuple(r) for r in roster.orderBy("row_no").collect()]
    assert [r[0] for r in rows] == [2, 3, 4, 5]
    assert rows[0][1:4] == ("Ann", "Lee", "a@x.org") and rows[3][2] == "Li"
    assert all(f.dataType.typeName() == "string" for f in roster.schema.fields if f.name != "row_no")
    out = run_folder(spark, "roster-csv")
    write_roster(roster, f"{out}/sheet", mapping)
    back = read_roster(spark, f"{out}/sheet", mapping)
    assert [tuple(r) for r in back.orderBy("row_no").collect()] == rows


def test_portal_parquet_round_trip(spark, sf001):
    users = read_portal_table(spark, sf001, "authorities")
    assert users.count() > 0
    out = run_folder(spark, "portal")
    write_portal_changes(users.limit(3), users.limit(2), out, "authorities")
    assert spark.read.parquet(f"{out}/authorities_inserts.parquet").count() == 3
    assert spark.read.parquet(f"{out}/authorities_staging.parquet").count() == 2


def test_lookup_filter_and_semi_join(spark, sf001):
    t = Tables(spark, sf001)
    one = t.studies.select("id").first()[0]
    assert lookup(t.studies, {"id": one}).count() == 1
    keys = t.study_versions.select(F.col("study_id").alias("id"))
    expected = t.studies.join(keys.distinct(), "id", "left_semi").count()
    assert lookup(t.studies, keys).count() == expected
    assert lookup(t.studies, {"available": None}).count() == t.studies.filter(F.col("available").isNull()).count()


def test_adapt_listing_maps_an_inventory(spark):
    from studyflow.schemas import LISTING
    from studyflow.sources.listing import adapt_listing, split_listing

    # A made-up store inventory with its own column names.
    inventory = spark.createDataFrame(
        [("/o/s/a.txt", "00" * 32, 5, "2025-01-01 00:00:00"), ("/o/s/access.txt", "11" * 32, 0, None)],
        "key string, etag string, bytes int, changed string")
    listing = adapt_listing(inventory, {"remote_path": "key", "content_hash": "etag", "size_bytes": "bytes",
                                        "server_modified": F.to_timestamp("changed")}, snapshot_id=7)
    assert [(f.name, f.dataType) for f in listing.schema] == [(f.name, f.dataType) for f in LISTING]
    rows = {r.file_path: r for r in split_listing(listing).collect()}
    assert rows["a.txt"].snapshot_id == 7 and not rows["a.txt"].is_access and rows["access.txt"].is_access
