"""A new catalog from the inventory reports of another store.

All reports are taken in at once: each fingerprint of a study makes a version with the first report that shows it, so
that the number of jobs does not depend on the number of reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.operators.catalog import STUDY, modified_text
from studyflow.operators.ids import ordinal
from studyflow.operators.snapshots import snapshot_fingerprints
from studyflow.session import run_folder, stored
from studyflow.sources.listing import adapt_listing, rejected_rows, study_rows

#: What the reports of a store hold, by the names their columns have there.
REPORT_COLUMNS = {"report": "report", "bucket": "bucket", "key": "object_key", "checksum": "etag", "modified": "last_modified"}


def build_catalog(inventory: DataFrame, columns: dict[str, str] = REPORT_COLUMNS, out: str | None = None) -> DataFrame:
    """Catalog the objects of all reports: buckets are orgs, the first folder of a key is the study.

    ``columns`` names the inventory's columns. Checksums may be of any kind that differs when contents do; quotes around
    them do not count. Objects that belong to no study are written to ``<out>/rejects``, the catalog's orgs, studies,
    study_versions and version_files beside them. Returns one row per study: whether the last report of its bucket has it,
    how many different contents it has had, and the fingerprint that came last."""
    out = out or run_folder(inventory.sparkSession, "inventory")
    col = {name: F.col(column) for name, column in columns.items()}
    raw = adapt_listing(inventory, {
        "snapshot_id": col["report"], "content_hash": F.btrim(col["checksum"], F.lit('"')), "server_modified": col["modified"],
        "remote_path": F.concat(F.lit("/"), F.coalesce(col["bucket"], F.lit("")), F.lit("/"), F.coalesce(col["key"], F.lit("")))})
    rejected_rows(raw).write.mode("errorifexists").parquet(f"{out}/rejects")

    prints = stored(snapshot_fingerprints(raw).select("snapshot_id", *STUDY, "fingerprint"), "inventory-prints")
    versions = prints.groupBy(*STUDY, "fingerprint").agg(F.min("snapshot_id").alias("first"))
    last = prints.groupBy("org_name").agg(F.min("snapshot_id").alias("org_first"), F.max("snapshot_id").alias("org_last"))
    studies = (prints.groupBy(*STUDY).agg(F.min("snapshot_id").alias("first"), F.max("snapshot_id").alias("last"))
               .join(last, "org_name").withColumn("available", F.col("last") == F.col("org_last")))

    # Ids ascend with the report that first shows a row, as if the reports had come one by one.
    orgs = ordinal(last, [F.col("org_first"), F.col("org_name")], "id").select("id", "org_name")
    numbered = (ordinal(studies.select(*STUDY, "first", "available"), [F.col("first"), *map(F.col, STUDY)], "id")
                .join(orgs.withColumnRenamed("id", "org_id"), "org_name"))
    known = ordinal(versions, [F.col("first"), *map(F.col, STUDY)], "study_version_id")
    no = F.lit(None).cast("boolean")
    files = (study_rows(raw).join(known.select(F.col("first").alias("snapshot_id"), *STUDY, "study_version_id"),
                                  ["snapshot_id", *STUDY])
             .groupBy("study_version_id", "content_hash", "file_path")
             .agg(modified_text(F.max("server_modified")).alias("file_modified_date")))
    tables = {
        "orgs": orgs, "studies": numbered.select("id", "org_id", "study_name", "available"),
        "study_versions": known.join(numbered.select(*STUDY, F.col("id").alias("study_id")), STUDY).select(
            F.col("study_version_id").alias("id"), "study_id", F.col("fingerprint").alias("aggregate_hash"),
            no.alias("passes_validation"), no.alias("loads_successfully"), no.alias("currently_loaded")),
        "version_files": files}
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    seen = versions.groupBy(*STUDY).agg(F.count(F.lit(1)).alias("versions"), F.max_by("fingerprint", "first").alias("newest_hash"))
    return studies.join(seen, STUDY).select(*STUDY, "available", "versions", "newest_hash")
