"""Streaming jobs over a folder of tables: the listing and blob tables are read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.session import run_folder
from studyflow.sources.tables import Catalog, Tables
from studyflow.streaming import jobs
from studyflow.streaming.sources import blob_stream, listing_stream


def incremental_catalog_sync(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Apply every listing snapshot in order as a stream; summarise the final catalog."""
    out = out or run_folder(spark, "incremental-sync")
    t = Tables(spark, root)
    initial = Catalog.read(spark, root)
    tracker = jobs.incremental_catalog_sync(listing_stream(spark, root, max_files), t.blobs,
                                            initial, f"{out}/state", f"{out}/checkpoint")
    return jobs.sync_outcome(initial, tracker.catalog())


def streaming_new_versions(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    out = out or run_folder(spark, "new-versions-stream")
    t = Tables(spark, root)
    return jobs.streaming_new_versions(listing_stream(spark, root, max_files), t.orgs,
                                       t.studies, t.study_versions, f"{out}/emitted", f"{out}/checkpoint")


def streaming_blob_verify(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    out = out or run_folder(spark, "blob-verify-stream")
    return jobs.streaming_blob_verify(blob_stream(spark, root, max_files), out, f"{out}/checkpoint")


def streaming_listing_dedup(spark: SparkSession, root: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    out = out or run_folder(spark, "listing-dedup-stream")
    return jobs.streaming_listing_dedup(listing_stream(spark, root, max_files), out,
                                        f"{out}/checkpoint")


def _sql():
    from studyflow.plans.listing import STUDY_FINGERPRINTS_SQL, STUDY_ROWS_SQL
    new_fp = f"""
WITH fp AS ({STUDY_FINGERPRINTS_SQL}),
seen AS (SELECT o.org_name, s.study_name, v.aggregate_hash AS fingerprint
         FROM study_versions v JOIN studies s ON s.id = v.study_id JOIN orgs o ON o.id = s.org_id)
SELECT org_name, study_name, fingerprint, min(snapshot_id) AS first_snapshot
FROM fp ANTI JOIN seen USING (org_name, study_name, fingerprint)
GROUP BY ALL
"""
    incremental = f"""
WITH p AS ({STUDY_ROWS_SQL}),
ro AS (SELECT org_name, min(id) AS org_id FROM orgs GROUP BY org_name),
k AS (SELECT s.id AS study_id, ro.org_name, s.study_name, s.available FROM studies s JOIN ro ON ro.org_id = s.org_id),
nf AS ({new_fp}),
created AS (SELECT org_name, study_name, count(*) AS n, arg_max(fingerprint, first_snapshot) AS last_fp
            FROM nf GROUP BY ALL),
allst AS (SELECT org_name, study_name FROM k UNION SELECT DISTINCT org_name, study_name FROM p),
lo AS (SELECT org_name, max(snapshot_id) AS j FROM p GROUP BY org_name)
SELECT a.org_name, a.study_name,
       CASE WHEN lo.j IS NOT NULL
            THEN EXISTS (SELECT 1 FROM p WHERE p.snapshot_id = lo.j AND p.org_name = a.org_name
                                         AND p.study_name = a.study_name)
            ELSE k.available END AS available,
       coalesce(c.n, 0) AS versions_created,
       coalesce(c.last_fp, (SELECT arg_max(aggregate_hash, id) FROM study_versions v WHERE v.study_id = k.study_id))
         AS newest_hash
FROM allst a LEFT JOIN k USING (org_name, study_name) LEFT JOIN created c USING (org_name, study_name)
LEFT JOIN lo USING (org_name)
"""
    return new_fp, incremental


STREAMING_NEW_VERSIONS_SQL, INCREMENTAL_CATALOG_SYNC_SQL = _sql()

STREAMING_BLOB_VERIFY_SQL = """
SELECT content_hash, count(*) AS copies,
       min(fetched_at) FILTER (WHERE CASE WHEN octet_length(content) = 0 THEN sha256('')
                                          ELSE sha256(unhex(sha256(content))) END = content_hash) AS first_good_at,
       CASE WHEN bool_or(CASE WHEN octet_length(content) = 0 THEN sha256('')
                              ELSE sha256(unhex(sha256(content))) END = content_hash) THEN 'good' ELSE 'corrupt' END
         AS status
FROM blobs GROUP BY content_hash
"""

STREAMING_LISTING_DEDUP_SQL = """
SELECT snapshot_id, remote_path, content_hash, server_modified, min(listed_at) AS listed_at, count(*) AS copies
FROM listing_snapshots GROUP BY ALL
"""
