"""Audit jobs over the catalog, blob store and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.operators import audit
from studyflow.sources.tables import Tables


def version_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.version_manifest(t.orgs, t.studies, t.study_versions, t.version_files, t.blobs)


def manifest_blob_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.manifest_blob_gaps(t.version_files, t.blobs)


def version_size_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.version_size_summary(t.version_files, t.blobs)


def orphan_blobs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.orphan_blobs(t.blobs, t.version_files, t.listing_snapshots)


def catalog_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.catalog_orphans(t.orgs, t.studies, t.study_versions, t.version_files, t.validation_runs,
                                 t.import_runs)


def org_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.org_summary(t.orgs, t.studies, t.study_versions, t.validation_runs)


def validation_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.validation_failure_rates(t.orgs, t.studies, t.study_versions, t.validation_runs)


def import_latency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit.import_latency(t.validation_runs, t.import_runs)


# Per hash: good copies and the good size, for contents of at most one 4 MiB block.
BLOB_STATE_SQL = """
SELECT content_hash,
       count(*) FILTER (WHERE CASE WHEN octet_length(content) = 0 THEN sha256('')
                                   ELSE sha256(unhex(sha256(content))) END = content_hash) AS good,
       max(octet_length(content)) FILTER (WHERE CASE WHEN octet_length(content) = 0 THEN sha256('')
                                   ELSE sha256(unhex(sha256(content))) END = content_hash) AS size
FROM blobs GROUP BY content_hash
"""

_MANIFEST_STATE_SQL = f"""
SELECT vf.*, CASE WHEN b.good > 0 THEN 'good' WHEN b.good IS NOT NULL THEN 'corrupt' ELSE 'missing' END AS blob_state,
       CAST(CASE WHEN b.good > 0 THEN b.size END AS BIGINT) AS size_bytes
FROM version_files vf LEFT JOIN ({BLOB_STATE_SQL}) b USING (content_hash)
"""

VERSION_MANIFEST_SQL = f"""
SELECT m.study_version_id, v.study_id, o.org_name, s.study_name, m.file_path, m.content_hash, m.file_modified_date,
       m.blob_state, m.size_bytes
FROM ({_MANIFEST_STATE_SQL}) m JOIN study_versions v ON v.id = m.study_version_id
JOIN studies s ON s.id = v.study_id JOIN orgs o ON o.id = s.org_id
"""

MANIFEST_BLOB_GAPS_SQL = f"""
SELECT study_version_id, file_path, content_hash, blob_state AS state FROM ({_MANIFEST_STATE_SQL}) m
WHERE blob_state <> 'good'
"""

VERSION_SIZE_SUMMARY_SQL = f"""
SELECT study_version_id, count(*) AS files, count(DISTINCT content_hash) AS distinct_blobs,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE blob_state = 'good'), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE blob_state <> 'good') AS unreadable
FROM ({_MANIFEST_STATE_SQL}) m GROUP BY study_version_id
"""

ORPHAN_BLOBS_SQL = """
SELECT content_hash, count(*) AS copies, CAST(sum(octet_length(content)) AS BIGINT) AS bytes,
       max(fetched_at) AS last_fetched
FROM blobs
WHERE content_hash NOT IN (SELECT content_hash FROM version_files)
  AND content_hash NOT IN (SELECT content_hash FROM listing_snapshots)
GROUP BY content_hash
"""

CATALOG_ORPHANS_SQL = """
SELECT 'studies' AS table_name, org_id AS missing_id, count(*) AS rows FROM studies
WHERE org_id NOT IN (SELECT id FROM orgs) GROUP BY ALL
UNION ALL SELECT 'study_versions', study_id, count(*) FROM study_versions
WHERE study_id NOT IN (SELECT id FROM studies) GROUP BY ALL
UNION ALL SELECT 'version_files', study_version_id, count(*) FROM version_files
WHERE study_version_id NOT IN (SELECT id FROM study_versions) GROUP BY ALL
UNION ALL SELECT 'validation_runs', study_version_id, count(*) FROM validation_runs
WHERE study_version_id NOT IN (SELECT id FROM study_versions) GROUP BY ALL
UNION ALL SELECT 'import_runs', study_version_id, count(*) FROM import_runs
WHERE study_version_id NOT IN (SELECT id FROM study_versions) GROUP BY ALL
"""

ORG_SUMMARY_SQL = """
SELECT o.id AS org_id, o.org_name,
  (SELECT count(*) FROM studies s WHERE s.org_id = o.id) AS studies,
  (SELECT count(*) FROM studies s WHERE s.org_id = o.id AND s.available) AS available_studies,
  (SELECT count(*) FROM studies s WHERE s.org_id = o.id
     AND EXISTS (SELECT 1 FROM study_versions v WHERE v.study_id = s.id AND v.currently_loaded)) AS loaded_studies,
  (SELECT count(*) FROM study_versions v JOIN studies s ON s.id = v.study_id WHERE s.org_id = o.id) AS versions,
  (SELECT count(*) FROM study_versions v JOIN studies s ON s.id = v.study_id
     WHERE s.org_id = o.id AND v.passes_validation IS NULL) AS pending_validation,
  (SELECT count(*) FROM study_versions v JOIN studies s ON s.id = v.study_id
     WHERE s.org_id = o.id AND v.loads_successfully = false) AS failed_loads,
  (SELECT count(*) FROM validation_runs r JOIN study_versions v ON v.id = r.study_version_id
     JOIN studies s ON s.id = v.study_id WHERE s.org_id = o.id) AS validation_runs
FROM orgs o
"""

VALIDATION_FAILURE_RATES_SQL = """
SELECT o.org_name, CAST(date_trunc('month', make_timestamp(r.time_added * 1000000)) AS DATE) AS month,
       count(*) AS runs, count(*) FILTER (WHERE NOT coalesce(r.status_code IN (0, 3), false)) AS failures,
       count(*) FILTER (WHERE r.status_code = 3) AS warnings,
       count(*) FILTER (WHERE NOT coalesce(r.status_code IN (0, 3), false)) / count(*) AS failure_rate
FROM validation_runs r JOIN study_versions v ON v.id = r.study_version_id
JOIN studies s ON s.id = v.study_id JOIN orgs o ON o.id = s.org_id
GROUP BY ALL
"""

IMPORT_LATENCY_SQL = """
WITH fv AS (SELECT study_version_id, min(time_added) AS first_validation FROM validation_runs
            WHERE time_added IS NOT NULL GROUP BY ALL),
fl AS (SELECT study_version_id, min(time_added) AS first_load, arg_min(id, (time_added, id)) AS first_id
       FROM import_runs WHERE time_added IS NOT NULL AND success GROUP BY ALL)
SELECT fv.study_version_id, fv.first_validation, fl.first_load, fl.first_load - fv.first_validation AS latency_seconds,
       (SELECT count(*) FROM import_runs i WHERE i.study_version_id = fv.study_version_id
          AND i.time_added IS NOT NULL AND i.id < fl.first_id) AS attempts_before
FROM fv JOIN fl USING (study_version_id)
"""
