"""Listing jobs: splitting, rejects, folder filters, fingerprints and snapshot analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.paths import org_of, study_of
from studyflow.operators import snapshots
from studyflow.sources import listing
from studyflow.sources.tables import Tables


def split_listing(spark: SparkSession, root: str) -> DataFrame:
    return listing.split_listing(Tables(spark, root).listing_snapshots)


def rejected_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return listing.rejected_rows(Tables(spark, root).listing_snapshots)


def allowed_folder_listing(spark: SparkSession, root: str) -> DataFrame:
    """Rows under the configured folders; here the configuration is the known org names."""
    t = Tables(spark, root)
    return listing.allowed_folders(t.listing_snapshots, t.orgs, "org_name")


def distinct_blobs(spark: SparkSession, root: str) -> DataFrame:
    """One remote path per hash of the newest listing, rejected rows included."""
    rows = listing.newest(Tables(spark, root).listing_snapshots)
    return (rows.groupBy("content_hash")
            .agg(F.max("remote_path").alias("remote_path"),
                 F.count_distinct("remote_path").alias("paths"),
                 F.count_distinct(org_of("remote_path"), study_of("remote_path")).alias("studies")))


def study_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_fingerprints(Tables(spark, root).listing_snapshots)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_changes(Tables(spark, root).listing_snapshots)


def file_change_log(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.file_change_log(Tables(spark, root).listing_snapshots)


def availability_timeline(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.availability_timeline(Tables(spark, root).listing_snapshots)


def version_churn(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.version_churn(Tables(spark, root).listing_snapshots)


def storage_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.storage_dedup_report(Tables(spark, root).listing_snapshots)


def shared_content(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.shared_content(Tables(spark, root).listing_snapshots)


def late_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.late_listing_rows(Tables(spark, root).listing_snapshots)


def modified_only_changes(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.modified_only_changes(Tables(spark, root).listing_snapshots)


def top_studies_by_files(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.top_studies_by_files(Tables(spark, root).listing_snapshots)


def path_hash_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.path_hash_conflicts(Tables(spark, root).listing_snapshots)


def case_conflicting_paths(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.case_conflicting_paths(Tables(spark, root).listing_snapshots)


def approx_distinct_blobs(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.approx_distinct_blobs(Tables(spark, root).listing_snapshots)


def approx_file_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.approx_file_size_quantiles(Tables(spark, root).listing_snapshots)


# Listing rows split into org, study and relative path (DuckDB lists are 1-based, and
# element 1 is the empty text before the leading slash).
PARSED_LISTING_SQL = """
SELECT l.*, seg[2] AS org_name, seg[3] AS study_name, array_to_string(seg[4:], '/') AS file_path
FROM (SELECT *, string_split(remote_path, '/') AS seg FROM listing_snapshots) l
"""

STUDY_ROWS_SQL = f"""
SELECT * FROM ({PARSED_LISTING_SQL}) p
WHERE coalesce(org_name, '') <> '' AND coalesce(study_name, '') <> '' AND coalesce(file_path, '') <> ''
"""

NEWEST_STUDY_ROWS_SQL = f"""
SELECT * FROM ({STUDY_ROWS_SQL}) s WHERE snapshot_id = (SELECT max(snapshot_id) FROM listing_snapshots)
"""

SPLIT_LISTING_SQL = f"""
SELECT snapshot_id, org_name, study_name, file_path, content_hash, max(server_modified) AS modified,
       regexp_extract(file_path, '[^/]*$') = 'access.txt' AS is_access
FROM ({STUDY_ROWS_SQL}) s GROUP BY ALL
"""

REJECTED_LISTING_ROWS_SQL = f"""
SELECT snapshot_id, remote_path, content_hash, count(*) AS copies,
       CASE WHEN coalesce(org_name, '') <> '' AND coalesce(study_name, '') <> '' THEN 'no_study_path'
            ELSE 'malformed' END AS reason
FROM ({PARSED_LISTING_SQL}) p
WHERE NOT (coalesce(org_name, '') <> '' AND coalesce(study_name, '') <> '' AND coalesce(file_path, '') <> '')
GROUP BY ALL
"""

ALLOWED_FOLDER_LISTING_SQL = f"""
SELECT snapshot_id, listed_at, remote_path, content_hash, server_modified, size_bytes
FROM ({PARSED_LISTING_SQL}) p WHERE org_name IN (SELECT org_name FROM orgs)
"""

DISTINCT_BLOBS_SQL = f"""
SELECT content_hash, max(remote_path) AS remote_path, count(DISTINCT remote_path) AS paths,
       count(DISTINCT (org_name, study_name)) AS studies
FROM ({PARSED_LISTING_SQL}) p WHERE snapshot_id = (SELECT max(snapshot_id) FROM listing_snapshots)
GROUP BY content_hash
"""

# Byte-order sort of path||hash strings, hashed without separators.
STUDY_FINGERPRINTS_SQL = f"""
WITH d AS (SELECT DISTINCT snapshot_id, org_name, study_name, file_path, content_hash FROM ({STUDY_ROWS_SQL}) s)
SELECT snapshot_id, org_name, study_name,
       sha256(coalesce(string_agg(CASE WHEN regexp_extract(file_path, '[^/]*$') <> 'access.txt'
                                       THEN file_path || content_hash END, ''
                                  ORDER BY CASE WHEN regexp_extract(file_path, '[^/]*$') <> 'access.txt'
                                                THEN file_path || content_hash END), '')) AS fingerprint,
       count(CASE WHEN regexp_extract(file_path, '[^/]*$') <> 'access.txt' THEN 1 END) AS files
FROM d GROUP BY ALL
"""

_FILE_STATES_SQL = f"""
SELECT snapshot_id, org_name, study_name, file_path, list_sort(list_distinct(list(content_hash))) AS hashes,
       max(content_hash) AS top_hash, max(server_modified) AS modified
FROM ({STUDY_ROWS_SQL}) s GROUP BY ALL
"""

_PAIRED_SQL = f"""
WITH st AS ({_FILE_STATES_SQL}),
pv AS (SELECT snapshot_id + 1 AS snapshot_id, org_name, study_name, file_path, hashes AS prev_hashes,
              top_hash AS prev_top, modified AS prev_modified FROM st)
SELECT coalesce(st.snapshot_id, pv.snapshot_id) AS snapshot_id, coalesce(st.org_name, pv.org_name) AS org_name,
       coalesce(st.study_name, pv.study_name) AS study_name, coalesce(st.file_path, pv.file_path) AS file_path,
       st.hashes, st.top_hash, st.modified, pv.prev_hashes, pv.prev_top, pv.prev_modified
FROM st FULL OUTER JOIN pv USING (snapshot_id, org_name, study_name, file_path)
WHERE coalesce(st.snapshot_id, pv.snapshot_id) BETWEEN (SELECT min(snapshot_id) FROM listing_snapshots)
      AND (SELECT max(snapshot_id) FROM listing_snapshots)
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT snapshot_id, org_name, study_name,
       count(*) FILTER (WHERE hashes IS NOT NULL AND prev_hashes IS NULL) AS added,
       count(*) FILTER (WHERE hashes IS NULL AND prev_hashes IS NOT NULL) AS removed,
       count(*) FILTER (WHERE hashes IS NOT NULL AND prev_hashes IS NOT NULL AND hashes <> prev_hashes) AS changed,
       count(*) FILTER (WHERE hashes IS NOT NULL AND prev_hashes IS NOT NULL AND hashes = prev_hashes) AS unchanged
FROM ({_PAIRED_SQL}) p WHERE snapshot_id > (SELECT min(snapshot_id) FROM listing_snapshots)
GROUP BY ALL
"""

FILE_CHANGE_LOG_SQL = f"""
SELECT * FROM (
  SELECT snapshot_id, org_name, study_name, file_path,
         CASE WHEN hashes IS NOT NULL AND prev_hashes IS NULL THEN 'added'
              WHEN hashes IS NULL AND prev_hashes IS NOT NULL THEN 'removed'
              WHEN hashes <> prev_hashes THEN 'changed' END AS event,
         prev_top AS old_hash, top_hash AS new_hash
  FROM ({_PAIRED_SQL}) p) e
WHERE event IS NOT NULL
"""

MODIFIED_ONLY_CHANGES_SQL = f"""
SELECT snapshot_id, org_name, study_name, file_path, prev_modified AS old_modified, modified AS new_modified
FROM ({_PAIRED_SQL}) p WHERE hashes = prev_hashes AND modified <> prev_modified
"""

AVAILABILITY_TIMELINE_SQL = f"""
WITH l AS (SELECT DISTINCT snapshot_id, org_name, study_name FROM ({STUDY_ROWS_SQL}) s),
r AS (SELECT org_name, study_name, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot
      FROM (SELECT *, snapshot_id - row_number() OVER (PARTITION BY org_name, study_name ORDER BY snapshot_id) AS g
            FROM l) x
      GROUP BY org_name, study_name, g)
SELECT org_name, study_name, first_snapshot, last_snapshot, last_snapshot - first_snapshot + 1 AS snapshots,
       first_snapshot > min(first_snapshot) OVER (PARTITION BY org_name, study_name) AS returned
FROM r
"""

VERSION_CHURN_SQL = f"""
WITH fp AS ({STUDY_FINGERPRINTS_SQL}),
m AS (SELECT *, lag(fingerprint) OVER (PARTITION BY org_name, study_name ORDER BY snapshot_id) AS prev,
             min(snapshot_id) OVER (PARTITION BY org_name, study_name, fingerprint) AS first_seen
      FROM fp)
SELECT org_name, study_name, count(*) AS snapshots_listed, count(DISTINCT fingerprint) AS fingerprints,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> fingerprint) AS changes,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> fingerprint AND first_seen < snapshot_id) AS reverts
FROM m GROUP BY ALL
"""

STORAGE_DEDUP_REPORT_SQL = f"""
WITH p AS (SELECT org_name, remote_path, content_hash, max(size_bytes) AS size
           FROM ({NEWEST_STUDY_ROWS_SQL}) s GROUP BY ALL),
oh AS (SELECT org_name, content_hash, max(size) AS size FROM p GROUP BY ALL),
sp AS (SELECT content_hash, count(*) AS n FROM oh GROUP BY ALL)
SELECT f.org_name, f.files, f.listed_bytes, h.distinct_hashes, h.distinct_bytes, h.shared_hashes
FROM (SELECT org_name, count(*) AS files, CAST(sum(size) AS BIGINT) AS listed_bytes FROM p GROUP BY ALL) f
JOIN (SELECT org_name, count(*) AS distinct_hashes, CAST(sum(size) AS BIGINT) AS distinct_bytes,
             count(*) FILTER (WHERE n >= 2) AS shared_hashes
      FROM oh JOIN sp USING (content_hash) GROUP BY ALL) h USING (org_name)
"""

SHARED_CONTENT_SQL = f"""
SELECT content_hash, count(DISTINCT (org_name, study_name)) AS studies, count(DISTINCT org_name) AS orgs,
       count(DISTINCT remote_path) AS paths, max(size_bytes) AS size_bytes, min(remote_path) AS example_path
FROM ({NEWEST_STUDY_ROWS_SQL}) s GROUP BY content_hash HAVING count(DISTINCT (org_name, study_name)) >= 2
"""

LATE_LISTING_ROWS_SQL = """
WITH st AS (SELECT snapshot_id, min(listed_at) AS s FROM listing_snapshots GROUP BY ALL)
SELECT l.snapshot_id, count(*) AS rows,
       count(*) FILTER (WHERE n.s IS NOT NULL AND l.listed_at >= n.s) AS late_rows,
       max(CASE WHEN n.s IS NOT NULL AND l.listed_at >= n.s
                THEN CAST(floor((epoch_us(l.listed_at) - epoch_us(n.s)) / 1000000) AS BIGINT) END)
         AS max_delay_seconds
FROM listing_snapshots l LEFT JOIN st n ON n.snapshot_id = l.snapshot_id + 1
GROUP BY l.snapshot_id
"""

TOP_STUDIES_BY_FILES_SQL = f"""
WITH pp AS (SELECT org_name, study_name, file_path, max(size_bytes) AS size FROM ({NEWEST_STUDY_ROWS_SQL}) s
            GROUP BY ALL),
ps AS (SELECT org_name, study_name, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes FROM pp GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY files DESC, org_name, study_name) AS INT) AS rank,
       org_name, study_name, files, bytes
FROM ps ORDER BY files DESC, org_name, study_name LIMIT 20
"""

PATH_HASH_CONFLICTS_SQL = """
SELECT snapshot_id, remote_path, list_sort(list_distinct(list(content_hash))) AS hashes,
       max(server_modified) AS latest_modified
FROM listing_snapshots GROUP BY ALL HAVING count(DISTINCT content_hash) >= 2
"""

CASE_CONFLICTING_PATHS_SQL = """
WITH p AS (SELECT DISTINCT snapshot_id, remote_path FROM listing_snapshots),
f AS (SELECT snapshot_id, remote_path, nfc_normalize(remote_path) AS nfc, lower(remote_path) AS low,
             lower(nfc_normalize(remote_path)) AS folded FROM p)
SELECT snapshot_id, folded AS folded_path, count(*) AS variants,
       CASE WHEN count(DISTINCT nfc) = 1 THEN 'case' WHEN count(DISTINCT low) = 1 THEN 'unicode'
            ELSE 'both' END AS kind
FROM f GROUP BY snapshot_id, folded HAVING count(*) >= 2
"""


def version_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots in which each catalog version's content was listed."""
    t = Tables(spark, root)
    return snapshots.version_first_seen(t.listing_snapshots, t.orgs, t.studies, t.study_versions)


VERSION_FIRST_SEEN_SQL = f"""
WITH fp AS ({STUDY_FINGERPRINTS_SQL}),
nm AS (SELECT s.id AS study_id, o.org_name, s.study_name FROM studies s JOIN orgs o ON o.id = s.org_id)
SELECT v.id AS study_version_id, v.study_id, min(fp.snapshot_id) AS first_snapshot,
       max(fp.snapshot_id) AS last_snapshot, count(fp.snapshot_id) AS snapshots
FROM study_versions v LEFT JOIN nm ON nm.study_id = v.study_id
LEFT JOIN fp ON fp.org_name = nm.org_name AND fp.study_name = nm.study_name AND fp.fingerprint = v.aggregate_hash
GROUP BY v.id, v.study_id
"""
