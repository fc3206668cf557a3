"""Catalog jobs: new orgs, studies and versions from the newest listing, blob checks and
the whole catalog sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import catalog as ops
from studyflow.operators.ids import assign_ids
from studyflow.operators.reports import export_json, study_status, version_history
from studyflow.plans.access import ACCESS_HISTORY_SQL
from studyflow.session import run_folder, stored, together
from studyflow.sources import blobs as blob_ops
from studyflow.sources.listing import newest, study_rows
from studyflow.sources.tables import Catalog, Tables


def _newest_rows(t: Tables) -> DataFrame:
    return study_rows(newest(t.listing_snapshots))


def new_orgs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unknown top-level folders of the newest listing; appended to orgs with new ids."""
    t = Tables(spark, root)
    found = ops.new_orgs(_newest_rows(t), t.orgs)
    out = out or run_folder(spark, "orgs")
    ids = assign_ids(found.select("org_name"), t.orgs, [F.col("org_name")])
    t.orgs.unionByName(ids.select("id", "org_name")).write.mode("errorifexists").parquet(f"{out}/orgs.parquet")
    return found


def new_studies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unknown study folders of the newest listing; appended to studies as available."""
    t = Tables(spark, root)
    found = ops.new_studies(_newest_rows(t), t.orgs, t.studies)
    out = out or run_folder(spark, "studies")
    # Studies of new orgs need their org's id, so the next orgs are written too.
    unknown = found.select("org_name").distinct().join(t.orgs, "org_name", "left_anti")
    (t.orgs.unionByName(assign_ids(unknown, t.orgs, [F.col("org_name")]).select("id", "org_name"))
     .write.mode("errorifexists").parquet(f"{out}/orgs.parquet"))
    orgs = spark.read.schema(t.orgs.schema).parquet(f"{out}/orgs.parquet")
    org_ids = orgs.groupBy("org_name").agg(F.min("id").alias("org_id"))
    placed = found.join(org_ids, "org_name")
    ids = assign_ids(placed, t.studies, [F.col("org_name"), F.col("study_name")])
    (t.studies.unionByName(ids.select("id", "org_id", "study_name", F.lit(True).alias("available")))
     .write.mode("errorifexists").parquet(f"{out}/studies.parquet"))
    return found


def study_availability(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.study_availability(_newest_rows(t), t.orgs, t.studies)


def _register_versions(t: Tables, rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """The new versions of a listing, and the same with their ids; writes the next orgs, studies
    and study_versions, so that versions of new studies have a study to belong to."""
    found = stored(ops.new_versions(rows, t.orgs, t.studies, t.study_versions), "new-versions")
    orgs, studies = ops.register_studies(rows, t.orgs, t.studies)
    orgs.write.mode("errorifexists").parquet(f"{out}/orgs.parquet")
    studies.write.mode("errorifexists").parquet(f"{out}/studies.parquet")
    written = Tables(t.spark, out)
    named = (ops.known_studies(written.orgs, written.studies)
             .groupBy(*ops.STUDY).agg(F.min("study_id").alias("study_id")))
    ids = assign_ids(found.join(named, ops.STUDY), t.study_versions, [F.col("study_id")])
    null = F.lit(None).cast("boolean")
    (t.study_versions.unionByName(ids.select("id", "study_id", "aggregate_hash", null.alias("passes_validation"),
                                             null.alias("loads_successfully"), null.alias("currently_loaded")))
     .write.mode("errorifexists").parquet(f"{out}/study_versions.parquet"))
    return found, ids


def new_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """New versions of the newest listing; appended to study_versions with new ids and
    NULL flags."""
    t = Tables(spark, root)
    return _register_versions(t, _newest_rows(t), out or run_folder(spark, "versions"))[0]


def new_version_manifests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files of every new version; appended to version_files keyed by (version, path)."""
    t = Tables(spark, root)
    rows = _newest_rows(t)
    out = out or run_folder(spark, "manifests")
    found, ids = _register_versions(t, rows, out)
    manifests = stored(ops.new_version_manifests(rows, found), "new-manifests")
    appended = (manifests.join(ids.select(F.col("id").alias("study_version_id"), *ops.STUDY), ops.STUDY)
                .select("study_version_id", "content_hash", "file_path",
                        ops.modified_text("file_modified").alias("file_modified_date")))
    t.version_files.unionByName(appended).write.mode("errorifexists").parquet(f"{out}/version_files.parquet")
    return manifests


def study_access_table(spark: SparkSession, root: str, out: str | None = None,
                       state: str | list[str] | None = None) -> DataFrame:
    """Record the newest listing's valid access lists, and tell which list of each study is in force.

    A study's highest id is its list in force, so deleting a list or going back to an older one
    changes nothing. Writes the next orgs, studies and study_access."""
    t = Tables(spark, root, state=state)
    rows = _newest_rows(t)
    out = out or run_folder(spark, "study-access")
    orgs, studies = ops.register_studies(rows, t.orgs, t.studies)
    orgs.write.mode("errorifexists").parquet(f"{out}/orgs.parquet")
    studies.write.mode("errorifexists").parquet(f"{out}/studies.parquet")
    written = Tables(spark, out)
    fresh = stored(ops.new_access_rows(rows, t.blobs, written.orgs, written.studies, t.study_access), "new-access")
    t.study_access.unionByName(fresh).write.mode("errorifexists").parquet(f"{out}/study_access.parquet")
    recorded = (t.study_access.withColumn("added", F.lit(False)).unionByName(fresh.withColumn("added", F.lit(True)))
                .join(ops.known_studies(written.orgs, written.studies).select("study_id", *ops.STUDY), "study_id")
                .groupBy(*ops.STUDY, "content_hash").agg(F.max(F.struct("id", "study_id", "added")).alias("r"))
                .select(*ops.STUDY, "content_hash", "r.*"))
    newest_id = recorded.groupBy(*ops.STUDY).agg(F.max("id").alias("_top"))
    return (recorded.join(newest_id, ops.STUDY)
            .withColumn("in_force", F.col("id") == F.col("_top")).drop("_top"))


def assign_version_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the new versions of the newest listing, above every existing version id."""
    t = Tables(spark, root)
    found = ops.new_versions(_newest_rows(t), t.orgs, t.studies, t.study_versions)
    ids = assign_ids(found, t.study_versions, [F.col("org_name"), F.col("study_name")],
                     id_col="study_version_id")
    return ids.select("org_name", "study_name", "study_version_id")


def blobs_to_fetch(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Hashes of the newest listing to fetch. ``index`` names a folder that ``blob_store_index`` wrote; with it, no
    stored content is read."""
    t = Tables(spark, root)
    return ops.blobs_to_fetch(_newest_rows(t), t.blobs, index and blob_ops.read_index(spark, index))


def content_hashes(spark: SparkSession, root: str) -> DataFrame:
    return blob_ops.checked_copies(Tables(spark, root).blobs)


def verify_blobs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per hash status; verified blobs are written once per hash, corrupt copies apart."""
    out = out or run_folder(spark, "blob-store")
    return blob_ops.store_blobs(Tables(spark, root).blobs, out)


def blob_store_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index the stored blobs, add the newest fetch batch, and return the index."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "blob-index")
    blob_ops.add_to_index(t.blobs, out)
    blob_ops.add_to_index(t.fetched_blobs, out)
    return blob_ops.read_index(spark, out)


def write_sync(result: ops.SyncResult, blobs: DataFrame, rows: DataFrame, out: str) -> None:
    """Persist a sync: rejects, the verified needed blobs, the fetch list, the next catalog
    and both dashboard reports, each below ``out``; the catalog's marker is written last
    of the catalog tables."""
    together(lambda: result.rejects.write.mode("errorifexists").parquet(f"{out}/rejects"),
             lambda: _write_needed(blobs, rows, out))
    result.catalog.write(f"{out}/catalog")


def _write_needed(blobs: DataFrame, rows: DataFrame, out: str) -> None:
    needed = rows.select("content_hash").distinct()
    blob_ops.store_blobs(blobs.join(needed, "content_hash", "left_semi"), f"{out}/blob_store")
    # The store just written says which needed hashes have a verified copy, so the fetch
    # list is read from its hash and state columns instead of hashing the blobs again.
    stored = (blobs.sparkSession.read.schema(blob_ops.STORE_STATE).parquet(f"{out}/blob_store")
              .groupBy("content_hash").agg(F.max(F.col("state") == "good").alias("_good")))
    wanted = rows.groupBy("content_hash").agg(F.max("remote_path").alias("remote_path"))
    reason = F.when(F.col("_good").isNull(), "missing").otherwise("corrupt")
    (wanted.join(stored, "content_hash", "left").filter(~F.coalesce(F.col("_good"), F.lit(False)))
     .select("content_hash", reason.alias("reason"), "remote_path")
     .write.mode("errorifexists").parquet(f"{out}/to_fetch"))


def refresh_reports(spark: SparkSession, catalog_dir: str, out: str) -> None:
    c = Catalog.read(spark, catalog_dir)
    export_json(study_status(c.orgs, c.studies, c.study_versions), f"{out}/study_status")
    export_json(version_history(c.study_versions, c.validation_runs, c.import_runs), f"{out}/version_history")


def catalog_sync(spark: SparkSession, root: str, out: str | None = None,
                 state: str | list[str] | None = None) -> DataFrame:
    """Apply the newest listing to the catalog in ``root``, or to the one that earlier runs left in
    ``state``; write the next catalog to ``<out>/catalog`` with its reports, and return one summary
    row per known or listed study."""
    t = Tables(spark, root, state=state)
    raw = newest(t.listing_snapshots)
    result = ops.sync(raw, t.blobs, Catalog.of(t))
    out = out or run_folder(spark, "catalog-sync")
    write_sync(result, t.blobs, study_rows(raw), out)
    refresh_reports(spark, f"{out}/catalog", f"{out}/reports")
    result.summary.write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


_NEWEST = """
SELECT seg[2] AS org_name, seg[3] AS study_name, array_to_string(seg[4:], '/') AS file_path, l.*
FROM (SELECT *, string_split(remote_path, '/') AS seg FROM listing_snapshots
      WHERE snapshot_id = (SELECT max(snapshot_id) FROM listing_snapshots)) l
WHERE coalesce(seg[2], '') <> '' AND coalesce(seg[3], '') <> '' AND array_to_string(seg[4:], '/') <> ''
"""

_KNOWN = "SELECT s.id AS study_id, o.org_name, s.study_name, s.available FROM studies s JOIN orgs o ON o.id = s.org_id"

NEW_ORGS_SQL = f"""
SELECT org_name, count(DISTINCT study_name) AS studies, count(DISTINCT (study_name, file_path)) AS files
FROM ({_NEWEST}) n WHERE org_name NOT IN (SELECT org_name FROM orgs) GROUP BY org_name
"""

NEW_STUDIES_SQL = f"""
SELECT org_name, study_name, count(DISTINCT file_path) AS files FROM ({_NEWEST}) n
WHERE NOT EXISTS (SELECT 1 FROM ({_KNOWN}) k WHERE k.org_name = n.org_name AND k.study_name = n.study_name)
GROUP BY ALL
"""

STUDY_AVAILABILITY_SQL = f"""
SELECT k.study_id, k.org_name, k.study_name, k.available AS available_before,
       CASE WHEN k.org_name IN (SELECT org_name FROM ({_NEWEST}) a)
            THEN EXISTS (SELECT 1 FROM ({_NEWEST}) b WHERE b.org_name = k.org_name AND b.study_name = k.study_name)
            ELSE k.available END AS available_after,
       k.available IS DISTINCT FROM (CASE WHEN k.org_name IN (SELECT org_name FROM ({_NEWEST}) a)
            THEN EXISTS (SELECT 1 FROM ({_NEWEST}) b WHERE b.org_name = k.org_name AND b.study_name = k.study_name)
            ELSE k.available END) AS changed
FROM ({_KNOWN}) k
"""

_FP = f"""
SELECT org_name, study_name,
       sha256(coalesce(string_agg(CASE WHEN seg[-1] <> 'access.txt' THEN file_path || content_hash END, ''
                                  ORDER BY CASE WHEN seg[-1] <> 'access.txt' THEN file_path || content_hash END),
                       '')) AS aggregate_hash
FROM (SELECT DISTINCT org_name, study_name, file_path, content_hash, seg FROM ({_NEWEST}) n) d
GROUP BY ALL
"""

NEW_VERSIONS_SQL = f"""
SELECT f.org_name, f.study_name, f.aggregate_hash, bool_and(k.study_id IS NULL) AS is_new_study
FROM ({_FP}) f LEFT JOIN ({_KNOWN}) k USING (org_name, study_name)
WHERE (f.org_name, f.study_name, f.aggregate_hash) NOT IN (
  SELECT (s.org_name, s.study_name, v.aggregate_hash) FROM study_versions v JOIN ({_KNOWN}) s USING (study_id))
GROUP BY ALL
"""

NEW_VERSION_MANIFESTS_SQL = f"""
SELECT org_name, study_name, file_path, content_hash, max(server_modified) AS file_modified
FROM ({_NEWEST}) n WHERE (org_name, study_name) IN (SELECT (org_name, study_name) FROM ({NEW_VERSIONS_SQL}) v)
GROUP BY ALL
"""

BLOCK_HASH = ("CASE WHEN octet_length(content) = 0 THEN sha256('') "
               "ELSE sha256(unhex(sha256(content))) END")

CONTENT_HASHES_SQL = f"""
SELECT content_hash, fetched_at, CAST(octet_length(content) AS BIGINT) AS size_bytes,
       {BLOCK_HASH} AS computed_hash, {BLOCK_HASH} = content_hash AS matches
FROM blobs
"""

VERIFY_BLOBS_SQL = f"""
SELECT content_hash, count(*) FILTER (WHERE {BLOCK_HASH} = content_hash) AS good_copies,
       count(*) FILTER (WHERE {BLOCK_HASH} <> content_hash) AS bad_copies,
       CASE WHEN count(*) FILTER (WHERE {BLOCK_HASH} = content_hash) > 0 THEN 'good' ELSE 'corrupt' END AS status
FROM blobs GROUP BY content_hash
"""

BLOBS_TO_FETCH_SQL = f"""
WITH w AS (SELECT content_hash, max(remote_path) AS remote_path FROM ({_NEWEST}) n GROUP BY ALL)
SELECT w.content_hash, CASE WHEN NOT EXISTS (SELECT 1 FROM blobs b WHERE b.content_hash = w.content_hash)
                            THEN 'missing' ELSE 'corrupt' END AS reason, w.remote_path
FROM w WHERE NOT EXISTS (SELECT 1 FROM blobs b WHERE b.content_hash = w.content_hash
                         AND {BLOCK_HASH.replace('content', 'b.content').replace('b.content_hash', 'x')} = w.content_hash)
"""

CATALOG_SYNC_SQL = f"""
WITH ro AS (SELECT org_name, min(id) AS org_id FROM orgs GROUP BY org_name),
k AS (SELECT s.id AS study_id, ro.org_name, s.study_name, s.available FROM studies s JOIN ro ON ro.org_id = s.org_id),
listed AS (SELECT DISTINCT org_name, study_name FROM ({_NEWEST}) n),
lorg AS (SELECT DISTINCT org_name FROM ({_NEWEST}) n),
fp AS ({_FP}),
kk AS (
  SELECT k.*, fp.aggregate_hash AS fph,
         fp.aggregate_hash IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM study_versions v WHERE v.study_id = k.study_id AND v.aggregate_hash = fp.aggregate_hash)
           AS new_version
  FROM k LEFT JOIN fp USING (org_name, study_name))
SELECT org_name, study_name,
       CASE WHEN org_name IN (SELECT org_name FROM lorg)
            THEN (org_name, study_name) IN (SELECT (org_name, study_name) FROM listed)
            ELSE available END AS available,
       new_version,
       CASE WHEN new_version THEN fph
            ELSE (SELECT arg_max(aggregate_hash, id) FROM study_versions v WHERE v.study_id = kk.study_id) END
         AS newest_hash
FROM kk
UNION ALL
SELECT fp.org_name, fp.study_name, true, true, fp.aggregate_hash FROM fp
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.org_name = fp.org_name AND k.study_name = fp.study_name)
"""


def fetch_backlog_by_org(spark: SparkSession, root: str, index: str | None = None) -> DataFrame:
    """Per org of the newest listing: hashes and bytes still to fetch; ``index`` as in ``blobs_to_fetch``."""
    t = Tables(spark, root)
    return ops.fetch_backlog_by_org(_newest_rows(t), t.blobs, index and blob_ops.read_index(spark, index))


FETCH_BACKLOG_BY_ORG_SQL = f"""
WITH f AS ({BLOBS_TO_FETCH_SQL}),
po AS (SELECT org_name, content_hash, max(size_bytes) AS size FROM ({_NEWEST}) n GROUP BY ALL)
SELECT po.org_name, count(*) FILTER (WHERE f.reason = 'missing') AS missing,
       count(*) FILTER (WHERE f.reason = 'corrupt') AS corrupt, CAST(sum(po.size) AS BIGINT) AS bytes_to_fetch
FROM po JOIN f USING (content_hash) GROUP BY po.org_name
"""

#: Which lists are recorded after the newest listing; ids depend on the numbering.
STUDY_ACCESS_TABLE_SQL = f"""
WITH h AS (SELECT DISTINCT org_name, study_name, content_hash FROM ({_NEWEST}) n
           WHERE seg[-1] = 'access.txt' AND content_hash IN (SELECT content_hash FROM ({ACCESS_HISTORY_SQL}) v)),
old AS (SELECT DISTINCT k.org_name, k.study_name, a.content_hash FROM study_access a JOIN ({_KNOWN}) k USING (study_id))
SELECT *, false AS added FROM old UNION ALL SELECT *, true FROM (SELECT * FROM h EXCEPT SELECT * FROM old)
"""
