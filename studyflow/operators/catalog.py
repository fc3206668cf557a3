"""Catalog sync: apply a complete listing to the prior catalog.

Orgs, studies, versions, manifests and access rows are derived for all studies at once.
New rows get ids above every existing id (so a later run always ranks newer), study
availability follows the listing within listed orgs, and a rerun on the same listing
adds nothing because every insert is an anti-join against what the catalog holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.paths import is_access_file
from studyflow.operators.access import valid_lists
from studyflow.operators.fingerprints import fingerprints
from studyflow.operators.ids import assign_ids
from studyflow.sources.blobs import blob_state
from studyflow.sources.listing import rejected_rows, study_rows
from studyflow.session import stored, together
from studyflow.sources.tables import Catalog

STUDY = ["org_name", "study_name"]


def listing_files(rows: DataFrame) -> DataFrame:
    """Distinct (org, study, path, hash) of study rows, with the latest modified time."""
    return (rows.groupBy(*STUDY, "file_path", "content_hash")
            .agg(F.max("server_modified").alias("modified")))


def known_studies(orgs: DataFrame, studies: DataFrame, lowest_org: bool = False) -> DataFrame:
    """Studies with their org's name. With ``lowest_org``, an org name held by several ids
    resolves to its lowest id, so each (org_name, study_name) names at most one study."""
    named = orgs.select(F.col("id").alias("org_id"), "org_name")
    if lowest_org:
        named = named.groupBy("org_name").agg(F.min("org_id").alias("org_id"))
    return (studies.select(F.col("id").alias("study_id"), "org_id", "study_name", "available")
            .join(named, "org_id"))


def new_orgs(rows: DataFrame, orgs: DataFrame) -> DataFrame:
    listed = rows.select(*STUDY, "file_path").distinct()
    return (listed.join(orgs.select("org_name"), "org_name", "left_anti")
            .groupBy("org_name")
            .agg(F.count_distinct("study_name").alias("studies"), F.count(F.lit(1)).alias("files")))


def new_studies(rows: DataFrame, orgs: DataFrame, studies: DataFrame) -> DataFrame:
    listed = rows.select(*STUDY, "file_path").distinct()
    known = known_studies(orgs, studies).select(*STUDY)
    return (listed.join(known, STUDY, "left_anti")
            .groupBy(*STUDY).agg(F.count(F.lit(1)).alias("files")))


def study_availability(rows: DataFrame, orgs: DataFrame, studies: DataFrame) -> DataFrame:
    """Availability after the listing: listed studies are available, unlisted ones under a
    listed org are not, and studies under an unlisted org keep their flag."""
    listed_orgs = rows.select("org_name").distinct().withColumn("_org_listed", F.lit(True))
    listed = rows.select(*STUDY).distinct().withColumn("_listed", F.lit(True))
    known = known_studies(orgs, studies)
    after = (F.when(F.col("_org_listed").isNull(), F.col("available"))
             .otherwise(F.col("_listed").isNotNull()))
    return (known.join(listed_orgs, "org_name", "left").join(listed, STUDY, "left")
            .select("study_id", *STUDY, F.col("available").alias("available_before"),
                    after.alias("available_after"))
            .withColumn("changed", ~F.col("available_before").eqNullSafe(F.col("available_after"))))


def listed_fingerprints(rows: DataFrame) -> DataFrame:
    return fingerprints(rows.select(*STUDY, "file_path", "content_hash"), STUDY)


def new_versions(rows: DataFrame, orgs: DataFrame, studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Listed studies whose fingerprint none of their versions (of any age) has; studies
    unknown to the catalog always qualify. Studies that share org and study name are one."""
    fp = listed_fingerprints(rows).select(*STUDY, F.col("fingerprint").alias("aggregate_hash"))
    known = known_studies(orgs, studies).select("study_id", *STUDY)
    seen = versions.select("study_id", "aggregate_hash").join(known, "study_id")
    return (fp.join(seen, [*STUDY, "aggregate_hash"], "left_anti")
            .join(known.select(*STUDY).distinct().withColumn("_known", F.lit(True)), STUDY, "left")
            .select(*STUDY, "aggregate_hash", F.col("_known").isNull().alias("is_new_study")))


def new_version_manifests(rows: DataFrame, new: DataFrame) -> DataFrame:
    """Files of each new version, access lists included."""
    return (listing_files(rows).join(new.select(*STUDY), STUDY, "left_semi")
            .select(*STUDY, "file_path", "content_hash", F.col("modified").alias("file_modified")))


def modified_text(ts) -> F.Column:
    """A timestamp as UTC text ``YYYY-MM-DD HH:MM:SS``, the manifest's date format."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.substring(F.timestamp_add("MICROSECOND", micros, epoch).cast("string"), 1, 19)


@dataclass
class SyncResult:
    catalog: Catalog
    summary: DataFrame
    fetch: DataFrame
    rejects: DataFrame
    #: The rows that are new in the tables whose other rows a sync leaves as they are.
    added: dict[str, DataFrame]


def blobs_to_fetch(rows: DataFrame, blobs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Hashes of the listing without a verified stored copy: 'missing' or 'corrupt'.

    With ``index`` (``content_hash``, ``verified``), the stored contents are neither read nor hashed."""
    wanted = rows.groupBy("content_hash").agg(F.max("remote_path").alias("remote_path"))
    if index is None:
        index = blob_state(blobs).select("content_hash", (F.col("good_copies") > 0).alias("verified"))
    verified = F.col("verified")
    reason = F.when(verified.isNull(), "missing").otherwise("corrupt")
    return (wanted.join(index.select("content_hash", "verified"), "content_hash", "left")
            .filter(verified.isNull() | ~verified)
            .select("content_hash", reason.alias("reason"), "remote_path"))


def register_studies(rows: DataFrame, orgs: DataFrame, studies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next orgs and studies: unseen ones of the listing are added, studies as available;
    known ones follow the listing."""
    fresh_orgs = rows.select("org_name").distinct().join(orgs.select("org_name"), "org_name", "left_anti")
    next_orgs = orgs.unionByName(assign_ids(fresh_orgs, orgs, [F.col("org_name")]).select("id", "org_name"))

    resolved = next_orgs.groupBy("org_name").agg(F.min("id").alias("org_id"))
    avail = study_availability(rows, orgs, studies)
    known = known_studies(orgs, studies, lowest_org=True).select("study_id", *STUDY)
    fresh_studies = (rows.select(*STUDY).distinct().join(known, STUDY, "left_anti")
                     .join(resolved, "org_name"))
    fresh_ids = assign_ids(fresh_studies, studies, [F.col("org_name"), F.col("study_name")])
    updated = (studies.join(avail.select(F.col("study_id").alias("id"), "available_after"), "id", "left")
               .select("id", "org_id", "study_name",
                       F.coalesce(F.col("available_after"), F.col("available")).alias("available")))
    return next_orgs, updated.unionByName(
        fresh_ids.select("id", "org_id", "study_name", F.lit(True).alias("available")))


def new_access_rows(rows: DataFrame, blobs, orgs: DataFrame, studies: DataFrame,
                    study_access: DataFrame) -> DataFrame:
    """Rows (id, study_id, content_hash) for valid access lists of the listing that their study
    has not recorded yet, whether or not it has a new version.

    Studies that share org and study name are one. Ids ascend with the hash within a study."""
    named = known_studies(orgs, studies).select("study_id", *STUDY)
    listed = rows.filter(is_access_file("file_path")).select(*STUDY, "content_hash").distinct()
    valid = valid_lists(blobs, listed)
    recorded = study_access.join(named, "study_id").select(*STUDY, "content_hash")
    fresh = stored(listed.join(valid, "content_hash", "left_semi")
                   .join(recorded, [*STUDY, "content_hash"], "left_anti")
                   .join(named.groupBy(*STUDY).agg(F.min("study_id").alias("study_id")), STUDY), "access-rows")
    return (assign_ids(fresh, study_access, [F.col("study_id"), F.col("content_hash")])
            .select("id", "study_id", "content_hash"))


def sync(raw: DataFrame, blobs: DataFrame, catalog: Catalog, texts=None) -> SyncResult:
    """Apply one complete listing (``raw`` holds one snapshot) to ``catalog``.

    Returns the next catalog, a per-study summary, the hashes to fetch and the rejected
    listing rows; see ``write_sync``. ``texts`` may carry the access lists already verified.
    """
    rows = study_rows(raw)
    rejects = rejected_rows(raw)
    # The fingerprint pass is the costliest step; it is computed once and its lineage cut,
    # since all that follows depends on it. It has one row for every listed study.
    fp = stored(listed_fingerprints(rows).select(*STUDY, F.col("fingerprint").alias("aggregate_hash")),
                "fingerprints")
    next_orgs, next_studies = register_studies(fp, catalog.orgs, catalog.studies)
    next_orgs, next_studies = together(lambda: stored(next_orgs, "next-orgs"), lambda: stored(next_studies, "next-studies"))

    # Versions: one per listed study whose fingerprint it never had.
    next_known = known_studies(next_orgs, next_studies, lowest_org=True).select("study_id", *STUDY)
    fresh_versions = (fp.join(next_known, STUDY)
                      .join(catalog.study_versions.select("study_id", "aggregate_hash"),
                            ["study_id", "aggregate_hash"], "left_anti"))
    version_ids, access = together(
        lambda: assign_ids(fresh_versions, catalog.study_versions, [F.col("study_id")]),
        lambda: new_access_rows(rows, blobs if texts is None else texts, next_orgs, next_studies, catalog.study_access))
    null = F.lit(None).cast("boolean")
    versions = version_ids.select("id", "study_id", "aggregate_hash", null.alias("passes_validation"),
                                  null.alias("loads_successfully"), null.alias("currently_loaded"))
    next_versions = catalog.study_versions.unionByName(versions)

    # Manifests of the new versions, access lists included, keyed by (version, path).
    # Only the files of studies with a new version are grouped.
    changed = rows.join(version_ids.select(*STUDY).distinct(), STUDY, "left_semi")
    manifest = (listing_files(changed).join(version_ids.select(F.col("id").alias("study_version_id"), *STUDY), STUDY)
                .select("study_version_id", "content_hash", "file_path",
                        modified_text("modified").alias("file_modified_date")))
    next_files = catalog.version_files.unionByName(manifest)
    next_access = catalog.study_access.unionByName(access)

    newest = (next_versions.groupBy("study_id").agg(F.max_by("aggregate_hash", "id").alias("newest_hash")))
    flagged = version_ids.select("study_id", F.lit(True).alias("new_version"))
    summary = (known_studies(next_orgs, next_studies, lowest_org=True)
               .join(flagged, "study_id", "left").join(newest, "study_id", "left")
               .select(*STUDY, "available", F.coalesce("new_version", F.lit(False)).alias("new_version"),
                       "newest_hash"))

    next_catalog = Catalog(orgs=next_orgs, studies=next_studies, study_versions=next_versions,
                           version_files=next_files, validation_runs=catalog.validation_runs,
                           import_runs=catalog.import_runs, study_access=next_access)
    return SyncResult(next_catalog, summary, blobs_to_fetch(rows, blobs), rejects,
                      {"study_versions": versions, "version_files": manifest, "study_access": access})


def fetch_backlog_by_org(rows: DataFrame, blobs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per org of a listing: hashes still to fetch (missing or corrupt) and their bytes,
    a hash counting once per org at its greatest listed size."""
    fetch = blobs_to_fetch(rows, blobs, index).select("content_hash", "reason")
    per_org = rows.groupBy("org_name", "content_hash").agg(F.max("size_bytes").alias("_size"))
    return (per_org.join(fetch, "content_hash")
            .groupBy("org_name")
            .agg(F.count(F.when(F.col("reason") == "missing", 1)).alias("missing"),
                 F.count(F.when(F.col("reason") == "corrupt", 1)).alias("corrupt"),
                 F.sum("_size").cast("bigint").alias("bytes_to_fetch")))
