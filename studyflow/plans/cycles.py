"""The scheduled jobs: the quarter-hourly auth sync and the nightly publish cycle.

Each phase writes its tables to the run's folder and the next phase reads them back, so
lineage stays short and a failed phase can be rerun from the last written one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import catalog as cat
from studyflow.operators import grants, lifecycle, users
from studyflow.operators.access import cycle_texts
from studyflow.operators.reports import export_json, import_log_blocks, study_status, version_history
from studyflow.operators.versions import pending_validation
from studyflow.session import path_exists, run_folder, stored, together
from studyflow.sources.blobs import blob_state
from studyflow.sources.listing import newest, study_rows
from studyflow.sources.tables import Catalog, Tables


def next_state(spark: SparkSession, out: str) -> list[str]:
    """The folders that the next run of a cycle takes as ``state``, after one that wrote to ``out``."""
    folders = [f"{out}/{part}" for part in ("sync/catalog", "import", "resync/catalog", "access")]
    return [f for f in folders if path_exists(spark, f)]


def _sync(t: Tables, catalog: Catalog, out: str, texts=None) -> Catalog:
    from studyflow.plans.catalog import write_sync

    raw = newest(t.listing_snapshots)
    result = cat.sync(raw, t.blobs, catalog, texts)
    write_sync(result, t.blobs, study_rows(raw), out)
    return Catalog.read(t.spark, f"{out}/catalog")


def _reports(c: Catalog, out: str) -> None:
    together(lambda: export_json(study_status(c.orgs, c.studies, c.study_versions), f"{out}/study_status"),
             lambda: export_json(version_history(c.study_versions, c.validation_runs, c.import_runs),
                                 f"{out}/version_history"))


def sync_permissions(t: Tables, c: Catalog, out: str, mode: str = "additive", grant_public: bool = False,
                     texts=None) -> None:
    """Grants for every loaded study with metadata (additive or replace), then users from
    the roster and admins, processed marks, and optionally public grants; all written
    below ``out``. ``texts`` may carry the access lists and metadata files already verified."""
    tc = t.with_catalog(c)
    desired = grants.desired_grants(tc.orgs, tc.studies, tc.study_versions, tc.version_files,
                                    tc.blobs if texts is None else texts,
                                    None, study_access=tc.study_access)
    if mode == "replace":
        nxt = grants.replace_grants(desired, t.authorities)
    else:
        nxt = t.authorities.unionByName(grants.missing_grants(desired, t.authorities))
    nxt.write.mode("errorifexists").parquet(f"{out}/authorities.parquet")
    plan = users.user_sync(t.roster, t.portal_users)
    plan.write.mode("errorifexists").parquet(f"{out}/user_plan")
    (t.spark.read.parquet(f"{out}/user_plan").select("email", "name", "enabled")
     .write.mode("errorifexists").parquet(f"{out}/portal_users.parquet"))
    users.roster_processed_marks(t.roster).write.mode("errorifexists").parquet(f"{out}/roster_marks")
    if grant_public:
        held = t.spark.read.parquet(f"{out}/authorities.parquet")
        users.public_grants(users.incoming_users(t.roster), grants.public_studies(t.cancer_study), held) \
            .write.mode("errorifexists").parquet(f"{out}/public_grants")


def auth_sync_cycle(spark: SparkSession, root: str, out: str | None = None, mode: str = "additive",
                    grant_public: bool = False, state: str | list[str] | None = None) -> DataFrame:
    """Sync the catalog from the newest listing, refresh the reports, then resync grants
    and users. Continues from ``state`` (see ``next_state``). Returns the refreshed status report."""
    out = out or run_folder(spark, "auth-sync")
    t = Tables(spark, root, state=state)
    synced = _sync(t, Catalog.of(t), f"{out}/sync")
    _reports(synced, f"{out}/reports")
    sync_permissions(t, synced, f"{out}/access", mode, grant_public)
    return study_status(synced.orgs, synced.studies, synced.study_versions)


def publish_cycle(spark: SparkSession, root: str, out: str | None = None, time_added: int | None = None,
                  mode: str = "additive", state: str | list[str] | None = None) -> DataFrame:
    """Validate pending versions, sync, import candidates with fallback, resync, then
    refresh grants, users and reports. A version first seen by this cycle's sync is not
    yet validated, so it waits for the next cycle, which continues from ``state`` (see
    ``next_state``). Returns the final status report."""
    out = out or run_folder(spark, "publish")
    now = int(time.time()) if time_added is None else time_added
    t = Tables(spark, root, state=state)
    start = Catalog.of(t)
    # The texts and the state of the stored blobs serve all phases, so that each need not read the store.
    texts, state_of_blobs = together(
        lambda: cycle_texts(newest(t.listing_snapshots), start.version_files, start.study_access, t.blobs),
        lambda: stored(blob_state(t.blobs), "blob-state"))

    pending = pending_validation(start.study_versions, start.studies)
    manifest = start.version_files.join(pending.select("study_version_id"), "study_version_id", "left_semi")
    lifecycle.materialize(manifest, t.blobs, f"{out}/validate/files").write.parquet(f"{out}/validate/staged")
    results = stored(lifecycle.validate(pending.select(F.col("study_version_id").alias("id")), start.version_files, t.blobs,
                                        staged=spark.read.parquet(f"{out}/validate/staged"), texts=texts), "checks")
    versions, runs = lifecycle.record_validations(start.study_versions, start.validation_runs, results, now)
    versions.write.parquet(f"{out}/validate/study_versions.parquet")
    runs.write.parquet(f"{out}/validate/validation_runs.parquet")
    validated = Catalog(orgs=start.orgs, studies=start.studies,
                        study_versions=spark.read.parquet(f"{out}/validate/study_versions.parquet"),
                        version_files=start.version_files,
                        validation_runs=spark.read.parquet(f"{out}/validate/validation_runs.parquet"),
                        import_runs=start.import_runs, study_access=start.study_access)

    synced = _sync(t, validated, f"{out}/sync", texts)

    attempts = lifecycle.import_attempts(synced.studies, synced.study_versions, synced.validation_runs,
                                         synced.version_files, t.blobs, texts=texts, state=state_of_blobs)
    attempts.write.parquet(f"{out}/import/attempts")
    attempts = spark.read.parquet(f"{out}/import/attempts")
    tried = synced.version_files.join(attempts.select("study_version_id"), "study_version_id", "left_semi")
    lifecycle.materialize(tried, t.blobs, f"{out}/import/files").write.parquet(f"{out}/import/staged")
    versions, runs = lifecycle.apply_imports(synced.study_versions, synced.import_runs, attempts, now)
    versions.write.parquet(f"{out}/import/study_versions.parquet")
    runs.write.parquet(f"{out}/import/import_runs.parquet")
    next_runs = spark.read.parquet(f"{out}/import/import_runs.parquet")
    import_log_blocks(next_runs).write.parquet(f"{out}/import/logs.parquet")
    lifecycle.portal_after_import(t.cancer_study, attempts, synced.version_files, t.blobs, texts) \
        .write.parquet(f"{out}/import/cancer_study.parquet")
    imported = Catalog(orgs=synced.orgs, studies=synced.studies,
                       study_versions=spark.read.parquet(f"{out}/import/study_versions.parquet"),
                       version_files=synced.version_files, validation_runs=synced.validation_runs,
                       import_runs=next_runs, study_access=synced.study_access)

    final = _sync(t, imported, f"{out}/resync", texts)
    together(lambda: sync_permissions(t, final, f"{out}/access", mode, grant_public=False, texts=texts),
             lambda: _reports(final, f"{out}/reports"))
    return study_status(final.orgs, final.studies, final.study_versions)
