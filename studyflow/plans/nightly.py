"""The nightly job run for one listing after another, each night from the state that the last one left.

A night writes only what it adds to the growing tables (versions' files, runs, access lists), and the tables whose
rows change. A log names the folder of every finished night, so that a stopped run goes on after the last one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import catalog as cat
from studyflow.operators import grants, lifecycle, users
from studyflow.operators.access import cycle_texts
from studyflow.operators.ids import max_id
from studyflow.operators.reports import export_json, study_status, version_history
from studyflow.operators.versions import active_versions, pending_validation
from studyflow.schemas import TABLES
from studyflow.session import committed_folders, run_folder, stored, together
from studyflow.sources.blobs import blob_state
from studyflow.sources.tables import Catalog, Tables, read_table, write_tables

#: Tables whose rows never change, with the column that orders them: a night adds rows above all earlier ones.
GROWING = {"version_files": "study_version_id", "validation_runs": "id", "import_runs": "id", "study_access": "id"}
CHANGING = ("orgs", "studies", "study_versions", "authorities", "portal_users")


def one_row_per_study(c: Catalog) -> Catalog:
    """The catalog with orgs and studies of the same name as one, under the lowest id; studies without an org go."""
    orgs = c.orgs.groupBy("org_name").agg(F.min("id").alias("id")).select("id", "org_name")
    named = stored(cat.known_studies(c.orgs, c.studies), "known-studies")
    study = named.groupBy(*cat.STUDY).agg(F.min("study_id").alias("id"), F.min_by("available", "study_id").alias("available"))
    studies = study.join(orgs.withColumnRenamed("id", "org_id"), "org_name").select(c.studies.columns)
    same = named.join(study.select(*cat.STUDY, "id"), cat.STUDY).select("study_id", "id")

    def moved(rows: DataFrame) -> DataFrame:
        return (rows.join(same.withColumnRenamed("id", "_id"), "study_id")
                .withColumn("study_id", F.col("_id")).select(rows.columns))

    return Catalog(orgs, studies, moved(c.study_versions), c.version_files, c.validation_runs, c.import_runs,
                   moved(c.study_access))


class Nights:
    """The tables after each finished night, below one folder."""

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out

    def finished(self) -> dict[int, str]:
        """Folder of each finished night, by snapshot; 0 stands for the state before the first one."""
        if not committed_folders(self.spark, f"{self.out}/log"):
            return {}
        rows = self.spark.read.schema("snapshot_id bigint, folder string").json(f"{self.out}/log/*").collect()
        return dict(sorted((r["snapshot_id"], r["folder"]) for r in rows))

    def finish(self, snapshot: int, folder: str) -> None:
        (self.spark.range(0, 1, 1, 1).select(F.lit(snapshot).alias("snapshot_id"), F.lit(folder).alias("folder"))
         .write.json(f"{self.out}/log/{snapshot:012d}"))

    def tables(self) -> Tables:
        """The tables as the last finished night left them."""
        folders = list(self.finished().values())
        changed = {n: read_table(self.spark, folders[-1], n) for n in CHANGING}
        grown = {n: self.spark.read.schema(TABLES[n]).parquet(*(f"{f}/{n}.parquet" for f in folders)) for n in GROWING}
        return Tables(self.spark, self.root, changed | grown)


def _keep(folder: str, before: Tables | None, **tables: DataFrame) -> None:
    """Write the next tables; of the growing ones, only the rows above those in ``before``."""
    if before is not None:
        tables |= {name: rows.filter(F.col(GROWING[name]) > max_id(getattr(before, name), GROWING[name]))
                   for name, rows in tables.items() if name in GROWING}
    write_tables(folder, **tables)


def night(t: Tables, listing: DataFrame, texts, state: DataFrame, folder: str, now: int) -> None:
    """One night on the tables ``t``: validate pending versions, sync ``listing``, import, then refresh grants, users
    and reports. ``texts`` and ``state`` tell of the stored blobs, which so are read once for all nights."""
    spark = t.spark
    start = Catalog.of(t)

    def validated() -> DataFrame:
        pending = pending_validation(start.study_versions, start.studies).select(F.col("study_version_id").alias("id"))
        results = stored(lifecycle.validate(pending, start.version_files, t.blobs, texts=texts, state=state), "night-checks")
        versions, runs = lifecycle.record_validations(start.study_versions, start.validation_runs, results, now)
        _keep(folder, t, validation_runs=runs)
        return versions

    # The sync reads no flags of versions, so it need not wait for the checks, which are about the versions before it.
    versions, synced = together(validated, lambda: cat.sync(listing, t.blobs, start, texts))
    c, added = synced.catalog, synced.added
    c.validation_runs = t.validation_runs.unionByName(read_table(spark, folder, "validation_runs"))
    _, c.study_versions = together(
        lambda: write_tables(folder, orgs=c.orgs, studies=c.studies, version_files=added["version_files"],
                             study_access=added["study_access"]),
        lambda: stored(versions.unionByName(added["study_versions"]), "night-synced"))
    c.orgs, c.studies = read_table(spark, folder, "orgs"), read_table(spark, folder, "studies")
    c.version_files, c.study_access = (getattr(t, n).unionByName(read_table(spark, folder, n))
                                       for n in ("version_files", "study_access"))

    attempts = stored(lifecycle.import_attempts(c.studies, c.study_versions, c.validation_runs, c.version_files, t.blobs,
                                                texts=texts, state=state), "night-attempts")
    versions, runs = lifecycle.apply_imports(c.study_versions, c.import_runs, attempts, now)
    _keep(folder, t, study_versions=versions, import_runs=runs)
    c.study_versions = read_table(spark, folder, "study_versions")
    c.import_runs = t.import_runs.unionByName(read_table(spark, folder, "import_runs"))

    def refresh_grants() -> None:
        desired = grants.desired_grants(c.orgs, c.studies, c.study_versions, c.version_files, texts, None,
                                        study_access=c.study_access)
        _keep(folder, t, authorities=t.authorities.unionByName(grants.missing_grants(desired, t.authorities)))

    together(refresh_grants,
             lambda: _keep(folder, t, portal_users=users.user_sync(t.roster, t.portal_users).select("email", "name", "enabled")),
             lambda: export_json(study_status(c.orgs, c.studies, c.study_versions), f"{folder}/reports/status"),
             lambda: export_json(version_history(c.study_versions, c.validation_runs, c.import_runs),
                                 f"{folder}/reports/history"))


def consecutive_nightly_cycles(spark: SparkSession, root: str, out: str | None = None, time_added: int | None = None,
                               most_nights: int | None = None) -> DataFrame:
    """Run the nightly job once per listing snapshot, in ascending order, from the catalog in ``root``.

    A version that a night first sees can load the next night at the earliest. With the ``out`` of a run that was
    stopped, or that ended after ``most_nights``, the nights that are left follow. Returns one row per study known or
    ever listed: its state, its versions, the imports tried in all nights, and the content that is loaded and in force."""
    out = out or run_folder(spark, "nights")
    start, nights = Tables(spark, root), Nights(spark, root, out)
    done = nights.finished()
    if not done:
        folder = f"{out}/start-{uuid.uuid4().hex[:8]}"
        merged = one_row_per_study(Catalog.of(start))
        _keep(folder, None, authorities=start.authorities, portal_users=start.portal_users,
              **{n: getattr(merged, n) for n in (*CHANGING[:3], *GROWING)})
        nights.finish(0, folder)
    due = [r[0] for r in start.listing_snapshots.select("snapshot_id").distinct().orderBy("snapshot_id").collect()
           if r[0] not in done][:most_nights]
    if due:
        raw = start.listing_snapshots
        texts, state = together(lambda: cycle_texts(raw, start.version_files, start.study_access, start.blobs),
                                lambda: stored(blob_state(start.blobs), "blob-state"))
    for snapshot in due:
        folder = f"{out}/night={snapshot:012d}-{uuid.uuid4().hex[:8]}"
        night(nights.tables(), raw.filter(F.col("snapshot_id") == snapshot), texts, state, folder,
              int(time.time()) if time_added is None else time_added)
        nights.finish(snapshot, folder)
    return _outcome(nights.tables(), start)


def _outcome(t: Tables, start: Tables) -> DataFrame:
    tried = (t.import_runs.join(start.import_runs.select("id"), "id", "left_anti")
             .join(t.study_versions.select(F.col("id").alias("study_version_id"), "study_id"), "study_version_id")
             .groupBy("study_id").agg(F.count(F.lit(1)).alias("attempts")))
    versions = t.study_versions.groupBy("study_id").agg(F.count(F.lit(1)).alias("versions"))
    loaded = (active_versions(t.study_versions).select("study_id", F.col("study_version_id").alias("id"))
              .join(t.study_versions.select("id", F.col("aggregate_hash").alias("loaded_hash")), "id").drop("id"))
    access = t.study_access.groupBy("study_id").agg(F.max_by("content_hash", "id").alias("access_hash"))
    rows = cat.known_studies(t.orgs, t.studies)
    for more in (versions, tried, loaded, access):
        rows = rows.join(more, "study_id", "left")
    return rows.select(*cat.STUDY, "available", F.coalesce("versions", F.lit(0)).alias("versions"),
                       F.coalesce("attempts", F.lit(0)).alias("attempts"), "loaded_hash", "access_hash")
