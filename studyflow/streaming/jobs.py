"""Streaming catalog sync, new-version detection, blob verification and listing dedup."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.hashing import block_hash
from studyflow.operators import catalog as cat
from studyflow.operators.access import listed_access_hashes
from studyflow.operators.reports import export_json, study_status, version_history
from studyflow.operators.snapshots import snapshot_fingerprints
from studyflow.schemas import LISTING, TABLES
from studyflow.session import committed_folders, together
from studyflow.sources.blobs import verified_texts
from studyflow.sources.tables import Catalog, read_table, write_tables


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class Pages:
    """The listing pages of all micro-batches so far, one committed folder each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, batch: DataFrame, epoch: int) -> list[int]:
        """Keep a micro-batch, once; return its snapshot ids."""
        if not _committed_once(self.spark, self.folder, epoch):
            (batch.select(LISTING.names).sortWithinPartitions("snapshot_id")
             .write.parquet(f"{self.folder}/epoch={epoch:012d}/{uuid.uuid4().hex[:12]}"))
        own = committed_folders(self.spark, f"{self.folder}/epoch={epoch:012d}")[0]
        return [r[0] for r in self.spark.read.schema(LISTING).parquet(own).select("snapshot_id").distinct().collect()]

    def all(self) -> DataFrame:
        return _read_committed(self.spark, self.folder, LISTING)


class CatalogState:
    """Catalog after each applied snapshot: ``<state>/snapshot=<k>/<attempt>``.

    A snapshot's folder holds its orgs and studies, and what it adds to the tables in ``GROWING``. Its marker names the
    folders whose rows make up its catalog, its own last. Runs are those of the initial catalog.

    A snapshot counts as applied for a micro-batch once its marker
    ``applied/snapshot=<k>-epoch=<e>`` is committed, so an interrupted application is simply
    redone in a fresh attempt folder. The marker of the last micro-batch holds."""

    GROWING = ("study_versions", "version_files", "study_access")

    def __init__(self, spark: SparkSession, state: str, initial: Catalog):
        self.spark, self.state, self.initial = spark, state.rstrip("/"), initial

    def applied(self) -> dict[int, tuple[int, str]]:
        """Per snapshot, the last micro-batch that applied it, and the marker."""
        out = {}
        for mark in committed_folders(self.spark, f"{self.state}/applied"):
            k, epoch = (int(x.rsplit("=", 1)[1]) for x in mark.rsplit("/", 1)[1].split("-"))
            out[k] = max(out.get(k, (-1, "")), (epoch, mark))
        return out

    def folders(self, before: int | None = None) -> list[str]:
        """The folders of the catalog after the newest snapshot, or after the newest one older than ``before``."""
        marks = {k: m for k, (_, m) in self.applied().items() if before is None or k < before}
        return self.spark.read.json(marks[max(marks)], "folders array<string>").first()[0] if marks else []

    def catalog(self, folders: list[str] | None = None) -> Catalog:
        """The catalog that ``folders`` make up; without them, the one after the newest snapshot."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return self.initial
        grown = {n: getattr(self.initial, n).unionByName(
            self.spark.read.schema(TABLES[n]).parquet(*(f"{f}/{n}.parquet" for f in folders))) for n in self.GROWING}
        return replace(self.initial, **{n: read_table(self.spark, folders[-1], n) for n in ("orgs", "studies")}, **grown)

    def apply(self, k: int, epoch: int, rows: DataFrame, blobs: DataFrame, texts) -> None:
        earlier = self.folders(before=k)
        result = cat.sync(rows, blobs, self.catalog(earlier), texts)
        folder = f"{self.state}/snapshot={k:012d}/{uuid.uuid4().hex[:12]}"
        write_tables(folder, orgs=result.catalog.orgs, studies=result.catalog.studies,
                     **{n: result.added[n] for n in self.GROWING})
        folders = [*earlier, folder]
        c = self.catalog(folders)
        together(lambda: export_json(study_status(c.orgs, c.studies, c.study_versions), f"{folder}/reports/status"),
                 lambda: export_json(version_history(c.study_versions, c.validation_runs, c.import_runs),
                                     f"{folder}/reports/history"))
        (self.spark.range(0, 1, 1, 1).select(F.array(*map(F.lit, folders)).alias("folders"))
         .write.json(f"{self.state}/applied/snapshot={k:012d}-epoch={epoch:012d}"))


def incremental_catalog_sync(listing: DataFrame, blobs: DataFrame, initial: Catalog, state: str,
                             checkpoint: str) -> CatalogState:
    """Apply each listing snapshot in ascending snapshot id, one at a time.

    Late pages belong to their snapshot (order is by id, not ``listed_at``). When pages of a
    snapshot arrive after it was applied, it is applied again with all its pages, from the
    catalog before it, and so are the snapshots after it. Replays change nothing."""
    tracker = CatalogState(listing.sparkSession, state, initial)
    pages = Pages(listing.sparkSession, f"{tracker.state}/pages")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = pages.add(batch, epoch)
        done = tracker.applied()
        due = [k for k in sorted(set(new) | set(done))
               if new and k >= min(new) and done.get(k, (-1, ""))[0] < epoch]
        if due:
            listed = pages.all().filter(F.col("snapshot_id") >= due[0])
            texts = verified_texts(blobs, listed_access_hashes(listed))
            for k in due:
                tracker.apply(k, epoch, listed.filter(F.col("snapshot_id") == k), blobs, texts)

    _run(listing, handle, checkpoint).awaitTermination()
    return tracker


def sync_outcome(initial: Catalog, final: Catalog) -> DataFrame:
    """Per study known or ever listed: versions created, availability and newest hash."""
    created = (final.study_versions.join(initial.study_versions.select("id"), "id", "left_anti")
               .groupBy("study_id").agg(F.count(F.lit(1)).alias("versions_created")))
    newest = final.study_versions.groupBy("study_id").agg(F.max_by("aggregate_hash", "id").alias("newest_hash"))
    return (cat.known_studies(final.orgs, final.studies, lowest_org=True)
            .join(created, "study_id", "left").join(newest, "study_id", "left")
            .select("org_name", "study_name", "available",
                    F.coalesce("versions_created", F.lit(0)).cast("bigint").alias("versions_created"),
                    "newest_hash"))


def _committed_once(spark: SparkSession, base: str, epoch: int) -> bool:
    return bool(committed_folders(spark, f"{base}/epoch={epoch:012d}"))


def _read_committed(spark: SparkSession, base: str, schema: str) -> DataFrame:
    epochs = [e for e in sorted(committed_folders_all(spark, base))]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*epochs)


def committed_folders_all(spark: SparkSession, base: str) -> list[str]:
    """Committed attempt folders of every epoch below ``base``, one per epoch."""
    from studyflow.session import _fs
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            done = committed_folders(spark, str(st.getPath().toString()))
            if done:
                out.append(done[0])
    return out


FINGERPRINT_SCHEMA = "epoch bigint, snapshot_id bigint, org_name string, study_name string, fingerprint string"


def streaming_new_versions(listing: DataFrame, orgs: DataFrame, studies: DataFrame, versions: DataFrame,
                           out: str, checkpoint: str) -> DataFrame:
    """Emit each study fingerprint never seen before, with the snapshot introducing it.

    Seen means: an existing version of the study (matched by exact names) or an earlier
    snapshot. A snapshot whose pages come in several micro-batches is fingerprinted again with
    all of them, and its last fingerprints hold. Replayed batches write nothing twice."""
    spark = listing.sparkSession
    known = cat.known_studies(orgs, studies).select("study_id", "org_name", "study_name")
    existing = (versions.select("study_id", F.col("aggregate_hash").alias("fingerprint"))
                .join(known, "study_id").select("org_name", "study_name", "fingerprint"))
    pages = Pages(spark, f"{out}/pages")

    def handle(batch: DataFrame, epoch: int) -> None:
        new = pages.add(batch, epoch)
        if new and not _committed_once(spark, f"{out}/prints", epoch):
            rows = snapshot_fingerprints(pages.all().filter(F.col("snapshot_id").isin(new)))
            (rows.select(F.lit(epoch).cast("bigint").alias("epoch"), "snapshot_id", "org_name", "study_name",
                         "fingerprint").write.parquet(f"{out}/prints/epoch={epoch:012d}/{uuid.uuid4().hex[:12]}"))

    _run(listing, handle, checkpoint).awaitTermination()
    prints = _read_committed(spark, f"{out}/prints", FINGERPRINT_SCHEMA)
    last = prints.groupBy("snapshot_id").agg(F.max("epoch").alias("epoch"))
    return (prints.join(last, ["snapshot_id", "epoch"])
            .join(existing, ["org_name", "study_name", "fingerprint"], "left_anti")
            .groupBy("org_name", "study_name", "fingerprint").agg(F.min("snapshot_id").alias("first_snapshot")))


def _latest_complete(spark: SparkSession, out: str, schema: str) -> DataFrame:
    folders = sorted(committed_folders_all(spark, out))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[-1])


def _complete_mode(aggregated: DataFrame, out: str, checkpoint: str) -> None:
    spark = aggregated.sparkSession

    def handle(batch: DataFrame, epoch: int) -> None:
        if not _committed_once(spark, out, epoch):
            batch.write.parquet(f"{out}/epoch={epoch:012d}/{uuid.uuid4().hex[:12]}")

    (aggregated.writeStream.outputMode("complete").foreachBatch(handle)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


BLOB_STATUS_SCHEMA = "content_hash string, copies bigint, first_good_at timestamp, status string"


def streaming_blob_verify(blobs: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep each hash's verification status current as copies are fetched.

    The per-hash state (copies, earliest good copy) lives in the state store; corrupt
    copies go to ``out/rejects`` through an exactly-once file sink."""
    checked = blobs.withColumn("_ok", block_hash("content") == F.col("content_hash"))
    status = (checked.groupBy("content_hash")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.when(F.col("_ok"), F.col("fetched_at"))).alias("first_good_at"),
                   F.max(F.col("_ok").cast("int")).alias("_good"))
              .select("content_hash", "copies", "first_good_at",
                      F.when(F.col("_good") == 1, "good").otherwise("corrupt").alias("status")))
    rejects = (checked.filter(~F.col("_ok")).drop("_ok").writeStream.format("parquet")
               .option("path", f"{out}/rejects").option("checkpointLocation", f"{checkpoint}/rejects")
               .trigger(availableNow=True).start())
    _complete_mode(status, f"{out}/status", f"{checkpoint}/status")
    rejects.awaitTermination()
    return _latest_complete(blobs.sparkSession, f"{out}/status", BLOB_STATUS_SCHEMA)


DEDUP_SCHEMA = ("snapshot_id bigint, remote_path string, content_hash string, server_modified timestamp, "
                "listed_at timestamp, copies bigint")


def streaming_listing_dedup(listing: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Collapse repeated listing entries, keeping every late page in its own snapshot.

    No watermark: rows are never dropped for lateness, so state holds one entry per
    distinct listing row (use a RocksDB state store for large listings)."""
    keys = ["snapshot_id", "remote_path", "content_hash", "server_modified"]
    grouped = listing.groupBy(*keys).agg(F.min("listed_at").alias("listed_at"), F.count(F.lit(1)).alias("copies"))
    _complete_mode(grouped, f"{out}/groups", f"{checkpoint}/groups")
    return _latest_complete(listing.sparkSession, f"{out}/groups", DEDUP_SCHEMA)
