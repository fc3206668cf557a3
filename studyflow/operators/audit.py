"""Catalog audits: manifest blob state, orphans, sizes, per-org summaries, failure rates
and import latency. Foreign keys are not enforced in the catalog, so every reference is
checked with a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.labels import utc_month
from studyflow.operators.versions import is_true
from studyflow.sources.blobs import blob_state


def manifest_state(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Manifest rows with ``blob_state`` (good, corrupt, missing) and the good copy's size."""
    state = blob_state(blobs)
    label = (F.when(F.col("good_copies") > 0, "good").when(F.col("good_copies").isNotNull(), "corrupt")
             .otherwise("missing"))
    return (version_files.join(state, "content_hash", "left")
            .withColumn("blob_state", label)
            .withColumn("size_bytes", F.col("good_size")))


def version_manifest(orgs: DataFrame, studies: DataFrame, versions: DataFrame, version_files: DataFrame,
                     blobs: DataFrame) -> DataFrame:
    resolved = (versions.select(F.col("id").alias("study_version_id"), "study_id")
                .join(studies.select(F.col("id").alias("study_id"), "org_id", "study_name"), "study_id")
                .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id"))
    files = version_files.join(resolved.select("study_version_id"), "study_version_id", "left_semi")
    return (manifest_state(files, blobs).join(resolved, "study_version_id")
            .select("study_version_id", "study_id", "org_name", "study_name", "file_path", "content_hash",
                    "file_modified_date", "blob_state", "size_bytes"))


def manifest_blob_gaps(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    return (manifest_state(version_files, blobs).filter(F.col("blob_state") != "good")
            .select("study_version_id", "file_path", "content_hash", F.col("blob_state").alias("state")))


def version_size_summary(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    rows = manifest_state(version_files, blobs)
    good = F.col("blob_state") == "good"
    return (rows.groupBy("study_version_id")
            .agg(F.count(F.lit(1)).alias("files"), F.count_distinct("content_hash").alias("distinct_blobs"),
                 F.coalesce(F.sum(F.when(good, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
                 F.count(F.when(~good, 1)).alias("unreadable")))


def orphan_blobs(blobs: DataFrame, version_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored hashes no manifest and no listing refers to."""
    per_hash = (blobs.select("content_hash", F.length("content").alias("_n"), "fetched_at")
                .groupBy("content_hash")
                .agg(F.count(F.lit(1)).alias("copies"), F.sum("_n").cast("bigint").alias("bytes"),
                     F.max("fetched_at").alias("last_fetched")))
    return (per_hash.join(version_files.select("content_hash"), "content_hash", "left_anti")
            .join(raw.select("content_hash"), "content_hash", "left_anti"))


def catalog_orphans(orgs: DataFrame, studies: DataFrame, versions: DataFrame, version_files: DataFrame,
                    validations: DataFrame, imports: DataFrame) -> DataFrame:
    def dangling(child: DataFrame, name: str, ref: str, parent: DataFrame) -> DataFrame:
        return (child.select(F.col(ref).alias("missing_id"))
                .join(parent.select(F.col("id").alias("missing_id")), "missing_id", "left_anti")
                .groupBy("missing_id").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "missing_id", "rows"))
    return (dangling(studies, "studies", "org_id", orgs)
            .unionByName(dangling(versions, "study_versions", "study_id", studies))
            .unionByName(dangling(version_files, "version_files", "study_version_id", versions))
            .unionByName(dangling(validations, "validation_runs", "study_version_id", versions))
            .unionByName(dangling(imports, "import_runs", "study_version_id", versions)))


def org_summary(orgs: DataFrame, studies: DataFrame, versions: DataFrame, validations: DataFrame) -> DataFrame:
    """Per org id: studies, availability, loaded studies, versions and pending work.

    Counts fold upward (runs per version, versions per study, studies per org), so every
    step is an aggregate with map-side combining."""
    runs = validations.groupBy("study_version_id").agg(F.count(F.lit(1)).alias("_runs"))
    per_study = (versions.join(runs.withColumnRenamed("study_version_id", "id"), "id", "left")
                 .groupBy("study_id")
                 .agg(F.count(F.lit(1)).alias("_versions"),
                      F.count(F.when(F.col("passes_validation").isNull(), 1)).alias("_pending"),
                      F.count(F.when(F.col("loads_successfully") == F.lit(False), 1)).alias("_failed"),
                      F.bool_or(is_true("currently_loaded")).alias("_loaded"),
                      F.coalesce(F.sum("_runs"), F.lit(0)).alias("_runs")))
    per_org = (studies.select(F.col("id").alias("study_id"), "org_id", "available")
               .join(per_study, "study_id", "left")
               .groupBy("org_id")
               .agg(F.count(F.lit(1)).alias("studies"),
                    F.count(F.when(is_true("available"), 1)).alias("available_studies"),
                    F.count(F.when(is_true("_loaded"), 1)).alias("loaded_studies"),
                    F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("versions"),
                    F.coalesce(F.sum("_pending"), F.lit(0)).cast("bigint").alias("pending_validation"),
                    F.coalesce(F.sum("_failed"), F.lit(0)).cast("bigint").alias("failed_loads"),
                    F.coalesce(F.sum("_runs"), F.lit(0)).cast("bigint").alias("validation_runs")))
    zero = F.lit(0).cast("bigint")
    cols = ["studies", "available_studies", "loaded_studies", "versions", "pending_validation", "failed_loads",
            "validation_runs"]
    return (orgs.select(F.col("id").alias("org_id"), "org_name").join(per_org, "org_id", "left")
            .select("org_id", "org_name", *[F.coalesce(F.col(c), zero).alias(c) for c in cols]))


def validation_failure_rates(orgs: DataFrame, studies: DataFrame, versions: DataFrame,
                             validations: DataFrame) -> DataFrame:
    joined = (validations.select("study_version_id", "status_code", "time_added")
              .join(versions.select(F.col("id").alias("study_version_id"), "study_id"), "study_version_id")
              .join(studies.select(F.col("id").alias("study_id"), "org_id"), "study_id")
              .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id"))
    failed = ~F.coalesce(F.col("status_code").isin(0, 3), F.lit(False))
    return (joined.groupBy("org_name", utc_month("time_added").alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count(F.when(failed, 1)).alias("failures"),
                 F.count(F.when(F.col("status_code") == 3, 1)).alias("warnings"))
            .withColumn("failure_rate", F.col("failures") / F.col("runs")))


def import_latency(validations: DataFrame, imports: DataFrame) -> DataFrame:
    first_validation = (validations.filter(F.col("time_added").isNotNull())
                        .groupBy("study_version_id").agg(F.min("time_added").alias("first_validation")))
    timed = imports.filter(F.col("time_added").isNotNull())
    first_load = (timed.filter(F.col("success"))
                  .groupBy("study_version_id")
                  .agg(F.min("time_added").alias("first_load"),
                       F.min_by("id", F.struct("time_added", "id")).alias("_first_id")))
    before = (timed.select("study_version_id", "id").join(first_load.select("study_version_id", "_first_id"),
                                                          "study_version_id")
              .groupBy("study_version_id")
              .agg(F.count(F.when(F.col("id") < F.col("_first_id"), 1)).alias("attempts_before")))
    return (first_validation.join(first_load, "study_version_id").join(before, "study_version_id")
            .select("study_version_id", "first_validation", "first_load",
                    (F.col("first_load") - F.col("first_validation")).alias("latency_seconds"),
                    "attempts_before"))
