"""Per-study version selection: newest, loaded, pending, import candidates and fallback.

Ids order versions: a higher id is newer. Flags are three-valued (NULL is "not yet
attempted") and are never coalesced away. Selections are aggregates with map-side
combining (``max_by``), so a study holding a large share of all versions still folds
in parallel before its single reduce row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLAGS = ["passes_validation", "loads_successfully", "currently_loaded"]


def is_true(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(False))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The highest-id version of every study, its flags copied as they are."""
    newest = F.max_by(F.struct("id", "aggregate_hash", *FLAGS), "id")
    return (versions.groupBy("study_id").agg(newest.alias("v"))
            .select("study_id", F.col("v.id").alias("study_version_id"), "v.aggregate_hash",
                    *[f"v.{f}" for f in FLAGS]))


def superseded_loaded(versions: DataFrame) -> DataFrame:
    """Loaded versions whose study has a newer version of any state."""
    newest = versions.groupBy("study_id").agg(F.max("id").alias("newest_version_id"))
    loaded = versions.filter(is_true("currently_loaded")).select(
        F.col("id").alias("study_version_id"), "study_id")
    return (loaded.join(newest, "study_id")
            .filter(F.col("study_version_id") < F.col("newest_version_id"))
            .select("study_version_id", "study_id", "newest_version_id"))


def active_versions(versions: DataFrame) -> DataFrame:
    """The version each study serves: its highest loaded id, with the number loaded."""
    return (versions.filter(is_true("currently_loaded"))
            .groupBy("study_id")
            .agg(F.max("id").alias("study_version_id"), F.count(F.lit(1)).alias("loaded_count")))


def loaded_invariant_violations(versions: DataFrame) -> DataFrame:
    """Studies with two or more versions marked loaded at once."""
    return (versions.filter(is_true("currently_loaded"))
            .groupBy("study_id")
            .agg(F.sort_array(F.collect_list("id")).alias("loaded_ids"),
                 F.max("id").alias("newest_loaded"), F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= 2)
            .select("study_id", "loaded_ids", "newest_loaded"))


def pending_validation(versions: DataFrame, studies: DataFrame) -> DataFrame:
    """Versions never validated whose study is known, whatever its availability."""
    return (versions.filter(F.col("passes_validation").isNull())
            .join(studies.select(F.col("id").alias("study_id"), "available"), "study_id")
            .select(F.col("id").alias("study_version_id"), "study_id", "aggregate_hash", "available"))


def eligible_versions(studies: DataFrame, versions: DataFrame, validations: DataFrame,
                      require_valid: bool = False) -> DataFrame:
    """Versions the import may try: the study is available, the version has a validation
    row (a passing one with ``require_valid``), and it has not failed to load."""
    runs = validations
    if require_valid:
        runs = runs.filter(is_true("success"))
    available = studies.filter(is_true("available")).select(F.col("id").alias("study_id"))
    return (versions
            .filter(F.col("loads_successfully").isNull() | F.col("loads_successfully"))
            .join(runs.select(F.col("study_version_id").alias("id")), "id", "left_semi")
            .join(available, "study_id", "left_semi"))


def import_candidates(studies: DataFrame, versions: DataFrame, validations: DataFrame,
                      require_valid: bool = False) -> DataFrame:
    """Per available study, its newest eligible version, unless that one is loaded already."""
    eligible = eligible_versions(studies, versions, validations, require_valid)
    best = F.max_by(F.struct("id", "passes_validation", "currently_loaded"), "id")
    return (eligible.groupBy("study_id").agg(best.alias("v"))
            .filter(~is_true("v.currently_loaded"))
            .select("study_id", F.col("v.id").alias("study_version_id"),
                    "v.passes_validation", "v.currently_loaded"))


def resolve_fallback(eligible: DataFrame, success: Column) -> DataFrame:
    """Closed form of the import-with-fallback loop.

    ``eligible`` holds each available study's eligible versions; ``success`` is the loader
    outcome of a version. Per study, versions are attempted newest first through the first
    success; nothing is attempted when the newest eligible one is already loaded. Each
    failure removes one version for good, so the loop that re-chooses a candidate after
    every failure attempts exactly these versions in this order.

    Returns one row per attempt with ``attempt_no`` (from 1 per study), ``success`` and
    ``final_loaded``. The per-study reduction is an aggregate; the numbering is a window
    over a study's attempted versions only.
    """
    from pyspark.sql import Window

    scored = eligible.withColumn("_ok", success)
    per_study = scored.groupBy("study_id").agg(
        F.max("id").alias("_newest"),
        F.max_by(is_true("currently_loaded"), "id").alias("_newest_loaded"),
        F.max(F.when(F.col("_ok"), F.col("id"))).alias("_winner"))
    attempts = (scored.join(per_study.filter(~F.col("_newest_loaded")), "study_id")
                .filter(F.col("_winner").isNull() | (F.col("id") >= F.col("_winner"))))
    order = Window.partitionBy("study_id").orderBy(F.col("id").desc())
    return (attempts
            .withColumn("attempt_no", F.row_number().over(order).cast("int"))
            .select("study_id", F.col("id").alias("study_version_id"), "attempt_no",
                    F.col("_ok").alias("success"),
                    F.coalesce(F.col("id") == F.col("_winner"), F.lit(False)).alias("final_loaded")))
