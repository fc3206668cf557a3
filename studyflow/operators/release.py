"""Packages of the portal's public studies for download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.hashing import block_hash
from studyflow.functions.paths import is_access_file
from studyflow.operators.access import study_authorities
from studyflow.operators.grants import public_studies
from studyflow.operators.portal import STUDY_KEY
from studyflow.session import stored

#: Paths that would leave the folder of their study.
OUTSIDE = r"^/|(^|/)\.\.(/|$)"


def release_files(cancer_study: DataFrame, versions: DataFrame, version_files: DataFrame, blobs: DataFrame,
                  ) -> tuple[DataFrame, DataFrame]:
    """What to release of each public study, and what is ``lacking`` from those held back.

    Both have a row per file: ``(cancer_study_identifier, file_path, study_version_id, content_hash, size_bytes,
    sha256)``, the last two null where no sound copy is stored. A study is released whole or not at all: one such
    file, or one whose path leads out of the study's folder, holds it back. Access lists are never released, as they
    hold email addresses. The contents are hashed where they are read and not moved."""
    chosen = (study_authorities(versions, version_files, blobs)
              .join(public_studies(cancer_study).withColumnRenamed(STUDY_KEY, "identifier"), "identifier", "left_semi")
              .groupBy(F.col("identifier").alias(STUDY_KEY)).agg(F.max("study_version_id").alias("study_version_id")))
    due = stored(chosen.join(version_files.filter(~is_access_file("file_path")), "study_version_id")
                 .select(STUDY_KEY, "file_path", "study_version_id", "content_hash").distinct(), "release-files")
    sums = (blobs.join(due.select("content_hash").distinct(), "content_hash", "left_semi")
            .select("content_hash", (block_hash("content") == F.col("content_hash")).alias("ok"),
                    F.octet_length("content").cast("bigint").alias("size_bytes"), F.sha2("content", 256).alias("sha256"))
            .filter("ok").groupBy("content_hash").agg(F.max("size_bytes").alias("size_bytes"),
                                                      F.max("sha256").alias("sha256")))
    checked = stored(due.join(sums, "content_hash", "left").select(*due.columns, "size_bytes", "sha256"), "release-sums")
    lacking = checked.filter(F.col("sha256").isNull() | F.col("file_path").rlike(OUTSIDE))
    return checked.join(lacking.select(STUDY_KEY).distinct(), STUDY_KEY, "left_anti"), lacking


def checksum_line(path: str = "file_path", digest: str = "sha256"):
    """A line of a checksum list as the ``sha256sum`` command reads it; it marks lines with escaped names by a backslash."""
    name = F.col(path)
    escaped = F.replace(F.replace(name, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    return F.concat(F.when(escaped != name, "\\").otherwise(""), digest, F.lit("  "), escaped)
