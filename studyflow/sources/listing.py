"""Complete listings of the remote store as flat DataFrames.

A raw listing has one row per file seen: ``snapshot_id, listed_at, remote_path,
content_hash, server_modified, size_bytes``. Paths split into org (segment 2), study
(segment 3) and the relative path below it; rows without all three are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.paths import (basename, has_study_path, is_access_file, nonempty, org_of,
                                       rest_of, study_of)
from studyflow.schemas import LISTING

FILE_KEYS = ["snapshot_id", "org_name", "study_name", "file_path"]


def newest(raw: DataFrame) -> DataFrame:
    """Rows of the highest snapshot id (the newest complete listing)."""
    top = raw.select(F.max("snapshot_id")).scalar()
    return raw.filter(F.col("snapshot_id") == top)


def with_parts(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``org_name``, ``study_name`` and ``file_path``."""
    return (raw.withColumn("org_name", org_of("remote_path"))
            .withColumn("study_name", study_of("remote_path"))
            .withColumn("file_path", rest_of("remote_path")))


def study_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that belong to a study, with their parts; repeats kept."""
    return with_parts(raw.filter(has_study_path("remote_path")))


def split_listing(raw: DataFrame) -> DataFrame:
    """One row per distinct (snapshot, org, study, path, hash): latest modified time and
    the access-list flag."""
    return (study_rows(raw)
            .groupBy(*FILE_KEYS, "content_hash")
            .agg(F.max("server_modified").alias("modified"))
            .withColumn("is_access", is_access_file("file_path")))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows that cannot belong to a study, collapsed with their copy count and a reason."""
    org, study = org_of("remote_path"), study_of("remote_path")
    reason = F.when(nonempty(org) & nonempty(study), "no_study_path").otherwise("malformed")
    return (raw.filter(~has_study_path("remote_path"))
            .groupBy("snapshot_id", "remote_path", "content_hash")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("reason", reason))


def allowed_folders(raw: DataFrame, folders: DataFrame, column: str = "org_name") -> DataFrame:
    """Raw rows whose top-level folder equals one of ``folders`` exactly; repeats kept."""
    names = folders.select(F.col(column).alias("_folder")).distinct()
    return (raw.join(names, org_of("remote_path") == F.col("_folder"), "left_semi")
            .select(*LISTING.fieldNames()))


def access_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose last path segment is exactly ``access.txt``."""
    return raw.filter(basename("remote_path") == "access.txt")


def adapt_listing(df: DataFrame, column_map: dict[str, str | Column],
                  snapshot_id: int | Column | None = None) -> DataFrame:
    """Map any inventory table onto the listing schema.

    ``column_map`` names, for each listing column, the source column or an expression.
    Missing ``listed_at``/``server_modified`` become NULL; ``snapshot_id`` may be given
    as a constant for a single-listing inventory.
    """
    cols = []
    for field in LISTING.fields:
        src = column_map.get(field.name)
        if src is None and field.name == "snapshot_id" and snapshot_id is not None:
            src = snapshot_id if isinstance(snapshot_id, Column) else F.lit(snapshot_id)
        if src is None:
            expr = F.lit(None)
        elif isinstance(src, str):
            expr = F.col(src)
        else:
            expr = src
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)
