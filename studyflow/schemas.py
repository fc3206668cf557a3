"""Declared schemas of every input and catalog table.

Tables are always read with these schemas, never inferred, so a changed file layout fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LISTING = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("remote_path", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("server_modified", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

BLOBS = T.StructType([
    T.StructField("content_hash", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ORGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("org_name", T.StringType()),
])

STUDIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("study_name", T.StringType()),
    T.StructField("available", T.BooleanType()),
])

STUDY_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("aggregate_hash", T.StringType()),
    T.StructField("passes_validation", T.BooleanType()),
    T.StructField("loads_successfully", T.BooleanType()),
    T.StructField("currently_loaded", T.BooleanType()),
])

VERSION_FILES = T.StructType([
    T.StructField("study_version_id", T.LongType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified_date", T.StringType()),
])

RUNS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("study_version_id", T.LongType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("output", T.StringType()),
    T.StructField("time_added", T.LongType()),
])

ROSTER = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("institution", T.StringType()),
    T.StructField("approved", T.StringType()),
    T.StructField("approved_in_portal", T.StringType()),
])

PORTAL_USERS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
])

AUTHORITIES = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("authority", T.StringType()),
])

CANCER_STUDY = T.StructType([
    T.StructField("cancer_study_identifier", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type_of_cancer", T.StringType()),
    T.StructField("groups", T.StringType()),
    T.StructField("import_date", T.TimestampType()),
])

STUDY_ACCESS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("study_id", T.LongType()),
    T.StructField("content_hash", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "fetched_blobs": BLOBS,
    "loader_outcomes": T.StructType([
        T.StructField("study_version_id", T.LongType()), T.StructField("status_code", T.IntegerType()),
        T.StructField("output", T.StringType())]),
    "listing_snapshots": LISTING,
    "blobs": BLOBS,
    "study_access": STUDY_ACCESS,
    "orgs": ORGS,
    "studies": STUDIES,
    "study_versions": STUDY_VERSIONS,
    "version_files": VERSION_FILES,
    "validation_runs": RUNS,
    "import_runs": RUNS,
    "roster": ROSTER,
    "portal_users": PORTAL_USERS,
    "authorities": AUTHORITIES,
    "cancer_study": CANCER_STUDY,
}
