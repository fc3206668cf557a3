"""Lookups in the catalog by content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.operators.lookup import file_uses, index_manifest, indexed_files
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


def lookup_catalog(spark: SparkSession, root: str, wanted: DataFrame | None = None, index: str | None = None) -> DataFrame:
    """Where the catalog uses the files of the newest fetch batch, or those with a ``content_hash`` in ``wanted``.

    ``index`` names a manifest index that ``index_manifest`` wrote; without it, one is written first. A lookup reads
    only the part of it that can hold the wanted hashes."""
    t = Tables(spark, root)
    if index is None:
        index = f"{run_folder(spark, 'lookup')}/manifest"
        index_manifest(t.version_files, index)
    files = indexed_files(t.fetched_blobs if wanted is None else wanted, index)
    return file_uses(files, t.study_versions, t.studies, t.orgs)


LOOKUP_CATALOG_SQL = """
SELECT f.study_version_id, f.file_path, f.content_hash, v.study_id, o.org_name, s.study_name, v.currently_loaded
FROM version_files f LEFT JOIN study_versions v ON v.id = f.study_version_id
LEFT JOIN studies s ON s.id = v.study_id LEFT JOIN orgs o ON o.id = s.org_id
WHERE f.content_hash IN (SELECT content_hash FROM fetched_blobs)
"""
