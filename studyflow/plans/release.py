"""The release of public studies for download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.operators.lifecycle import materialize
from studyflow.operators.release import checksum_line, release_files
from studyflow.plans.access import STUDY_AUTHORITIES_SQL
from studyflow.plans.catalog import BLOCK_HASH
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


def public_data_release(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Package the public studies for download, with checksums that anyone can verify.

    Writes each study's files to ``out/files/<version>/<path>``, its checksums to
    ``out/checksums/study_version_id=<version>`` in the form that ``sha256sum -c`` reads, and the files that hold a
    study back to ``out/held_back``. Returns one row per released file, once all are written."""
    out = out or run_folder(spark, "release")
    t = Tables(spark, root)
    files, lacking = release_files(t.cancer_study, t.study_versions, t.version_files, t.blobs)
    lacking.write.mode("errorifexists").parquet(f"{out}/held_back")
    materialize(files, t.blobs, f"{out}/files").write.mode("errorifexists").parquet(f"{out}/written")
    (files.select("study_version_id", checksum_line().alias("value")).repartition("study_version_id")
     .write.mode("errorifexists").partitionBy("study_version_id").text(f"{out}/checksums"))
    return files.drop("content_hash")


PUBLIC_DATA_RELEASE_SQL = f"""
WITH p AS (SELECT identifier, max(study_version_id) AS study_version_id FROM ({STUDY_AUTHORITIES_SQL})
           WHERE identifier IN (SELECT cancer_study_identifier FROM cancer_study WHERE groups = 'PUBLIC') GROUP BY ALL),
g AS (SELECT DISTINCT content_hash, octet_length(content) AS size_bytes, sha256(content) AS sha256
      FROM blobs WHERE {BLOCK_HASH} = content_hash),
f AS (SELECT DISTINCT identifier AS cancer_study_identifier, file_path, study_version_id, size_bytes, sha256
      FROM p JOIN version_files v USING (study_version_id) LEFT JOIN g USING (content_hash)
      WHERE regexp_extract(file_path, '[^/]*$') <> 'access.txt')
SELECT * FROM f WHERE cancer_study_identifier NOT IN (SELECT cancer_study_identifier FROM f WHERE sha256 IS NULL)
"""
