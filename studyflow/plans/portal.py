"""Loading imported studies into the portal's own tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import portal, rebuild
from studyflow.plans.access import ADMINS, LINES_SQL, METADATA_ENTRIES_SQL, STUDY_META_FILES_SQL, _strip
from studyflow.plans.contents import MUTATION_LINES_SQL
from studyflow.plans.lifecycle import IMPORT_ATTEMPT_OUTCOMES_SQL, import_attempt_outcomes
from studyflow.plans.reports import ACTIVE_VERSIONS_SQL
from studyflow.session import path_exists, run_folder, stored
from studyflow.sources.tables import Tables

STUDY_SAMPLES = "cancer_study_identifier string, sample_id string"


def portal_study_load(spark: SparkSession, root: str, out: str | None = None, state: str | None = None,
                      loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Load tonight's imported studies into the portal with their samples; take out those whose load failed.

    Writes the next ``cancer_study`` and ``study_samples`` (a row per study identifier and sample), the versions and the
    import runs. ``state`` names the folder of an earlier load, whose studies and samples are kept up to date.
    Returns one row per study of the portal; version and samples are null for those not loaded now."""
    out = out or run_folder(spark, "portal-load")
    t = Tables(spark, root, state=state)
    import_attempt_outcomes(spark, root, out, state=state)
    before = f"{state}/study_samples.parquet"
    held = (spark.read.schema(STUDY_SAMPLES).parquet(before) if state and path_exists(spark, before)
            else spark.createDataFrame([], STUDY_SAMPLES))
    studies, samples, loaded = portal.load_studies(
        spark.read.parquet(f"{out}/attempts"), t.version_files, t.blobs, t.cancer_study, held,
        loaded_at or datetime.datetime.now(datetime.timezone.utc))
    studies.write.mode("errorifexists").parquet(f"{out}/cancer_study.parquet")
    samples.write.mode("errorifexists").parquet(f"{out}/study_samples.parquet")
    loaded.write.mode("errorifexists").parquet(f"{out}/loaded")
    key = portal.STUDY_KEY
    counts = spark.read.schema(STUDY_SAMPLES).parquet(f"{out}/study_samples.parquet").groupBy(key).agg(
        F.count(F.lit(1)).alias("samples"))
    return (spark.read.schema(t.cancer_study.schema).parquet(f"{out}/cancer_study.parquet")
            .join(spark.read.schema(loaded.schema).parquet(f"{out}/loaded"), key, "left").join(counts, key, "left")
            .select(key, "name", "type_of_cancer", "study_version_id",
                    F.when(F.col("study_version_id").isNotNull(), F.coalesce("samples", F.lit(0))).alias("samples")))


def portal_rebuild(spark: SparkSession, root: str, out: str | None = None,
                   loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Rebuild the portal's study data from the catalog after its database was lost.

    Writes ``cancer_study``, ``study_samples``, ``mutations`` and ``authorities``. Without ``loaded_at``, the
    import dates stay null, so that a second rebuild writes the same rows. Returns one row per study with the number
    of its samples, mutations and users."""
    out = out or run_folder(spark, "portal-rebuild")
    t = Tables(spark, root)
    new = rebuild.rebuild(t.study_versions, t.version_files, t.blobs, t.study_access)
    key = portal.STUDY_KEY
    (new.studies.select(key, "name", "type_of_cancer", F.lit(None).cast("string").alias("groups"),
                        F.lit(loaded_at).cast("timestamp").alias("import_date"))
     .write.mode("errorifexists").parquet(f"{out}/cancer_study.parquet"))
    users = stored(new.users, "portal-users")
    rebuild.grants(users).write.mode("errorifexists").parquet(f"{out}/authorities.parquet")
    rows = new.studies
    for name, table, count in (("study_samples", new.samples, "samples"), ("mutations", new.mutations, "mutations")):
        table.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
        written = spark.read.schema(table.schema).parquet(f"{out}/{name}.parquet")
        rows = rows.join(written.groupBy(key).agg(F.count(F.lit(1)).alias(count)), key, "left")
    return (rows.join(users.groupBy(key).agg(F.count(F.lit(1)).alias("users")), key)
            .fillna(0, ["samples", "mutations"])
            .select(key, "name", "type_of_cancer", "study_version_id", "samples", "mutations", "users"))


PORTAL_STUDY_LOAD_SQL = f"""
WITH tried AS (
  SELECT a.study_version_id, a.success, m.identifier, m.type_of_cancer, {_strip("n.value")} AS name
  FROM ({IMPORT_ATTEMPT_OUTCOMES_SQL}) a JOIN ({STUDY_META_FILES_SQL}) m USING (study_version_id)
  LEFT JOIN (SELECT * FROM ({METADATA_ENTRIES_SQL}) e WHERE key = 'name') n USING (content_hash)
  WHERE m.identifier <> ''),
loaded AS (SELECT * FROM tried WHERE success QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY study_version_id DESC) = 1),
samples AS (
  SELECT vf.study_version_id, count(DISTINCT string_split(l.line, chr(9))[1]) AS samples
  FROM version_files vf JOIN ({LINES_SQL}) l USING (content_hash)
  WHERE vf.file_path = 'data_clinical_sample.txt' AND l.line NOT LIKE '#%' GROUP BY vf.study_version_id)
SELECT identifier AS cancer_study_identifier, name, type_of_cancer, study_version_id, coalesce(samples, 0) AS samples
FROM loaded LEFT JOIN samples USING (study_version_id)
UNION ALL
SELECT cancer_study_identifier, name, type_of_cancer, NULL, NULL FROM cancer_study
WHERE cancer_study_identifier NOT IN (SELECT identifier FROM tried)
"""

PORTAL_REBUILD_SQL = f"""
WITH v AS (
  SELECT a.study_id, a.study_version_id, m.identifier, m.type_of_cancer, {_strip("n.value")} AS name
  FROM ({ACTIVE_VERSIONS_SQL}) a JOIN ({STUDY_META_FILES_SQL}) m USING (study_version_id)
  LEFT JOIN (SELECT * FROM ({METADATA_ENTRIES_SQL}) e WHERE key = 'name') n USING (content_hash)
  WHERE m.identifier <> ''
  QUALIFY row_number() OVER (PARTITION BY m.identifier ORDER BY a.study_version_id DESC) = 1),
s AS (SELECT study_version_id, count(DISTINCT string_split(l.line, chr(9))[1]) AS samples
      FROM version_files f JOIN ({LINES_SQL}) l USING (content_hash)
      WHERE f.file_path = 'data_clinical_sample.txt' AND l.line NOT LIKE '#%' GROUP BY ALL),
m AS (SELECT study_id, count(*) AS mutations FROM ({MUTATION_LINES_SQL}) GROUP BY ALL),
a AS (SELECT study_id, arg_max(content_hash, id) AS content_hash FROM study_access GROUP BY ALL),
u AS (SELECT study_id, {_strip("line")} AS email FROM a JOIN ({LINES_SQL}) l USING (content_hash))
SELECT identifier AS cancer_study_identifier, name, type_of_cancer, study_version_id,
       coalesce(samples, 0) AS samples, coalesce(mutations, 0) AS mutations,
       {len(ADMINS)} + (SELECT count(DISTINCT email) FROM u WHERE u.study_id = v.study_id
                        AND email NOT IN ('', {", ".join(f"'{a}'" for a in ADMINS)})) AS users
FROM v LEFT JOIN s USING (study_version_id) LEFT JOIN m USING (study_id)
"""
