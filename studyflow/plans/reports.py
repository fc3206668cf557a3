"""Status and history reports of the dashboard, and their derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import reports, versions
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


def study_status(spark: SparkSession, root: str) -> DataFrame:
    """Per study: the newest version's flags and whether an older version is still serving."""
    t = Tables(spark, root)
    return reports.study_status(t.orgs, t.studies, t.study_versions)


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.latest_versions(Tables(spark, root).study_versions)


def superseded_loaded_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.superseded_loaded(Tables(spark, root).study_versions)


def active_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.active_versions(Tables(spark, root).study_versions)


def loaded_invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    return versions.loaded_invariant_violations(Tables(spark, root).study_versions)


def pending_validation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return versions.pending_validation(t.study_versions, t.studies)


def import_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return versions.import_candidates(t.studies, t.study_versions, t.validation_runs)


def latest_imports(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_imports(Tables(spark, root).import_runs)


def version_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.version_history(t.study_versions, t.validation_runs, t.import_runs)


def ordered_status_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.ordered_status(study_status(spark, root)).select(
        "position", "org_id", "study_id", "study_version_id")


def study_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Drilldown of the study with the most validation runs (ties to the lowest id)."""
    t = Tables(spark, root)
    history = reports.version_history(t.study_versions, t.validation_runs, t.import_runs)
    return reports.study_drilldown(history, reports.busiest_study(t.study_versions, t.validation_runs))


def run_status_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.run_status_labels(t.validation_runs, t.import_runs)


def study_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.health(study_status(spark, root))


def dashboard_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write both reports as JSON records and read the status records back."""
    out = out or run_folder(spark, "dashboard")
    reports.export_json(study_status(spark, root), f"{out}/study_status")
    reports.export_json(version_history(spark, root), f"{out}/version_history")
    schema = ("org_id bigint, org_name string, study_id bigint, study_name string, available int, "
              "study_version_id bigint, current_version_passes_validation int, "
              "current_version_loads_successfully int, current_version_loaded int, "
              "previous_version_loaded int")
    return spark.read.schema(schema).json(f"{out}/study_status")


def import_logs(spark: SparkSession, root: str, out: str | None = None,
                command: str = "import-study") -> DataFrame:
    """One cumulative import log per version; each log is also written as its own file."""
    logs = reports.import_log_blocks(Tables(spark, root).import_runs, command)
    out = out or run_folder(spark, "import-logs")
    logs.write.mode("errorifexists").parquet(f"{out}/logs.parquet")
    logs = spark.read.parquet(f"{out}/logs.parquet")
    reports.write_log_files(logs, f"{out}/files").write.mode("errorifexists").parquet(f"{out}/written")
    return logs


def fallback_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Fallback resolution with the rule that a load fails when the version's aggregate
    hash ends in 'a', 'b' or 'c'."""
    t = Tables(spark, root)
    eligible = versions.eligible_versions(t.studies, t.study_versions, t.validation_runs)
    outcome = ~F.substring(F.col("aggregate_hash"), -1, 1).isin("a", "b", "c")
    return versions.resolve_fallback(eligible, outcome)


STUDY_STATUS_SQL = """
WITH newest AS (SELECT study_id, max(id) AS vid FROM study_versions GROUP BY study_id),
older AS (
  SELECT v.study_id, bool_or(v.currently_loaded) AS loaded
  FROM study_versions v JOIN newest n ON v.study_id = n.study_id AND v.id < n.vid
  GROUP BY v.study_id)
SELECT o.id AS org_id, o.org_name, s.id AS study_id, s.study_name, s.available,
       v.id AS study_version_id,
       v.passes_validation AS current_version_passes_validation,
       v.loads_successfully AS current_version_loads_successfully,
       v.currently_loaded AS current_version_loaded,
       CASE WHEN coalesce(older.loaded, false) THEN NOT coalesce(v.currently_loaded, false) END
         AS previous_version_loaded
FROM newest n
JOIN study_versions v ON v.id = n.vid
JOIN studies s ON s.id = n.study_id
JOIN orgs o ON o.id = s.org_id
LEFT JOIN older ON older.study_id = n.study_id
"""

LATEST_VERSIONS_SQL = """
SELECT study_id, id AS study_version_id, aggregate_hash, passes_validation, loads_successfully,
       currently_loaded
FROM study_versions
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY id DESC) = 1
"""

SUPERSEDED_LOADED_VERSIONS_SQL = """
SELECT v.id AS study_version_id, v.study_id, n.newest_version_id
FROM study_versions v
JOIN (SELECT study_id, max(id) AS newest_version_id FROM study_versions GROUP BY study_id) n
  ON n.study_id = v.study_id
WHERE v.currently_loaded AND v.id < n.newest_version_id
"""

ACTIVE_VERSIONS_SQL = """
SELECT study_id, max(id) AS study_version_id, count(*) AS loaded_count
FROM study_versions WHERE currently_loaded GROUP BY study_id
"""

LOADED_INVARIANT_VIOLATIONS_SQL = """
SELECT study_id, list(id ORDER BY id) AS loaded_ids, max(id) AS newest_loaded
FROM study_versions WHERE currently_loaded GROUP BY study_id HAVING count(*) >= 2
"""

PENDING_VALIDATION_SQL = """
SELECT v.id AS study_version_id, v.study_id, v.aggregate_hash, s.available
FROM study_versions v JOIN studies s ON s.id = v.study_id
WHERE v.passes_validation IS NULL
"""

IMPORT_CANDIDATES_SQL = """
WITH eligible AS (
  SELECT v.* FROM study_versions v JOIN studies s ON s.id = v.study_id
  WHERE s.available AND (v.loads_successfully IS NULL OR v.loads_successfully)
    AND EXISTS (SELECT 1 FROM validation_runs r WHERE r.study_version_id = v.id)),
best AS (
  SELECT * FROM eligible QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY id DESC) = 1)
SELECT study_id, id AS study_version_id, passes_validation, currently_loaded
FROM best WHERE NOT coalesce(currently_loaded, false)
"""

LATEST_IMPORTS_SQL = """
SELECT study_version_id, id AS import_id, success, status_code, time_added
FROM import_runs
QUALIFY row_number() OVER (PARTITION BY study_version_id ORDER BY id DESC) = 1
"""

VERSION_HISTORY_SQL = """
WITH li AS (SELECT * FROM import_runs
            QUALIFY row_number() OVER (PARTITION BY study_version_id ORDER BY id DESC) = 1)
SELECT v.id AS study_version_id, v.study_id, v.passes_validation, v.loads_successfully,
       v.currently_loaded, r.id AS validation_id, r.success AS validation_success,
       r.status_code AS validation_status_code, r.time_added AS validation_time_added,
       li.id AS import_id, li.success AS import_success, li.status_code AS import_status_code,
       li.time_added AS import_time_added
FROM validation_runs r
JOIN study_versions v ON v.id = r.study_version_id
LEFT JOIN li ON li.study_version_id = v.id
"""

ORDERED_STATUS_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY org_id DESC, study_id DESC, study_version_id DESC) AS position,
       org_id, study_id, study_version_id
FROM ({STUDY_STATUS_SQL}) st
"""

_LABEL = "CASE {c} WHEN 0 THEN 'SUCCESS' WHEN 3 THEN 'WARNING' ELSE 'ERROR' END"
_TIME = ("CASE WHEN {c} IS NOT NULL THEN strftime(make_timestamp(CAST({c} AS BIGINT) * 1000000), "
         "'%-d %b %Y %-H:%-M:%-S') END")

STUDY_DRILLDOWN_SQL = f"""
WITH counts AS (
  SELECT v.study_id, count(*) AS n FROM validation_runs r JOIN study_versions v ON v.id = r.study_version_id
  GROUP BY v.study_id),
pick AS (SELECT study_id FROM counts ORDER BY n DESC, study_id LIMIT 1),
h AS ({VERSION_HISTORY_SQL})
SELECT study_version_id, validation_id, {_LABEL.format(c="validation_status_code")} AS validation_label,
       import_id, {_LABEL.format(c="import_status_code")} AS import_label,
       {_TIME.format(c="import_time_added")} AS import_time
FROM h WHERE study_id IN (SELECT study_id FROM pick)
"""

RUN_STATUS_LABELS_SQL = f"""
SELECT 'validation' AS kind, id AS run_id, study_version_id,
       coalesce(status_code IN (0, 3), false) AS is_success, success AS recorded_success,
       {_LABEL.format(c="status_code")} AS label, {_TIME.format(c="time_added")} AS when_text
FROM validation_runs
UNION ALL
SELECT 'import', id, study_version_id, coalesce(status_code IN (0, 3), false), success,
       {_LABEL.format(c="status_code")}, {_TIME.format(c="time_added")}
FROM import_runs
"""

STUDY_HEALTH_SQL = f"""
SELECT study_id, current_version_loaded, previous_version_loaded,
       CASE WHEN coalesce(current_version_loaded, false) OR coalesce(previous_version_loaded, false)
              THEN 'positive'
            WHEN current_version_loaded IS NULL AND previous_version_loaded IS NULL THEN 'neutral'
            ELSE 'negative' END AS health
FROM ({STUDY_STATUS_SQL}) st
"""

DASHBOARD_EXPORT_SQL = f"""
SELECT org_id, org_name, study_id, study_name, CAST(available AS INT) AS available, study_version_id,
       CAST(current_version_passes_validation AS INT) AS current_version_passes_validation,
       CAST(current_version_loads_successfully AS INT) AS current_version_loads_successfully,
       CAST(current_version_loaded AS INT) AS current_version_loaded,
       CAST(previous_version_loaded AS INT) AS previous_version_loaded
FROM ({STUDY_STATUS_SQL}) st
"""

IMPORT_LOGS_SQL = """
SELECT study_version_id, count(*) AS attempts, arg_max(success, id) AS last_success,
       string_agg('===================================' || chr(10) || coalesce(CAST(time_added AS VARCHAR), '')
                  || chr(10) || 'import-study' || chr(10) || coalesce(output, '') || chr(10)
                  || '===================================' || chr(10), '' ORDER BY id) AS log
FROM import_runs GROUP BY study_version_id
"""

FALLBACK_ATTEMPTS_SQL = """
WITH eligible AS (
  SELECT v.*, right(v.aggregate_hash, 1) NOT IN ('a', 'b', 'c') AS ok
  FROM study_versions v JOIN studies s ON s.id = v.study_id
  WHERE s.available AND (v.loads_successfully IS NULL OR v.loads_successfully)
    AND EXISTS (SELECT 1 FROM validation_runs r WHERE r.study_version_id = v.id)),
per AS (
  SELECT study_id, arg_max(coalesce(currently_loaded, false), id) AS newest_loaded,
         max(CASE WHEN ok THEN id END) AS winner
  FROM eligible GROUP BY study_id)
SELECT e.study_id, e.id AS study_version_id,
       CAST(row_number() OVER (PARTITION BY e.study_id ORDER BY e.id DESC) AS INT) AS attempt_no,
       e.ok AS success, coalesce(e.id = p.winner, false) AS final_loaded
FROM eligible e JOIN per p ON p.study_id = e.study_id
WHERE NOT p.newest_loaded AND (p.winner IS NULL OR e.id >= p.winner)
"""
