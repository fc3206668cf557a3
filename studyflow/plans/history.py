"""Jobs that trace studies over time: moved folders, served versions and open data problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.operators import history
from studyflow.plans.listing import STUDY_FINGERPRINTS_SQL
from studyflow.sources.tables import Tables


def moved_studies(spark: SparkSession, root: str) -> DataFrame:
    """Study folders that were renamed or moved, which would otherwise start anew without history or access list."""
    return history.moved_studies(Tables(spark, root).listing_snapshots)


def serving_periods(spark: SparkSession, root: str) -> DataFrame:
    """Which version of each study the portal served when, to trace past analyses to their data."""
    t = Tables(spark, root)
    return history.serving_periods(t.study_versions, t.import_runs)


def open_data_problems(spark: SparkSession, root: str) -> DataFrame:
    """Each study's open data problems, for its curators, and the version in which each began."""
    t = Tables(spark, root)
    return history.open_data_problems(t.study_versions, t.validation_runs)


MOVED_STUDIES_SQL = f"""
WITH f AS ({STUDY_FINGERPRINTS_SQL}),
o AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS before
      FROM (SELECT DISTINCT snapshot_id FROM listing_snapshots)),
n AS (SELECT f.*, before FROM f JOIN o USING (snapshot_id) WHERE files > 0 AND before IS NOT NULL AND NOT EXISTS (
        FROM f p WHERE p.snapshot_id = before AND p.org_name = f.org_name AND p.study_name = f.study_name)),
g AS (SELECT f.*, o.snapshot_id AS after FROM f JOIN o ON o.before = f.snapshot_id WHERE files > 0 AND NOT EXISTS (
        FROM f p WHERE p.snapshot_id = o.snapshot_id AND p.org_name = f.org_name AND p.study_name = f.study_name))
SELECT n.snapshot_id, n.org_name, n.study_name, g.org_name AS old_org_name, g.study_name AS old_study_name,
       count(*) OVER w AS candidates
FROM n JOIN g ON g.after = n.snapshot_id AND g.fingerprint = n.fingerprint
WINDOW w AS (PARTITION BY n.snapshot_id, n.org_name, n.study_name)
QUALIFY row_number() OVER (PARTITION BY n.snapshot_id, n.org_name, n.study_name ORDER BY g.org_name, g.study_name) = 1
"""

SERVING_PERIODS_SQL = """
WITH r AS (SELECT i.id, v.study_id, i.study_version_id AS v, i.success, i.time_added
           FROM import_runs i JOIN study_versions v ON v.id = i.study_version_id),
e AS (SELECT r.*, (SELECT min(n.id) FROM r n WHERE n.study_id = r.study_id AND n.id > r.id
                     AND (NOT n.success OR n.v <> r.v)) AS ended,
             (SELECT CASE WHEN p.success THEN p.v END FROM r p
              WHERE p.study_id = r.study_id AND p.id = (SELECT max(q.id) FROM r q WHERE q.study_id = r.study_id AND q.id < r.id)
             ) AS earlier
      FROM r WHERE success)
SELECT e.id AS import_id, e.study_id, e.v AS study_version_id, e.time_added AS served_from, x.time_added AS served_to,
       ended IS NULL AS still_served
FROM e LEFT JOIN import_runs x ON x.id = e.ended WHERE earlier IS DISTINCT FROM e.v
"""

OPEN_DATA_PROBLEMS_SQL = """
WITH l AS (SELECT v.study_id, r.study_version_id AS v, r.output FROM validation_runs r
           JOIN study_versions v ON v.id = r.study_version_id
           WHERE r.id IN (SELECT max(id) FROM validation_runs GROUP BY study_version_id) AND r.output IS NOT NULL),
p AS (SELECT study_id, v, regexp_extract(line, '(?s)^(WARNING|ERROR): ([^:]+): line [0-9]+: (.+)$',
                                         ['level', 'file_name', 'message']) AS m
      FROM (SELECT study_id, v, unnest(regexp_split_to_array(output, '[\\r\\n]')) AS line FROM l)
      WHERE regexp_matches(line, '(?s)^(WARNING|ERROR): ([^:]+): line [0-9]+: (.+)$')),
n AS (SELECT study_id, m, v, count(*) AS lines FROM p GROUP BY ALL),
t AS (SELECT * FROM n WHERE v = (SELECT max(l.v) FROM l WHERE l.study_id = n.study_id))
SELECT study_id, m.level, m.file_name, m.message, v AS study_version_id, lines,
       (SELECT min(l.v) FROM l WHERE l.study_id = t.study_id AND l.v > coalesce(
          (SELECT max(k.v) FROM l k WHERE k.study_id = t.study_id
             AND NOT EXISTS (FROM n WHERE n.study_id = k.study_id AND n.v = k.v AND n.m = t.m)), -1)) AS since_version_id
FROM t
"""
