"""Access-list, metadata, grant and user jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.operators import access, grants, users
from studyflow.operators.access import ADMINS
from studyflow.session import run_folder
from studyflow.sources.tables import Tables


def access_file_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.access_file_lines(t.listing_snapshots, t.blobs)


def email_line_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.email_line_check(t.listing_snapshots, t.blobs)


def access_file_validity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.access_file_validity(t.listing_snapshots, t.blobs)


def access_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid access lists per study folder with the snapshot first listing them; known
    studies' lists are recorded as access rows after all earlier ones, whether or not a version was made."""
    from studyflow.operators.catalog import known_studies
    from studyflow.operators.ids import assign_ids

    t = Tables(spark, root)
    history = access.access_history(t.listing_snapshots, t.blobs)
    out = out or run_folder(spark, "access-history")
    history.write.mode("errorifexists").parquet(f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    names = known_studies(t.orgs, t.studies).select("study_id", "org_name", "study_name")
    recorded = t.study_access.join(names, "study_id").select("org_name", "study_name", "content_hash")
    rows = (history.join(recorded, ["org_name", "study_name", "content_hash"], "left_anti")
            .join(names.groupBy("org_name", "study_name").agg(F.min("study_id").alias("study_id")), ["org_name", "study_name"])
            .select("study_id", "content_hash", "first_snapshot"))
    fresh = assign_ids(rows, t.study_access, [F.col("first_snapshot"), F.col("study_id"), F.col("content_hash")])
    (t.study_access.unionByName(fresh.select("id", "study_id", "content_hash")).write.mode("errorifexists").parquet(f"{out}/study_access.parquet"))
    return history


def access_periods(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each email stood on a study's access list in force, for audits."""
    t = Tables(spark, root)
    return access.access_periods(t.orgs, t.studies, t.study_access, t.listing_snapshots, t.blobs)


def latest_access_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.latest_access_files(access.access_history(t.listing_snapshots, t.blobs))


def metadata_entries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.metadata_entries(t.version_files, t.blobs)


def study_meta_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.study_meta_files(t.version_files, t.blobs)


def study_authorities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.study_authorities(t.study_versions, t.version_files, t.blobs)


def authorized_emails(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return access.authorized_emails(t.orgs, t.studies, t.study_versions, t.listing_snapshots, t.blobs)


def unknown_access_emails(spark: SparkSession, root: str) -> DataFrame:
    """Addresses on current access lists of loaded studies with no portal account."""
    t = Tables(spark, root)
    names = access.loaded_study_names(t.orgs, t.studies, t.study_versions)
    texts = access.verified_texts(t.blobs, access.listed_access_hashes(t.listing_snapshots))
    emails = access.current_access_emails(names, t.listing_snapshots, texts)
    return emails.join(t.portal_users.select("email"), "email", "left_anti").select("study_id", "email")


def _desired(t: Tables) -> DataFrame:
    return grants.desired_grants(t.orgs, t.studies, t.study_versions, t.version_files, t.blobs,
                                 t.listing_snapshots)


def grant_sync_additive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Missing grants of every resynced study; they are appended to the next authorities."""
    t = Tables(spark, root)
    new = grants.missing_grants(_desired(t), t.authorities)
    out = out or run_folder(spark, "grants-additive")
    new.write.mode("errorifexists").parquet(f"{out}/inserted")
    inserted = spark.read.parquet(f"{out}/inserted")
    t.authorities.unionByName(inserted).write.mode("errorifexists").parquet(f"{out}/authorities.parquet")
    return inserted


def grant_sync_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The next authorities table after revoking and rewriting every resynced authority."""
    t = Tables(spark, root)
    out = out or run_folder(spark, "grants-replace")
    grants.replace_grants(_desired(t), t.authorities).write.mode("errorifexists").parquet(
        f"{out}/authorities.parquet")
    return spark.read.parquet(f"{out}/authorities.parquet")


def revoked_grants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    resynced = access.study_authorities(t.study_versions, t.version_files, t.blobs).select("authority").distinct()
    return grants.revoked_grants(resynced, t.authorities)


def grant_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grants.grant_drift(_desired(t), t.authorities)


def missing_grants_substring(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grants.missing_grants_substring(_desired(t), t.authorities)


def identifier_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return grants.identifier_conflicts(study_authorities(spark, root))


def public_studies(spark: SparkSession, root: str) -> DataFrame:
    return grants.public_studies(Tables(spark, root).cancer_study)


def public_grants(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grants of every public study to every enabled synced user; inserted into authorities."""
    t = Tables(spark, root)
    new = users.public_grants(users.incoming_users(t.roster), grants.public_studies(t.cancer_study),
                              t.authorities)
    out = out or run_folder(spark, "public-grants")
    new.write.mode("errorifexists").parquet(f"{out}/inserted")
    inserted = spark.read.parquet(f"{out}/inserted")
    t.authorities.unionByName(inserted).write.mode("errorifexists").parquet(f"{out}/authorities.parquet")
    return inserted


def dangling_grants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grants.dangling_grants(t.authorities, t.portal_users, t.cancer_study)


def normalize_roster(spark: SparkSession, root: str) -> DataFrame:
    return users.normalize_roster(Tables(spark, root).roster)


def missing_admins(spark: SparkSession, root: str) -> DataFrame:
    return users.missing_admins(Tables(spark, root).roster)


def roster_processed_marks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Processed marks; the updated sheet is written back in row order."""
    t = Tables(spark, root)
    marks = users.roster_processed_marks(t.roster)
    out = out or run_folder(spark, "roster")
    sheet = (t.roster.join(marks.select("row_no", "new_value"), "row_no")
             .withColumn("approved_in_portal", F.col("new_value")).drop("new_value")
             .orderBy("row_no"))
    sheet.write.mode("errorifexists").option("header", True).csv(f"{out}/roster")
    return marks


def duplicate_roster_emails(spark: SparkSession, root: str) -> DataFrame:
    return users.duplicate_roster_emails(Tables(spark, root).roster)


def stale_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return users.stale_users(t.roster, t.portal_users)


def user_sync(spark: SparkSession, root: str, out: str | None = None,
              grant_public: bool = False) -> DataFrame:
    """Upsert users from the roster and admins; write the changed users and marked sheet."""
    t = Tables(spark, root)
    plan = users.user_sync(t.roster, t.portal_users)
    out = out or run_folder(spark, "users")
    plan.write.mode("errorifexists").parquet(f"{out}/plan")
    result = spark.read.parquet(f"{out}/plan")
    result.filter(F.col("action") != "unchanged").write.mode("errorifexists").parquet(f"{out}/changes")
    result.select("email", "name", "enabled").write.mode("errorifexists").parquet(f"{out}/portal_users.parquet")
    roster_processed_marks(spark, root, out)
    if grant_public:
        public_grants(spark, root, f"{out}/public")
    return result


# A verified blob copy, for contents of at most one 4 MiB block (all test blobs).
GOOD_BLOBS_SQL = """
SELECT content_hash, arg_min(content, fetched_at) AS content FROM blobs
WHERE CASE WHEN octet_length(content) = 0 THEN sha256('')
           ELSE sha256(unhex(sha256(content))) END = content_hash
GROUP BY content_hash
"""

# Python's whitespace set, for stripping.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _email(c: str) -> str:
    return "regexp_full_match(" + c + r", '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+')"


LINES_SQL = f"""
SELECT content_hash, CAST(generate_subscripts(arr, 1) - 1 AS INT) AS pos, unnest(arr) AS line
FROM (SELECT content_hash, list_filter(regexp_split_to_array(decode(content), '[\\r\\n]'), lambda x: x <> '') AS arr
      FROM ({GOOD_BLOBS_SQL}) g) a
"""

ACCESS_HASHES_SQL = """
SELECT DISTINCT content_hash FROM listing_snapshots WHERE regexp_extract(remote_path, '[^/]*$') = 'access.txt'
"""

ACCESS_FILE_LINES_SQL = f"""
SELECT content_hash, pos, line, {_strip("line")} AS stripped
FROM ({LINES_SQL}) l WHERE content_hash IN ({ACCESS_HASHES_SQL})
"""

EMAIL_LINE_CHECK_SQL = f"""
SELECT content_hash, pos, stripped, {_email("stripped")} AS is_email FROM ({ACCESS_FILE_LINES_SQL}) x
"""

_VALIDITY_SQL = f"""
SELECT g.content_hash, CAST(coalesce(n.lines, 0) AS INT) AS lines, CAST(coalesce(n.bad, 0) AS INT) AS bad_lines
FROM ({GOOD_BLOBS_SQL}) g
LEFT JOIN (SELECT content_hash, count(*) AS lines,
                  count(*) FILTER (WHERE NOT {_email(_strip("line"))}) AS bad
           FROM ({LINES_SQL}) l GROUP BY content_hash) n USING (content_hash)
"""

ACCESS_FILE_VALIDITY_SQL = f"""
SELECT h.content_hash, v.content_hash IS NOT NULL AS readable, v.lines, v.bad_lines,
       coalesce(v.bad_lines = 0, false) AS is_valid
FROM ({ACCESS_HASHES_SQL}) h LEFT JOIN ({_VALIDITY_SQL}) v USING (content_hash)
"""

_PARSED = """
SELECT * FROM (SELECT *, string_split(remote_path, '/') AS seg FROM listing_snapshots) l
"""

ACCESS_HISTORY_SQL = f"""
WITH r AS (
  SELECT seg[2] AS org_name, seg[3] AS study_name, content_hash, min(snapshot_id) AS first_snapshot
  FROM ({_PARSED}) p
  WHERE coalesce(seg[2], '') <> '' AND coalesce(seg[3], '') <> '' AND array_to_string(seg[4:], '/') <> ''
    AND seg[-1] = 'access.txt'
  GROUP BY ALL)
SELECT r.org_name, r.study_name, r.content_hash, r.first_snapshot, v.lines AS emails
FROM r JOIN ({_VALIDITY_SQL}) v USING (content_hash) WHERE v.bad_lines = 0
"""

LATEST_ACCESS_FILES_SQL = f"""
SELECT org_name, study_name, content_hash, first_snapshot FROM ({ACCESS_HISTORY_SQL}) h
QUALIFY row_number() OVER (PARTITION BY org_name, study_name ORDER BY first_snapshot DESC, content_hash DESC) = 1
"""

ACCESS_PERIODS_SQL = f"""
WITH a AS (SELECT o.org_name, s.study_name, a.content_hash, a.id FROM study_access a
           JOIN studies s ON s.id = a.study_id JOIN orgs o ON o.id = s.org_id),
l AS (SELECT org_name, study_name, 0 AS k, arg_max(content_hash, id) AS content_hash FROM a GROUP BY ALL
      UNION ALL
      SELECT org_name, study_name, first_snapshot, max(content_hash) FROM ({ACCESS_HISTORY_SQL}) h
      WHERE (org_name, study_name, content_hash) NOT IN (SELECT (org_name, study_name, content_hash) FROM a)
      GROUP BY ALL),
t AS (SELECT DISTINCT content_hash, {_strip("line")} AS email FROM ({LINES_SQL}) x
      WHERE content_hash IN (SELECT content_hash FROM l)),
m AS (SELECT org_name, study_name, k, email FROM l JOIN t USING (content_hash) WHERE email <> ''),
c AS (SELECT *, lag(k) OVER (PARTITION BY org_name, study_name ORDER BY k) AS before FROM l)
SELECT m.org_name, m.study_name, m.email, m.k AS from_snapshot,
       (SELECT min(l.k) FROM l WHERE l.org_name = m.org_name AND l.study_name = m.study_name AND l.k > m.k
        AND NOT EXISTS (SELECT 1 FROM m o WHERE o.org_name = l.org_name AND o.study_name = l.study_name
                        AND o.k = l.k AND o.email = m.email)) AS to_snapshot
FROM m JOIN c USING (org_name, study_name, k)
WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.org_name = m.org_name AND p.study_name = m.study_name
                  AND p.k = c.before AND p.email = m.email)
"""

METADATA_ENTRIES_SQL = f"""
SELECT content_hash, split_part(line, ':', 1) AS key,
       arg_max_null(CASE WHEN contains(line, ':') THEN split_part(line, ':', 2) END, pos) AS value
FROM ({LINES_SQL}) l
WHERE content_hash IN (SELECT content_hash FROM version_files WHERE contains(lower(file_path), 'meta'))
GROUP BY ALL
"""

_META_SUMMARY_SQL = f"""
SELECT content_hash, {_strip("max(value) FILTER (WHERE key = 'cancer_study_identifier')")} AS identifier,
       {_strip("max(value) FILTER (WHERE key = 'type_of_cancer')")} AS type_of_cancer
FROM ({METADATA_ENTRIES_SQL}) e GROUP BY content_hash
HAVING bool_or(key = 'cancer_study_identifier') AND bool_or(key = 'type_of_cancer')
"""

STUDY_META_FILES_SQL = f"""
SELECT vf.study_version_id, vf.file_path, vf.content_hash, m.identifier, m.type_of_cancer
FROM version_files vf JOIN ({_META_SUMMARY_SQL}) m USING (content_hash)
WHERE contains(lower(vf.file_path), 'meta')
QUALIFY row_number() OVER (PARTITION BY vf.study_version_id ORDER BY vf.file_path) = 1
"""

STUDY_AUTHORITIES_SQL = f"""
WITH a AS (SELECT study_id, max(id) AS study_version_id FROM study_versions WHERE currently_loaded GROUP BY ALL)
SELECT a.study_id, a.study_version_id, m.identifier, 'portal:' || upper(m.identifier) AS authority
FROM a JOIN ({STUDY_META_FILES_SQL}) m USING (study_version_id)
WHERE coalesce(m.identifier, '') <> ''
"""

_LOADED_NAMES_SQL = """
SELECT s.id AS study_id, o.org_name, s.study_name FROM studies s JOIN orgs o ON o.id = s.org_id
WHERE s.id IN (SELECT study_id FROM study_versions WHERE currently_loaded)
"""

_CURRENT_EMAILS_SQL = f"""
SELECT DISTINCT n.study_id, {_strip("l.line")} AS email
FROM (@NAMES@) n JOIN ({LATEST_ACCESS_FILES_SQL}) la USING (org_name, study_name)
JOIN ({LINES_SQL}) l ON l.content_hash = la.content_hash
WHERE {_strip("l.line")} <> ''
"""

_ADMINS_SQL = " UNION ALL ".join(f"SELECT '{a}' AS email" for a in ADMINS)

AUTHORIZED_EMAILS_SQL = f"""
WITH n AS ({_LOADED_NAMES_SQL}),
e AS (SELECT study_id, email, true AS from_list FROM ({_CURRENT_EMAILS_SQL.replace("@NAMES@", _LOADED_NAMES_SQL)}) c
      UNION ALL
      SELECT n.study_id, a.email, false FROM n, ({_ADMINS_SQL}) a)
SELECT study_id, email, bool_or(from_list) AS from_list FROM e GROUP BY ALL
"""

UNKNOWN_ACCESS_EMAILS_SQL = f"""
SELECT study_id, email FROM ({_CURRENT_EMAILS_SQL.replace("@NAMES@", _LOADED_NAMES_SQL)}) c
WHERE email NOT IN (SELECT email FROM portal_users)
"""

_AUTH_NAMES_SQL = f"""
SELECT s.id AS study_id, o.org_name, s.study_name FROM studies s JOIN orgs o ON o.id = s.org_id
WHERE s.id IN (SELECT study_id FROM ({STUDY_AUTHORITIES_SQL}) sa)
"""

DESIRED_GRANTS_SQL = f"""
WITH sa AS ({STUDY_AUTHORITIES_SQL}),
e AS (SELECT study_id, email FROM ({_CURRENT_EMAILS_SQL.replace("@NAMES@", _AUTH_NAMES_SQL)}) c
      UNION SELECT sa.study_id, a.email FROM sa, ({_ADMINS_SQL}) a)
SELECT DISTINCT sa.study_id, sa.identifier, e.email, sa.authority FROM sa JOIN e USING (study_id)
"""

GRANT_SYNC_ADDITIVE_SQL = f"""
SELECT DISTINCT email, authority FROM ({DESIRED_GRANTS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM authorities h WHERE h.email = d.email AND h.authority = d.authority)
"""

_WINNERS_SQL = f"""
SELECT * FROM ({DESIRED_GRANTS_SQL}) d
WHERE study_id = (SELECT max(study_id) FROM ({STUDY_AUTHORITIES_SQL}) x WHERE x.authority = d.authority)
"""

GRANT_SYNC_REPLACE_SQL = f"""
SELECT DISTINCT email, authority FROM authorities
WHERE authority NOT IN (SELECT authority FROM ({STUDY_AUTHORITIES_SQL}) sa)
UNION
SELECT email, authority FROM ({_WINNERS_SQL}) w
"""

REVOKED_GRANTS_SQL = f"""
SELECT email, authority, count(*) AS copies FROM authorities
WHERE authority IN (SELECT authority FROM ({STUDY_AUTHORITIES_SQL}) sa) GROUP BY ALL
"""

GRANT_DRIFT_SQL = f"""
WITH w AS (SELECT DISTINCT email, authority FROM ({_WINNERS_SQL}) x),
h AS (SELECT DISTINCT email, authority FROM authorities
      WHERE authority IN (SELECT authority FROM ({STUDY_AUTHORITIES_SQL}) sa))
SELECT coalesce(w.email, h.email) AS email, coalesce(w.authority, h.authority) AS authority,
       CASE WHEN w.email IS NOT NULL AND h.email IS NOT NULL THEN 'ok'
            WHEN w.email IS NOT NULL THEN 'missing' ELSE 'extra' END AS state
FROM w FULL OUTER JOIN h ON w.email = h.email AND w.authority = h.authority
"""

MISSING_GRANTS_SUBSTRING_SQL = f"""
SELECT DISTINCT email, authority FROM ({DESIRED_GRANTS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM authorities h
                  WHERE h.email = d.email AND h.authority LIKE '%' || upper(d.identifier) || '%')
"""

IDENTIFIER_CONFLICTS_SQL = f"""
SELECT upper(identifier) AS authority_id, list(study_id ORDER BY study_id) AS study_ids, max(study_id) AS winner
FROM ({STUDY_AUTHORITIES_SQL}) sa GROUP BY 1 HAVING count(*) >= 2
"""

PUBLIC_STUDIES_SQL = "SELECT DISTINCT cancer_study_identifier FROM cancer_study WHERE groups = 'PUBLIC'"

_ROSTER_USERS_SQL = """
SELECT row_no, email, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
       coalesce(approved = 'Yes', false) AS enabled
FROM roster
"""

NORMALIZE_ROSTER_SQL = _ROSTER_USERS_SQL

MISSING_ADMINS_SQL = f"""
SELECT email, email AS name, true AS enabled FROM ({_ADMINS_SQL}) a
WHERE email NOT IN (SELECT email FROM roster WHERE email IS NOT NULL)
"""

_INCOMING_SQL = f"""
SELECT email, arg_max(name, row_no) AS name, arg_max(enabled, row_no) AS enabled
FROM ({_ROSTER_USERS_SQL}) r WHERE email IS NOT NULL GROUP BY email
UNION ALL {MISSING_ADMINS_SQL}
"""

USER_SYNC_SQL = f"""
SELECT coalesce(i.email, u.email) AS email,
       CASE WHEN i.email IS NULL THEN u.name ELSE i.name END AS name,
       CASE WHEN i.email IS NULL THEN u.enabled ELSE i.enabled END AS enabled,
       CASE WHEN u.email IS NULL THEN 'insert' WHEN i.email IS NULL THEN 'unchanged'
            WHEN u.name IS DISTINCT FROM i.name OR u.enabled IS DISTINCT FROM i.enabled THEN 'update'
            ELSE 'unchanged' END AS action
FROM portal_users u FULL OUTER JOIN ({_INCOMING_SQL}) i ON i.email = u.email
"""

ROSTER_PROCESSED_MARKS_SQL = """
WITH f AS (SELECT min(row_no) AS row_no FROM roster WHERE email IS NOT NULL GROUP BY email)
SELECT r.row_no, r.email, CASE WHEN f.row_no IS NOT NULL THEN 'Yes' ELSE r.approved_in_portal END AS new_value,
       (CASE WHEN f.row_no IS NOT NULL THEN 'Yes' ELSE r.approved_in_portal END) IS DISTINCT FROM r.approved_in_portal
         AS changed
FROM roster r LEFT JOIN f USING (row_no)
"""

DUPLICATE_ROSTER_EMAILS_SQL = f"""
SELECT lower({_strip("email")}) AS norm_email, count(*) AS rows, count(DISTINCT email) AS raw_forms,
       max(row_no) AS last_row_no, count(DISTINCT enabled) > 1 OR count(DISTINCT name) > 1 AS conflicting
FROM ({_ROSTER_USERS_SQL}) r WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

STALE_USERS_SQL = f"""
WITH l AS (SELECT email, arg_max(name, row_no) AS roster_name, arg_max(enabled, row_no) AS roster_enabled
           FROM ({_ROSTER_USERS_SQL}) r WHERE email IS NOT NULL GROUP BY email)
SELECT u.email, u.name, u.enabled, l.roster_name, l.roster_enabled
FROM portal_users u JOIN l USING (email)
WHERE u.name IS DISTINCT FROM l.roster_name OR u.enabled IS DISTINCT FROM l.roster_enabled
"""

PUBLIC_GRANTS_SQL = f"""
SELECT DISTINCT i.email, 'portal:' || upper(p.cancer_study_identifier) AS authority
FROM ({_INCOMING_SQL}) i, ({PUBLIC_STUDIES_SQL}) p
WHERE i.enabled AND NOT EXISTS (SELECT 1 FROM authorities h
                                WHERE h.email = i.email AND h.authority = 'portal:' || upper(p.cancer_study_identifier))
"""

DANGLING_GRANTS_SQL = """
WITH g AS (SELECT DISTINCT email, authority FROM authorities),
f AS (SELECT email, authority, email NOT IN (SELECT email FROM portal_users) AS nu,
             NOT (starts_with(authority, 'portal:')
                  AND substr(authority, 8) IN (SELECT upper(cancer_study_identifier) FROM cancer_study)) AS ns
      FROM g)
SELECT email, authority, CASE WHEN nu AND ns THEN 'both' WHEN nu THEN 'unknown_user' ELSE 'unknown_study' END
  AS reason
FROM f WHERE nu OR ns
"""


def stale_access_lists(spark: SparkSession, root: str) -> DataFrame:
    """Loaded studies whose access list in force differs from the one listed now."""
    t = Tables(spark, root)
    return access.stale_access_lists(t.orgs, t.studies, t.study_versions, t.listing_snapshots, t.blobs)


STALE_ACCESS_LISTS_SQL = f"""
WITH n AS ({_LOADED_NAMES_SQL}),
f AS (SELECT n.study_id, n.org_name, n.study_name, la.content_hash AS in_force_hash
      FROM n JOIN ({LATEST_ACCESS_FILES_SQL}) la USING (org_name, study_name)),
now AS (SELECT DISTINCT seg[2] AS org_name, seg[3] AS study_name, content_hash FROM ({_PARSED}) p
        WHERE snapshot_id = (SELECT max(snapshot_id) FROM listing_snapshots)
          AND coalesce(seg[2], '') <> '' AND coalesce(seg[3], '') <> '' AND array_to_string(seg[4:], '/') <> ''
          AND seg[-1] = 'access.txt'),
v AS (SELECT content_hash FROM ({_VALIDITY_SQL}) x WHERE bad_lines = 0),
s AS (SELECT f.*, (SELECT max(content_hash) FROM now WHERE now.org_name = f.org_name
                     AND now.study_name = f.study_name) AS listed_hash,
             EXISTS (SELECT 1 FROM now WHERE now.org_name = f.org_name AND now.study_name = f.study_name
                     AND now.content_hash IN (SELECT content_hash FROM v)) AS any_valid,
             EXISTS (SELECT 1 FROM now WHERE now.org_name = f.org_name AND now.study_name = f.study_name
                     AND now.content_hash = f.in_force_hash AND now.content_hash IN (SELECT content_hash FROM v))
               AS current
      FROM f)
SELECT study_id, org_name, study_name, in_force_hash, listed_hash,
       CASE WHEN listed_hash IS NULL THEN 'deleted' WHEN NOT any_valid THEN 'invalid' ELSE 'reverted' END AS state
FROM s WHERE NOT current
"""
