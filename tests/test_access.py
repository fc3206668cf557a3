"""Access lists, metadata, grants and users, checked against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.plans import access as plans

CASES = [
    (plans.access_file_lines, plans.ACCESS_FILE_LINES_SQL),
    (plans.email_line_check, plans.EMAIL_LINE_CHECK_SQL),
    (plans.access_file_validity, plans.ACCESS_FILE_VALIDITY_SQL),
    (plans.access_history, plans.ACCESS_HISTORY_SQL),
    (plans.latest_access_files, plans.LATEST_ACCESS_FILES_SQL),
    (plans.metadata_entries, plans.METADATA_ENTRIES_SQL),
    (plans.study_meta_files, plans.STUDY_META_FILES_SQL),
    (plans.study_authorities, plans.STUDY_AUTHORITIES_SQL),
    (plans.authorized_emails, plans.AUTHORIZED_EMAILS_SQL),
    (plans.unknown_access_emails, plans.UNKNOWN_ACCESS_EMAILS_SQL),
    (plans.grant_sync_additive, plans.GRANT_SYNC_ADDITIVE_SQL),
    (plans.grant_sync_replace, plans.GRANT_SYNC_REPLACE_SQL),
    (plans.revoked_grants, plans.REVOKED_GRANTS_SQL),
    (plans.grant_drift, plans.GRANT_DRIFT_SQL),
    (plans.missing_grants_substring, plans.MISSING_GRANTS_SUBSTRING_SQL),
    (plans.identifier_conflicts, plans.IDENTIFIER_CONFLICTS_SQL),
    (plans.public_studies, plans.PUBLIC_STUDIES_SQL),
    (plans.public_grants, plans.PUBLIC_GRANTS_SQL),
    (plans.dangling_grants, plans.DANGLING_GRANTS_SQL),
    (plans.normalize_roster, plans.NORMALIZE_ROSTER_SQL),
    (plans.missing_admins, plans.MISSING_ADMINS_SQL),
    (plans.roster_processed_marks, plans.ROSTER_PROCESSED_MARKS_SQL),
    (plans.duplicate_roster_emails, plans.DUPLICATE_ROSTER_EMAILS_SQL),
    (plans.stale_users, plans.STALE_USERS_SQL),
    (plans.user_sync, plans.USER_SYNC_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))
