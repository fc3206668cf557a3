"""Reports and version selections, checked against DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from conftest import assert_same, duckdb_frame
from studyflow.plans import reports as plans

CASES = [
    (plans.study_status, plans.STUDY_STATUS_SQL),
    (plans.latest_versions, plans.LATEST_VERSIONS_SQL),
    (plans.superseded_loaded_versions, plans.SUPERSEDED_LOADED_VERSIONS_SQL),
    (plans.active_versions, plans.ACTIVE_VERSIONS_SQL),
    (plans.loaded_invariant_violations, plans.LOADED_INVARIANT_VIOLATIONS_SQL),
    (plans.pending_validation, plans.PENDING_VALIDATION_SQL),
    (plans.import_candidates, plans.IMPORT_CANDIDATES_SQL),
    (plans.latest_imports, plans.LATEST_IMPORTS_SQL),
    (plans.version_history, plans.VERSION_HISTORY_SQL),
    (plans.ordered_status_report, plans.ORDERED_STATUS_REPORT_SQL),
    (plans.study_drilldown, plans.STUDY_DRILLDOWN_SQL),
    (plans.run_status_labels, plans.RUN_STATUS_LABELS_SQL),
    (plans.study_health, plans.STUDY_HEALTH_SQL),
    (plans.dashboard_export, plans.DASHBOARD_EXPORT_SQL),
    (plans.import_logs, plans.IMPORT_LOGS_SQL),
    (plans.fallback_attempts, plans.FALLBACK_ATTEMPTS_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, root_name):
    from conftest import data_root
    import os

    root = os.path.join(data_root(), root_name)
    assert_same(query(spark, root), duckdb_frame(root, sql))
