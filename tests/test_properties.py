"""Property tests on generated inputs (all made up): fallback equals the plain loop, and
streamed fingerprints equal a direct hash of the sorted entries."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studyflow.operators.fingerprints import fingerprints
from studyflow.operators.versions import resolve_fallback
from test_lifecycle import naive_fallback

versions = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([None, True, False]), st.booleans()),
    min_size=1, max_size=14)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions)
def test_fallback_equals_plain_loop(spark, rows):
    data = [(i + 1, study, loaded, ok) for i, (study, loaded, ok) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, study_id bigint, currently_loaded boolean, ok boolean")
    got = sorted((r.study_id, r.study_version_id, r.attempt_no, r.success)
                 for r in resolve_fallback(df, F.col("ok")).collect())
    plain = [{"id": i, "study_id": s, "loaded": l, "ok": o, "loads": None} for i, s, l, o in data]
    assert got == naive_fallback(plain)


paths = st.text(alphabet="ab./_é", min_size=1, max_size=6)
hashes = st.sampled_from(["00" * 32, "11" * 32, "ab" * 32])
files = st.lists(st.tuples(st.sampled_from(["s1", "s2"]), paths, hashes), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files)
def test_fingerprint_equals_direct_hash(spark, rows):
    df = spark.createDataFrame(rows, "study string, file_path string, content_hash string").repartition(3)
    got = {r.study: (r.fingerprint, r.files) for r in fingerprints(df, ["study"]).collect()}
    want = {}
    for study in {r[0] for r in rows}:
        entries = sorted({(p + h).encode("utf-8") for s, p, h in rows
                          if s == study and p.rsplit("/", 1)[-1] != "access.txt"})
        want[study] = (hashlib.sha256(b"".join(entries)).hexdigest(), len(entries))
    assert got == want
