"""Known-answer vectors and edge cases of the column functions and small operators.

All rows here are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from studyflow.functions.hashing import block_hash
from studyflow.functions.labels import format_epoch, status_label, study_health
from studyflow.functions.text import is_email, strip_ws
from studyflow.operators.fingerprints import fingerprints
from studyflow.operators.access import validity, metadata_summary, lines_of
from studyflow.operators import users


def py_block_hash(data: bytes, block: int = 4194304) -> str:
    digests = b"".join(hashlib.sha256(data[i:i + block]).digest() for i in range(0, len(data), block))
    return hashlib.sha256(digests).hexdigest()


def test_block_hash_vectors(spark):
    cases = [
        (b"", "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"),
        (b"abc", "4f8b42c22dd3729b519ba6f68d2da7cc5b2d606d05daed5ad5128cc03e6c6358"),
        (b"a" * 4194304, "907a506cf5e706bda5c7a29b43c9c65d8344bd2fa2f22339b359c214812af5a1"),
        (b"a" * 4194305, "5f858b62ccd88447586305aec6fd53c96747cfebf527cbba129a6dfed47d9624"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "content binary")
    got = [r[0] for r in df.select(block_hash("content")).collect()]
    assert got == [h for _, h in cases]


def test_block_hash_small_blocks_match_python(spark):
    data = [bytes(range(256)) * 3, b"x" * 10, b"\x00" * 7]
    df = spark.createDataFrame([(d,) for d in data], "content binary")
    got = [r[0] for r in df.select(block_hash("content", block_size=4)).collect()]
    assert got == [py_block_hash(d, 4) for d in data]


def test_fingerprint_sorts_strings_not_pairs(spark):
    h_abc, h_xyz = py_block_hash(b"abc"), py_block_hash(b"xyz")
    files = spark.createDataFrame([("s", "a", h_abc), ("s", "a.txt", h_xyz), ("s", "access.txt", h_abc)],
                                  "study string, file_path string, content_hash string")
    row = fingerprints(files, ["study"]).collect()[0]
    assert row.fingerprint == "e3483964a2af317b4770fd83e70b554a8d41c7f9b1702979b6900e61332ed9cb"
    assert row.files == 2


def test_fingerprint_of_access_only_study_is_empty_hash(spark):
    files = spark.createDataFrame([("s", "access.txt", "00" * 32), ("s", "sub/access.txt", "11" * 32)],
                                  "study string, file_path string, content_hash string")
    row = fingerprints(files, ["study"]).collect()[0]
    assert row.fingerprint == hashlib.sha256(b"").hexdigest()
    assert row.files == 0


def test_fingerprint_ignores_order_and_repeats(spark):
    rows = [("s", f"f{i}", py_block_hash(str(i).encode())) for i in range(50)]
    a = spark.createDataFrame(rows, "study string, file_path string, content_hash string")
    b = spark.createDataFrame(list(reversed(rows)) + rows[:5], a.schema).repartition(7)
    assert fingerprints(a, ["study"]).collect() == fingerprints(b, ["study"]).collect()


def test_access_file_rule(spark):
    # Made-up access lists: (content, expected validity).
    cases = [
        (b"a.b+c@x-y.org", True),
        (b"a@x.org\r\n\r\nb@y.org\rc@z.org\n", True),
        (b"\ta@x.org \n", True),
        (b"", True),
        (b"a@x.y.", True),
        (b"a@x.org\n \n", False),
        (b"a@x", False),
        (b"a@x_y.org", False),
        ("é@x.org".encode(), False),
        (b"a@x.org,b@x.org", False),
    ]
    df = spark.createDataFrame([(str(i), c) for i, (c, _) in enumerate(cases)], "content_hash string, content binary")
    got = {r.content_hash: r.bad_lines == 0 for r in validity(df).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [v for _, v in cases]


def test_strip_matches_python(spark):
    samples = ["  a ", "\ta\x1c", "　x ", "\x85y\xa0", "z", " ", "​q"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_email_rule_full_match(spark):
    df = spark.createDataFrame([("a@b.c",), ("a@b.c\u0085",), ("x a@b.c",), ("a@b",)], "s string")
    assert [r[0] for r in df.select(is_email("s")).collect()] == [True, False, False, False]


def test_metadata_rules(spark):
    # Made-up metadata files and the expected identifier of each.
    files = {
        "m1": b"cancer_study_identifier: abc\ntype_of_cancer: brca\n",
        "m2": b"cancer_study_identifier: a:b\r\ntype_of_cancer: x",
        "m3": b"cancer_study_identifier: first\ntype_of_cancer: x\ncancer_study_identifier:  last \n",
        "m4": b"cancer_study_identifier : abc\ntype_of_cancer: x\n",
        "m5": b"cancer_study_identifier: abc\n",
    }
    df = spark.createDataFrame(list(files.items()), "content_hash string, content binary")
    lines = lines_of(df)
    entries = (lines.select("content_hash", "pos", F.get(F.split("line", ":"), 0).alias("key"),
                            F.get(F.split("line", ":"), 1).alias("value"))
               .groupBy("content_hash", "key").agg(F.max_by("value", "pos").alias("value")))
    got = {r.content_hash: r.identifier for r in metadata_summary(entries).collect()}
    assert got == {"m1": "abc", "m2": "a", "m3": "last"}


def test_labels_and_times(spark):
    df = spark.createDataFrame([(0, 1546657445), (3, None), (None, 0), (7, 1)], "c int, t bigint")
    got = df.select(status_label("c"), format_epoch("t")).collect()
    assert [tuple(r) for r in got] == [("SUCCESS", "5 Jan 2019 3:4:5"), ("WARNING", None),
                                       ("ERROR", "1 Jan 1970 0:0:0"), ("ERROR", "1 Jan 1970 0:0:1")]


def test_user_rules(spark):
    # A made-up roster: repeated email, lower-case approval, an admin listed but unapproved.
    roster = spark.createDataFrame([
        (1, "A", "One", "a@x.org", None, "Yes", None),
        (2, "A", "Uno", "a@x.org", None, "yes", None),
        (3, "Ops", None, "ops.admin@portal.example.org", None, "No", None),
        (4, None, None, None, None, None, None),
    ], "row_no bigint, first_name string, last_name string, email string, institution string, "
       "approved string, approved_in_portal string")
    existing = spark.createDataFrame([("old@x.org", "Old", True)], "email string, name string, enabled boolean")
    plan = {r.email: (r.name, r.enabled, r.action) for r in users.user_sync(roster, existing).collect()}
    assert plan == {"a@x.org": ("A Uno", False, "insert"),
                    "ops.admin@portal.example.org": ("Ops ", False, "insert"),
                    "data.steward@portal.example.org": ("data.steward@portal.example.org", True, "insert"),
                    "old@x.org": ("Old", True, "unchanged")}
    marks = {r.row_no: (r.new_value, r.changed) for r in users.roster_processed_marks(roster).collect()}
    assert marks == {1: ("Yes", True), 2: (None, False), 3: ("Yes", True), 4: (None, False)}


def test_replace_mode_highest_study_wins_shared_identifier(spark):
    from studyflow.operators.grants import grant_drift, replace_grants

    # Made-up desired grants: studies 1 and 2 share identifier abc; study 3 has its own.
    desired = spark.createDataFrame([
        (1, "abc", "old@x.org", "portal:ABC"), (2, "abc", "new@x.org", "portal:ABC"),
        (3, "xyz", "z@x.org", "portal:XYZ")], "study_id bigint, identifier string, email string, authority string")
    held = spark.createDataFrame([
        ("old@x.org", "portal:ABC"), ("old@x.org", "portal:ABC"), ("keep@x.org", "portal:ABC_2"),
        ("z@x.org", "portal:XYZ")], "email string, authority string")
    nxt = sorted(map(tuple, replace_grants(desired, held).collect()))
    assert nxt == [("keep@x.org", "portal:ABC_2"), ("new@x.org", "portal:ABC"), ("z@x.org", "portal:XYZ")]
    drift = {(r.email, r.authority): r.state for r in grant_drift(desired, held).collect()}
    assert drift == {("new@x.org", "portal:ABC"): "missing", ("old@x.org", "portal:ABC"): "extra",
                     ("z@x.org", "portal:XYZ"): "ok"}


def test_exact_and_substring_rules(spark):
    from studyflow.operators.grants import missing_grants, missing_grants_substring

    # Made-up grants: the user holds ABC_2 and is listed for ABC; an identifier with '_'
    # matches any character at that place under the legacy rule.
    desired = spark.createDataFrame([
        (1, "abc", "u@x.org", "portal:ABC"), (2, "a_c", "v@x.org", "portal:A_C"),
        (3, "qq", "w@x.org", "portal:QQ")], "study_id bigint, identifier string, email string, authority string")
    held = spark.createDataFrame([("u@x.org", "portal:ABC_2"), ("v@x.org", "portal:ABC")],
                                 "email string, authority string")
    exact = sorted(map(tuple, missing_grants(desired, held).collect()))
    legacy = sorted(map(tuple, missing_grants_substring(desired, held).collect()))
    assert exact == [("u@x.org", "portal:ABC"), ("v@x.org", "portal:A_C"), ("w@x.org", "portal:QQ")]
    assert legacy == [("w@x.org", "portal:QQ")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_substrings_of_held_grants_are_not_broadcast(spark):
    from studyflow.operators.grants import missing_grants_substring

    desired = spark.createDataFrame([("abc", "u@x.org", "portal:ABC"), ("q", "u@x.org", "portal:Q")],
                                    "identifier string, email string, authority string")
    held = spark.createDataFrame([("u@x.org", "portal:ABC")], "email string, authority string")
    missing = missing_grants_substring(desired, held)
    assert [tuple(r) for r in missing.collect()] == [("u@x.org", "portal:Q")]
    assert not [line for line in _plan(missing).splitlines() if "BroadcastHashJoin" in line and "_chunk" in line]


def test_public_grants_leave_out_held_ones_without_a_shuffle_of_the_product(spark):
    from studyflow.operators.users import public_grants

    users = spark.createDataFrame([("a@x.org", True), ("a@x.org", True), ("b@x.org", True), ("c@x.org", False)],
                                  "email string, enabled boolean")
    public = spark.createDataFrame([("s",), ("t",), ("S",), (None,)], "cancer_study_identifier string")
    held = spark.createDataFrame([("a@x.org", "portal:S"), ("b@x.org", None), ("b@x.org", "portal:U")],
                                 "email string, authority string")
    for most_names in (1, 10_000):
        new = public_grants(users, public, held, most_names)
        assert sorted(map(str, map(tuple, new.collect()))) == sorted(map(str, [
            ("a@x.org", "portal:T"), ("a@x.org", None), ("b@x.org", "portal:S"), ("b@x.org", "portal:T"), ("b@x.org", None)]))
    lines = _plan(new).splitlines()
    product = next(i for i, line in enumerate(lines) if "NestedLoopJoin" in line or "CartesianProduct" in line)
    assert not [line for line in lines[:product] if "Exchange" in line]
