"""Gene pairs, the rebuilt portal and the release of public studies."""

from __future__ import annotations

import datetime
import hashlib
import os
from itertools import combinations
from math import comb

import pytest

from conftest import assert_same, data_root, duckdb_frame
from studyflow.operators.co_occurrence import chance, gene_co_occurrence
from studyflow.plans import contents, portal, release
from studyflow.schemas import TABLES
from studyflow.session import run_folder

NOW = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def block_hash(data: bytes) -> str:
    return hashlib.sha256(hashlib.sha256(data).digest()).hexdigest()


def by_hand(samples: int, a: int, b: int, both: int) -> float:
    ways = [comb(a, k) * comb(samples - a, b - k) if b >= k else 0 for k in range(a + 1)]
    return min(sum(ways[both:]), sum(ways[:both + 1])) / sum(ways)


def pair_rows(lines) -> list[tuple]:
    """Every pair of every study, worked out from ``(study, gene, sample)`` one by one."""
    carriers: dict = {}
    for study, gene, sample in lines:
        carriers.setdefault(study, {}).setdefault(gene, set()).add(sample)
    rows = []
    for study, genes in carriers.items():
        n, found = len(set().union(*genes.values())), []
        for x, y in combinations(sorted(genes, key=str.encode), 2):
            a, b = genes[x], genes[y]
            found.append((study, x, y, len(a & b), len(a - b), len(b - a), n - len(a | b), by_hand(n, len(a), len(b), len(a & b))))
        ps = [r[-1] for r in found]
        share = {p: p * len(ps) / sum(q <= p for q in ps) for p in set(ps)}
        rows += [(*r, min(q for p, q in share.items() if p >= r[-1])) for r in found]
    return sorted(rows)


def test_chance_counts_every_case():
    for n in range(1, 9):
        for a in range(1, n + 1):
            for b in range(1, n + 1):
                for both in range(max(0, a + b - n), min(a, b) + 1):
                    assert chance(n, a, b, both) == by_hand(n, a, b, both)
    assert 0 < chance(5000, 2000, 2500, 1100) < 1e-6


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gene_pairs_match_all_pairs(spark, name):
    root = os.path.join(data_root(), name)
    lines = duckdb_frame(root, contents.MUTATION_LINES_SQL)[["study_id", "gene", "sample"]].itertuples(index=False, name=None)
    want = pair_rows(lines)
    got = sorted(map(tuple, contents.gene_co_occurrence(spark, root).collect()))
    assert want and [r[:7] for r in got] == [r[:7] for r in want]
    assert [x for r in got for x in r[7:]] == pytest.approx([x for r in want for x in r[7:]], rel=1e-12)


def test_repeated_mutations_and_single_genes(spark):
    # Made-up files: study 1 repeats a line; study 2 has one gene and so no pair.
    texts = {1: "Tumor_Sample_Barcode\tHugo_Symbol\ns1\tA\ns1\tA\ns1\tB\ns2\tA\ns3\tC\ns4\t\n",
             2: "Hugo_Symbol\tTumor_Sample_Barcode\nA\ts1\nA\ts2\n"}
    hashes = {n: block_hash(t.encode()) for n, t in texts.items()}
    versions = spark.createDataFrame([(n, n, True) for n in texts], "id long, study_id long, currently_loaded boolean")
    files = spark.createDataFrame([(n, h, contents.contents.MUTATIONS_FILE, None) for n, h in hashes.items()],
                                  TABLES["version_files"])
    blobs = spark.createDataFrame([(hashes[n], t.encode(), NOW) for n, t in texts.items()], TABLES["blobs"])
    rows = sorted(tuple(r)[:7] for r in gene_co_occurrence(versions, files, blobs).collect())
    assert rows == [(1, "A", "B", 1, 1, 0, 1), (1, "A", "C", 0, 2, 1, 0), (1, "B", "C", 0, 1, 1, 1)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rebuilt_portal_matches_its_statement(spark, name):
    root, out = os.path.join(data_root(), name), run_folder(spark, "rebuild-test")
    rows = portal.portal_rebuild(spark, root, out)
    assert_same(rows, duckdb_frame(root, portal.PORTAL_REBUILD_SQL))
    again = run_folder(spark, "rebuild-test")
    portal.portal_rebuild(spark, root, again)
    for table in ("cancer_study", "study_samples", "mutations", "authorities"):
        first, second = (spark.read.parquet(f"{f}/{table}.parquet") for f in (out, again))
        assert first.count() > 0 and first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_release_matches_its_statement(spark, name):
    root = os.path.join(data_root(), name)
    assert_same(release.public_data_release(spark, root), duckdb_frame(root, release.PUBLIC_DATA_RELEASE_SQL))


def test_studies_are_released_whole_or_not_at_all(spark, tmp_path):
    # Made-up studies: "a" is complete, "b" lacks a file, "c" has a damaged one, "d" is not public.
    rows, blobs = [], {}
    for number, name in enumerate("abcd", 1):
        files = {"meta_study.txt": f"cancer_study_identifier: {name}\ntype_of_cancer: x".encode(), "empty/.keep": b"",
                 "sub/Data \\ 1.txt": name.encode() * 9, "sub/access.txt": b"someone@example.org"}
        for path, data in files.items():
            key = block_hash(data) if data else hashlib.sha256(b"").hexdigest()
            rows.append((number, key, path, None))
            blobs[key] = data
    del blobs[block_hash(b"b" * 9)]
    blobs[block_hash(b"c" * 9)] = b"damaged"
    tables = {"version_files": rows, "blobs": [(h, d, NOW) for h, d in blobs.items()],
              "cancer_study": [(n, None, None, "PUBLIC" if n != "d" else "PUBLIC;X", NOW) for n in "abcd"]}
    for name, data in tables.items():
        spark.createDataFrame(data, TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    versions = spark.createDataFrame([(n, n, True) for n in range(1, 5)], "id long, study_id long, currently_loaded boolean")
    versions.write.parquet(str(tmp_path / "study_versions.parquet"))
    out = tmp_path / "release"
    got = release.public_data_release(spark, str(tmp_path), out.as_uri()).collect()
    assert sorted((r.cancer_study_identifier, r.file_path, r.size_bytes) for r in got) == [
        ("a", "empty/.keep", 0), ("a", "meta_study.txt", 44), ("a", "sub/Data \\ 1.txt", 9)]
    assert os.listdir(out / "files") == ["1"] and not (out / "files/1/sub/access.txt").exists()
    for r in got:
        assert hashlib.sha256((out / "files/1" / r.file_path).read_bytes()).hexdigest() == r.sha256
    lines = "".join(p.read_text() for p in (out / "checksums/study_version_id=1").glob("part-*")).splitlines()
    assert f"\\{hashlib.sha256(b'a' * 9).hexdigest()}  sub/Data \\\\ 1.txt" in lines and len(lines) == 3
    held = spark.read.parquet(str(out / "held_back"))
    assert sorted(r.cancer_study_identifier for r in held.collect()) == ["b", "c"]
