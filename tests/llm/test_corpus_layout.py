"""Archives, vectors, packing, mixing, sharding and the pipeline."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from studyflow.llm import mixing, near_vectors, packing, sharding, warc
from studyflow.llm.links import blocks, components
from studyflow.session import run_folder


def test_archive_round_trip_at_any_split(spark):
    page = "<p>" + "é" * 80
    rows = [(5, "http://a/\r\nX: y", page), (3, None, page), (9, "u", page), (4, "u", None), (6, "u", ""),
            (7, "u", "short"), (8, "u", "short"), (None, "u", page), (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n" + "z" * 40_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload string")
    archives = warc.write_archives(pages, run_folder(spark, "warc-test"))
    for split in (101, 1 << 20):
        got = warc.read_archives(archives, split).collect()
        assert len(got) == len(rows)
        by_id = {r["record_id"]: r for r in got}
        for number, _, text in rows:
            r = by_id[f"urn:page:{'' if number is None else number}"]
            revisit = number in (5, 9)
            assert r["record_type"] == ("revisit" if revisit else "response")
            assert r["refers_to"] == ("urn:page:3" if revisit else None)
            assert r["payload_bytes"] == len((text or "").encode())
            assert revisit or bytes(r["payload"]) == (text or "").encode()
    assert warc.read_archives(warc.write_archives(pages.limit(0), run_folder(spark, "warc-test"))).count() == 0


def test_reader_passes_over_damage_and_false_magic(tmp_path):
    good = [warc.record(f"urn:page:{i}", "u", b"x" * i, "0") for i in range(3)]
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08 no member" + good[0] + good[1][:40] + good[2] + warc.MAGIC)
    found = [r[2] for r in warc.records_in(str(path), 0, 1 << 20, True)]
    assert found == ["urn:page:0", "urn:page:2"]


def test_exploded_members_are_not_broadcast(spark):
    members = spark.range(100).selectExpr("id", "1 AS size", "explode(sequence(id, id + 50)) AS key")
    plan = blocks(members, 10, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys(range(100, 140), 100)}


def test_vectors_match_all_pairs(spark):
    r = np.random.default_rng(4)
    x = np.repeat(r.normal(size=(12, 64)), 25, axis=0) + r.normal(size=(300, 64)) * r.choice([0, 0.1, 0.25], (300, 1))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(1000, None, 1), (1001, [0.0] * 64, 1), (1002, [None, 1.0], 1), (1003, [float("nan")] * 64, 1), (1004, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    want = linked.sum(axis=1) - 1
    for most_rows in (1500, 9):
        got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table, most_rows=most_rows).collect()}
        counts = np.array([got[i]["n_links"] for i in range(300)])
        assert (counts <= want).all() and counts.sum() >= 0.995 * want.sum() > 1000
        assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1005))
        assert all(linked[i].nonzero()[0][0] >= got[i]["component_id"] for i in range(300))


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    texts = [None, "", "A b's don't. 12,5% <|endoftext|> x", "ΟΔΟΣ é́ ª²", "the%%% End\x1c\x85.", *(f"word{i} thé, " * i for i in range(150))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    pieces = packing.pack(docs, packing.tokenizer_file(), size=256, most_open=4).toPandas()
    for number, own in pieces.sort_values("start").groupby("doc_id"):
        at = 0
        for p in own.itertuples():
            part = np.array(ids[number][at:at + p.length], dtype="<u4")
            assert p.start == at and p.doc_tokens == len(ids[number]) and p.ids_crc32 == zlib.crc32(part.tobytes())
            at += p.length
        assert at == len(ids[number])
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        total = own["length"].sum()
        assert total <= 256 and total & (total - 1) == 0


def shared(sizes, weights, most):
    """Targets by repeated sharing of what sources cannot give."""
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-6 and free:
        part = left / sum(weights[s] for s in free)
        left = 0.0
        for s in sorted(free, key=str):
            target[s] += part * weights[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def test_mix_meets_its_targets(spark):
    r = np.random.default_rng(6)
    names = ["a", "b", "c", "d", "é", None, "empty"]
    rows = [(i, None if names[s] == "empty" else "w " * int(n), names[s]) for i, (s, n) in enumerate(
        zip(r.choice(7, 1500, p=[.02, .5, .1, .1, .1, .1, .08]), r.integers(0, 60, 1500)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, [5, 2, 1]).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == 1500 and got["copies"].between(0, 3).all()
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in names}
    order = sorted((n for n in names if n is not None)) + [None]
    want = shared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for name, own in got.fillna({"source": "(null)"}).groupby("source"):
        goal = want[None if name == "(null)" else name]
        assert own["target"].iloc[0] == pytest.approx(goal)
        assert abs((own["size"] * own["copies"]).sum() - goal) <= 30
    taken = dict(zip(got["doc_id"], got["copies"]))
    again = mixing.mixed(docs, [5, 2, 1]).groupBy("doc_id").count().collect()
    assert {x["doc_id"]: x["count"] for x in again} == {k: v for k, v in taken.items() if v}
    assert mixing.mix(docs.limit(0), [5, 2, 1]).count() == 0


def test_mix_meets_its_targets_beside_very_long_documents(spark):
    docs = spark.range(80_000).selectExpr("id AS doc_id", "repeat('w ', if(id % 2000 = 0, 2000, 10)) AS text",
                                          "string(id div 2000) AS source")
    got = mixing.mix(docs, [5, 2, 1]).withColumn("source", F.expr("doc_id div 2000")).toPandas()
    for _, own in got.groupby("source"):
        assert abs((own["size"] * own["copies"]).sum() - own["target"].iloc[0]) <= 10
    again = mixing.mixed(docs, [5, 2, 1]).groupBy("doc_id").count().collect()
    assert {x["doc_id"]: x["count"] for x in again} == {i: n for i, n in zip(got["doc_id"], got["copies"]) if n}


def test_empty_texts_are_never_taken_once_more(spark):
    rows = [(i, "" if i % 2 else "a b c", "small" if i < 100 else "large") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mixed(docs, [1, 5]).groupBy("doc_id").count()
    assert taken.where("count > 3").count() == 0


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = sharding.even_tree(16)
    heavier = [sharding.Leaf(x.region, x.rack, x.shard, 2.0 if x.region == 0 else 1.0) for x in tree]
    key = F.col("id")
    got = spark.range(20_000).select("id", sharding.shard_of(key, tree).alias("a"), sharding.shard_of(
        key, sharding.with_new_region(tree)).alias("b"), sharding.shard_of(key, heavier).alias("c")).toPandas()
    assert set(got["b"][got["a"] != got["b"]]) == {16} and 900 < (got["b"] == 16).sum() < 1500
    assert got["a"].value_counts().between(1000, 1500).all() and got["a"].nunique() == 16
    assert (got["c"][got["a"] != got["c"]] < 4).all()


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("k"), (F.col("id") % 3).alias("shard"))
    got = sharding.with_slots(rows, "shard", "k", ["k"], buckets=16).toPandas()
    assert all(sorted(own) == list(range(len(own))) for _, own in got.groupby("shard")["slot"])


def test_pipeline_keeps_the_columns_of_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("row", F.lit(1)).withColumn("score", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.columns == docs.columns, name
        assert result.count() > 0.5 * docs.count(), name
    assert corpus_pipeline.run(spark, root).count() > 0
