"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms; its hash is the axis it then
lies nearest to. Two rotations make a key. Each table also holds the vector under the next best keys
(multiprobe), so few tables suffice. Vectors that share a key are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, read, stored
from studyflow.llm.links import blocks, components, map_groups, roots
from studyflow.session import ship_package


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    half = 1
    while half < x.shape[1]:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x


def nearest_axes(x: np.ndarray, seed: int, count: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` axes nearest to each row after rotation ``seed``, with their coordinates' size."""
    draw = np.random.default_rng(seed)
    for _ in range(3):
        x = hadamard(x * draw.choice([-1.0, 1.0], x.shape[1])) / np.sqrt(x.shape[1])
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :count]
    value = np.take_along_axis(x, axes, axis=1)
    return 2 * axes + (value < 0), np.abs(value)


def hash_keys(x: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The keys of each row of unit vectors: ``probes`` in each of ``tables``."""
    width = 1 << max(0, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    keys = []
    for table in range(tables):
        (a, near_a), (b, near_b) = nearest_axes(x, 2 * table), nearest_axes(x, 2 * table + 1)
        both = (a[:, :, None] * 2 * width + b[:, None]).reshape(len(x), -1)
        near = (near_a[:, :, None] + near_b[:, None]).reshape(len(x), -1)
        best = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        keys.append(np.take_along_axis(both, best, axis=1) * tables + table)
    return np.concatenate(keys, axis=1)


def _describe(tables: int, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = (c.to_pylist() for c in batch.columns)
            digests: list[bytes | None] = [None] * len(ids)
            keys: list[list[int]] = [[] for _ in ids]
            widths: dict[int, list[int]] = {}
            for i, (label, vector) in enumerate(zip(labels, vectors)):
                if label is not None and vector and None not in vector:
                    widths.setdefault(len(vector), []).append(i)
            for rows in widths.values():
                x = np.array([vectors[i] for i in rows], dtype=float)
                norm = np.linalg.norm(x, axis=1)
                good = np.isfinite(norm) & (norm > 0)
                if not good.any():
                    continue
                x, norm = x[good], norm[good, None]
                for i, vector, found in zip(np.array(rows)[good], x, hash_keys(x / norm, tables, probes)):
                    prefix = f"{labels[i]}:{len(vector)}:"
                    digests[i] = hashlib.blake2b(prefix.encode() + vector.tobytes(), digest_size=16).digest()
                    keys[i] = [int.from_bytes(hashlib.blake2b(f"{prefix}{k}".encode(), digest_size=8).digest(),
                                              "little", signed=True) for k in found.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "digest", "keys"])
    return run


def _first_meetings(a: np.ndarray, b: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the smallest that the rows of ``a`` and ``b`` have in common."""
    out = np.empty(len(a), dtype=bool)
    for i in range(0, len(a), 20_000):
        x, y = a[i:i + 20_000], b[i:i + 20_000]
        common = (x[:, :, None] == y[:, None]).any(axis=2)
        out[i:i + 20_000] = np.where(common, x, np.iinfo(np.int64).max).min(axis=1) == key
    return out


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 5, probes: int = 4,
                           most_rows: int = 1500) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` has vec_id, embedding and label. Returns vec_id, n_links (vectors linked directly),
    component_id (the smallest vec_id reachable) and kept (vec_id = component_id). At a cosine of 0.93
    and 64 dimensions more than 0.999 of all links are found. Null labels, and vectors that are null,
    empty, zero or hold null or non-finite components, link with nothing.

    Equal vectors count as one, with their number, until the end. A pair is counted where it first
    meets, so no list of pairs is made; large groups are compared in blocks.
    """
    ship_package(vectors.sparkSession)
    source = vectors.select("vec_id", F.col("label").cast("string"), "embedding")
    described = stored(source.mapInArrow(_describe(tables, probes), columns(vec_id="long", digest="binary", keys="longs")),
                       "near-vectors")
    classes = stored(described.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys")),
        "near-vector-classes")
    members = classes.select("id", F.explode(F.array_distinct("keys")).alias("key"), F.lit(1).alias("size"))
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"x{i}") for i in range(2)]
    groups = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *same).where("n > 1")
              .groupBy("n", "x0", "x1").agg(F.min("key").alias("key")).select("key"))
    members = stored(members.hint("merge").join(groups, "key"), "near-vector-groups")
    rows = (members.groupBy("id").agg(F.collect_set("key").alias("keys"))
            .join(classes.select("id", "copies"), "id")
            .join(source.select(F.col("vec_id").alias("id"), "embedding"), "id"))

    def link(group: dict[str, list]) -> list[tuple]:
        ids, copies, block = group["id"], np.array(group["copies"]), np.array(group["block"])
        x = np.array(group["embedding"], dtype=float)
        norm = np.linalg.norm(x, axis=1)
        linked = x @ x.T / (norm[:, None] * norm) >= cosine
        np.fill_diagonal(linked, True)
        linked |= linked.T
        root = roots(linked)
        a, b = np.nonzero(np.triu(linked, 1))
        keys = np.full((len(ids), max(map(len, group["keys"]))), 0, dtype=np.int64)
        for i, own in enumerate(group["keys"]):
            keys[i] = own + own[:1] * (keys.shape[1] - len(own))
        # Rows of one block also meet in its pairs with other blocks; they count where it is alone.
        once = (block[a] != block[b]) | (group["first"][0] == group["second"][0])
        a, b = a[once], b[once]
        new = _first_meetings(keys[a], keys[b], group["key"][0])
        links = np.bincount(a[new], copies[b[new]], len(ids)) + np.bincount(b[new], copies[a[new]], len(ids))
        return [(ids[i], int(links[i]), ids[r]) for i, r in enumerate(root) if i != r or links[i]]

    met = blocks(members, most_rows, most_rows).join(rows, "id").select(
        "key", "first", "second", "block", "id", "copies", "keys", "embedding")
    found = stored(map_groups(met, link, columns(id="long", links="long", root="long")), "near-vector-links")
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (classes.select("digest", "id", "copies").join(reached, "id", "left")
             .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .select("digest", F.coalesce("component_id", "id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (described.join(named, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    (F.col("vec_id") == F.col("component_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Find near-duplicates among all embeddings of the same label, and keep one of each group."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
