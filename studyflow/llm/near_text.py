"""Near-duplicate texts by min-max hashing.

A text's set of word shingles is hashed under a few permutations, of each of which both the smallest
and the largest value are kept. Both agree between two sets with a probability equal to their
similarity, so half the hash evaluations give as many signature values, with less variance. Bands of
the signature bring candidates together; links are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, map_texts, read, stored
from studyflow.llm.links import blocks, components, map_groups, roots

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as the only one; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(words, dtype=object), categorize=len(words) > 2000)
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        found = _mix(found * GOLDEN + codes[i:i + len(found)])
    return np.unique(found)


def signature(hashes: np.ndarray, permutations: int) -> np.ndarray:
    """Smallest and largest value under each permutation."""
    draw = np.random.default_rng(20_24).integers(1, 1 << 63, size=(2, permutations), dtype=np.uint64)
    low, high = np.full(permutations, ~np.uint64(0)), np.zeros(permutations, dtype=np.uint64)
    for i in range(0, len(hashes), 4096):
        values = hashes[i:i + 4096, None] * (draw[0] | np.uint64(1)) + draw[1]
        values ^= values >> np.uint64(32)
        low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
    return np.concatenate([low, high])


def _bands(values: np.ndarray, rows: int) -> list[int]:
    """One key per band of ``rows`` values. A band has no two values of one permutation."""
    bands = values[:len(values) // rows * rows].reshape(-1, rows)
    key = np.arange(len(bands), dtype=np.uint64)
    for i in range(rows):
        key = _mix(key * GOLDEN + bands[:, i])
    return key.view(np.int64).tolist()


def _describe(size: int, permutations: int, rows: int):
    def run(texts: Iterator[list[str]]) -> Iterator[list[tuple]]:
        for batch in texts:
            out = []
            for text in batch:
                found = shingles(text, size)
                out.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                            _bands(signature(found, permutations), rows) if len(found) else []))
            yield out
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of ``sets`` have ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True)) * np.ones((2, 2))
    else:
        _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(sets)), sizes), (count > 1)[item]
        # Items of one set alone add nothing. The others are counted in slices of bounded size.
        item, owner = (np.cumsum(count > 1) - 1)[item[common]], owner[common]
        order = np.argsort(item, kind="stable")
        item, owner, shared, width = item[order], owner[order], np.zeros((len(sets), len(sets))), 4096
        for start in range(0, int(item[-1]) + 1 if len(item) else 0, width):
            part = slice(*np.searchsorted(item, [start, start + width]))
            table = np.zeros((len(sets), width), dtype=np.float32)
            table[owner[part], item[part] - start] = 1
            shared += table @ table.T
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, permutations: int = 50, rows: int = 5,
                    doc_id: str = "doc_id", text: str = "text", most_rows: int = 1500) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles are at least ``percent`` per cent similar.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (doc_id = component_id). With the default bands, two sets at the threshold meet with a probability
    above 0.999. Texts without words, null ones included, are linked with nothing.

    Equal sets count as one until the end. Each group of candidates is compared once, even if several
    bands bring it together, and large groups in blocks, so that hot ones are neither cut nor sent to
    one task.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    described = stored(map_texts(source, "text", _describe(size, permutations, rows), columns(
        n_shingles="long", digest="binary", bands="longs")).select("row.doc_id", "n_shingles", "digest", "bands"),
        "near-text")
    classes = stored(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "near-text-classes")
    members = classes.select("id", "size", F.explode("bands").alias("key"))
    same = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"x{i}") for i in range(2)]
    groups = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *same).where("n > 1")
              .groupBy("n", "x0", "x1").agg(F.min("key").alias("key")).select("key"))
    met = blocks(members.hint("merge").join(groups, "key"), most_rows, 2_000_000)

    def link(group: dict[str, list]) -> list[tuple]:
        ids = group["id"]
        root = roots(linked_sets([shingles(t, size) for t in group["text"]], percent))
        return [(ids[i], ids[r]) for i, r in enumerate(root) if i != r]

    found = components(map_groups(met.join(source.withColumnRenamed("doc_id", "id"), "id").select("key", "first", "second", "id", "text"),
                                  link, columns(a="long", b="long")))
    named = classes.select("digest", "id").join(found, "id", "left").select(
        "digest", F.coalesce("component_id", "id").alias("component_id"))
    return (described.join(named, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find all documents that share at least 85 per cent of their three-word shingles, and keep one of each group."""
    return near_duplicates(read(spark, root, "documents"), size=3, percent=85)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: five-word shingles, 80 per cent.

    Of rows with the same doc_id and text one stays, also where the id is null. Otherwise, rows without an id are
    compared with nothing and stay."""
    gone = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti").dropDuplicates(["doc_id", "text"])
