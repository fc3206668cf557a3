"""Links between rows: candidate groups of bounded size, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyflow.llm.common import stored
from studyflow.session import ship_package


def blocks(members: DataFrame, most_rows: int, most_size: int) -> DataFrame:
    """Split the groups of ``members`` (key, id, size) so that no task gets an unbounded one.

    A group within both limits stays whole. A larger one is dealt into blocks by hash, and each pair of
    blocks becomes a group, so every two of its rows still meet: those of different blocks once, those
    of the same block wherever it occurs. Adds ``block`` (of the row) and ``first`` and ``second`` (the
    pair). Groups of one row are left out.
    """
    sizes = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
             .where("n > 1").select("key", F.greatest(
                 F.ceil(F.col("n") / most_rows), F.ceil(F.col("total") / most_size)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Spark takes exploded rows to be as few as those before them, and would broadcast them.
    return (members.hint("merge").join(sizes, "key").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
            .drop("blocks", "other", "size"))


def map_groups(rows: DataFrame, function: Callable[[dict[str, list]], list[tuple]], schema: StructType) -> DataFrame:
    """Run ``function`` on the columns of each group (key, first, second); it returns tuples of ``schema``.

    Groups are small and many, so they are streamed from sorted partitions.
    """
    ship_package(rows.sparkSession)
    names, group = rows.columns, ["key", "first", "second"]
    types = [pa.int64()] * len(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {n: [] for n in names}
        out: list[tuple] = []
        current = None
        for batch in batches:
            data = {n: batch.column(i).to_pylist() for i, n in enumerate(names)}
            keys = list(zip(*(data[g] for g in group)))
            start = 0
            for end in range(1, len(keys) + 1):
                if end < len(keys) and keys[end] == keys[start]:
                    continue
                if keys[start] != current:
                    out += function(held) if len(held["key"]) > 1 else []
                    held, current = {n: [] for n in names}, keys[start]
                for n in names:
                    held[n] += data[n][start:end]
                start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)], schema.names)
            out = []
        out = function(held) if len(held["key"]) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)], schema.names)

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, schema)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component; ``linked`` is a symmetric matrix."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            new = np.zeros(len(linked), dtype=bool)
            new[i] = True
            while new.any():
                root[new] = i
                new = linked[new].any(axis=0) & (root < 0)
    return root


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``edges`` (a, b): the smallest id reachable from it.

    Alternates between linking the larger neighbours of a node to its smallest one, and its smaller
    neighbours, until the edges form stars. Each step aggregates before it shuffles.
    """
    def starred(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(smallest, "a")

    def step(pairs: DataFrame) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (starred(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                  .where("a > b").distinct())
        smaller = starred(larger).select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("pair")).select("pair.*")
        return smaller.where("a > b").distinct()

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                pairs.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        state, pairs = now, stored(step(pairs), "links")
