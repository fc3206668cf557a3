"""Sharding by a hierarchical weighted hash tree of regions, racks and shards.

At each level a row draws a pseudo-random number for every child of the node that it has reached,
scaled by the child's weight, and descends to the highest draw. A draw depends on the row's key and
the child alone. So a change of weights moves rows only to or from the subtrees that changed, and a
new region takes rows from the others without moving any between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.common import read


@dataclass(frozen=True)
class Leaf:
    """A shard and its place in the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Leaf]:
    """Shards of equal weight, ``per_rack`` to a rack and ``racks`` to a region."""
    return [Leaf(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def with_new_region(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """``tree`` and one more shard, in a region of its own: it is the only one that gains rows."""
    return [*tree, Leaf(1 + max(x.region for x in tree), 1 + max(x.rack for x in tree),
                        1 + max(x.shard for x in tree), weight)]


def _draw(key: Column, level: str, child: int, weight: float) -> Column:
    """Minus an exponential draw whose rate is ``weight``: the highest is ``child``'s by that share."""
    bits = F.xxhash64(key, F.lit(level), F.lit(child)).bitwiseAND((1 << 52) - 1)
    return F.log((bits + 1) / F.lit(float(1 << 52))) / F.lit(float(weight))


def _descend(key: Column, leaves: list[Leaf], levels: tuple[str, ...] = ("region", "rack", "shard")) -> Column:
    level, *rest = levels
    children: dict[int, list[Leaf]] = {}
    for leaf in leaves:
        if leaf.weight > 0:
            children.setdefault(getattr(leaf, level), []).append(leaf)
    if not children:
        raise ValueError("a tree needs a shard of positive weight")
    below = {k: F.lit(k) if not rest else _descend(key, v, tuple(rest)) for k, v in children.items()}
    if len(children) == 1:
        return next(iter(below.values()))
    best = F.array_max(F.array(*(F.struct(
        _draw(key, level, k, sum(x.weight for x in v)).alias("draw"), F.lit(k).alias("child"))
        for k, v in children.items())))["child"]
    if not rest:
        return best
    # The draw is made once and looked up, not repeated for each branch.
    return F.element_at(F.transform(F.array(best), lambda chosen: _branch(chosen, below)), 1)


def _branch(chosen: Column, below: dict[int, Column]) -> Column:
    out = None
    for child, column in below.items():
        out = F.when(chosen == child, column) if out is None else out.when(chosen == child, column)
    return out


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard of a row with this key; null keys share one shard."""
    return _descend(key, tree).cast("int")


def with_slots(rows: DataFrame, shard: str, key: str, order: list[str], buckets: int = 1024) -> DataFrame:
    """Add ``slot``: a number from 0 without gaps within each shard.

    Rows are numbered within hash buckets of a shard and shifted by the counts of the buckets before,
    so a shard is never sorted in one task. The offsets are ``shards * buckets`` rows at most.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)).alias("_bucket")
    counts = rows.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(*order)) - 1
    return (rows.withColumn("_bucket", bucket).withColumn("_inside", inside)
            .join(F.broadcast(offsets), [shard, "_bucket"])
            .withColumn("slot", F.col("_offset") + F.col("_inside")).drop("_bucket", "_inside", "_offset"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 16 shards by their id, and show where they go when a 17th is added.

    Sizes are UTF-8 bytes plus 1; null texts count as empty. ``slot`` numbers a shard's documents.
    """
    tree = even_tree(16)
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(tree)).alias("grown_shard"))
    return with_slots(rows, "shard", "doc_id", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
