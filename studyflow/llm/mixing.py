"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random hash. A source that has to give a part of its words gives
the documents whose hash is below a threshold. The threshold is found without sorting: words are
summed by source and hash bucket, the bucket in which the running sum crosses the budget is split
into finer buckets, and so on; all other buckets are taken or left whole. Where the budget ends inside a
long document, that is left out, and the search goes on behind it among documents that still fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.common import read, stored, word_count

#: Bits of a document's hash, and bits that each level of the histogram resolves.
HASH_BITS, LEVEL_BITS = 48, 12


def source_targets(sized: DataFrame, weights: list[float], most: float) -> DataFrame:
    """(source, source_size, target) for each source; ``weights`` repeat over the sources by code point,
    null last.

    All targets together equal the size of all sources. A target is at most ``most`` times its source;
    what a source cannot give is shared among the others by weight. In closed form: a target is the
    smaller of its limit and ``level * weight``, where the level is the highest one reached while the
    sources are filled in the order of limit to weight. The windows run over one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.select("*", F.get(F.array(*map(F.lit, weights)), place).cast("double").alias("weight"),
                             (F.col("source_size") * F.lit(float(most))).alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("reached").over(Window.partitionBy())
    return (sources.withColumn("reached", left / open_weight)
            .select("source", "source_size", F.least("limit", level * F.col("weight")).alias("target")))


def _boundary(sums: DataFrame) -> DataFrame:
    """The bucket of each source in which the running sum crosses ``budget``, and the budget left for it."""
    order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = sums.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    return (running.where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select("source", "bucket", (F.col("budget") - F.col("before")).alias("budget")))


def _same(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, null included; keeps the left columns and the new ones of the right."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"), _hash(doc_id).alias("hash"))


def _hash(doc_id: str) -> Column:
    return F.xxhash64(F.col(doc_id)).bitwiseAND((1 << HASH_BITS) - 1)


def _crossing(docs: DataFrame) -> DataFrame:
    """The hash at which the running sum of each source's ``docs`` crosses ``budget``, and the budget left there."""
    inside = docs
    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        at = stored(_boundary(inside.groupBy("source", "budget", F.shiftright("hash", bits).alias("bucket"))
                              .agg(F.sum("size").alias("words"))), "mix-level")
        inside = _same(docs.drop("budget"), at.withColumnRenamed("bucket", "upper")) \
            .where(F.shiftright("hash", bits) == F.col("upper"))
    return at.select("source", F.col("bucket").alias("cut"), F.col("budget").alias("gap"))


def _cuts(sized: DataFrame, weights: list[float], most: float) -> DataFrame:
    """One row per source: its size and target, how often it is taken whole, and what is taken once more.

    That is, for each of ``steps``, the documents of at most ``fits`` words with a hash from ``low`` to below
    ``high``, and the one with the hash ``closing``. Steps follow until less than a mean document is missing."""
    share = F.col("target") / F.col("source_size")
    targets = source_targets(sized, weights, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(share)).otherwise(0).cast("long"))
    targets = stored(targets.withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")),
                     "mix-targets")

    usual = sized.where("size > 0").groupBy("source").agg(F.avg("size").alias("usual"))
    left = _same(targets.select("source", "budget", F.lit(0).cast("long").alias("low"),
                                F.lit(float("inf")).alias("fits")), usual)
    steps = None
    while steps is None or not left.isEmpty():
        behind = _same(sized, left).where("hash >= low AND size <= fits").select("source", "hash", "size", "budget")
        # Without a crossing, all that fits is taken.
        step = stored(_same(left, _crossing(behind), "left")
                      .withColumn("high", F.coalesce("cut", F.lit(1 << HASH_BITS))), "mix-steps")
        steps = step if steps is None else steps.unionByName(step)
        left = step.where("gap > usual").select("source", F.col("gap").alias("budget"), (F.col("high") + 1).alias("low"),
                                                F.col("gap").alias("fits"), "usual")

    cuts = stored(_same(targets, steps.groupBy("source").agg(
        F.collect_list(F.struct("low", "high", "fits")).alias("steps")), "left"), "mix-cuts")
    given = _same(sized, cuts.select("source", "steps")).where(_in_steps()).groupBy("source").agg(
        F.sum("size").alias("given"))
    cuts = stored(_same(cuts, given, "left").withColumn("gap", F.col("budget") - F.coalesce("given", F.lit(0))), "mix-gaps")
    distance = F.abs(F.col("size") - F.col("gap"))
    closing = (_same(sized, cuts.select("source", "steps", "gap")).where(~_in_steps()).where(distance < F.col("gap"))
               .groupBy("source").agg(F.min(F.struct(distance.alias("distance"), "hash"))["hash"].alias("closing")))
    return stored(_same(cuts, closing, "left").drop("budget", "given", "gap"), "mix-cuts")


def _in_steps() -> Column:
    inside = F.exists("steps", lambda s: (F.col("hash") >= s["low"]) & (F.col("hash") < s["high"])
                      & (F.col("size") <= s["fits"]))
    return F.coalesce(inside, F.lit(False))


def _copies() -> Column:
    once_more = _in_steps() | F.coalesce(F.col("hash") == F.col("closing"), F.lit(False))
    return F.col("whole") + (once_more & (F.col("size") > 0)).cast("long")


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, doc_id: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source_size, target (words the source should give) and copies: every
    document of a source is taken ``floor(target / source_size)`` times, and those below the source's
    hash threshold once more. If the threshold falls into a long document, shorter ones behind it follow.
    One further document, the one nearest in size to what is then missing, closes the gap. Where all
    that fit are taken and only longer ones remain, up to half of one of these can be missing or too much.
    Copies never exceed ``most``, and reruns agree.

    Null and empty texts have size 0 and are never taken once more. Equally long documents that repeat an id are taken or left together. A source
    without words gives nothing. An empty table gives an empty result.
    """
    sized = stored(_sized(docs, doc_id, text, source), "mix-sizes")
    return _same(sized, _cuts(sized, weights, most), "left").select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies"))


def mixed(docs: DataFrame, weights: list[float], most: float = 3.0, doc_id: str = "doc_id", text: str = "text",
          source: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    cuts = _cuts(stored(_sized(docs, doc_id, text, source), "mix-sizes"), weights, most)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _hash(doc_id).alias("hash"),
                       word_count(F.col(text)).alias("size"))
    return (_same(rows, cuts, "left").withColumn("copies", _copies().cast("int")).where(F.col("copies") > 0)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents so that the sources weigh 5, 2, 1 in turn, none repeated more than three times.

    The mix is as large as the corpus. Per document: words, its source's words and target, and the words
    that the mix takes of it, repeats counted.
    """
    return mix(read(spark, root, "documents"), [5, 2, 1]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
