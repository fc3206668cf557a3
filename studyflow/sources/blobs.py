"""The blob store: contents stored under their block hash, checked by re-hashing.

Hashing runs in the scan stage and only ``(content_hash, ok, size)`` leaves it, so the
contents themselves are shuffled only where an operator needs the bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.functions.hashing import block_hash
from studyflow.session import stored


def checked_copies(blobs: DataFrame) -> DataFrame:
    """Every stored copy with its computed block hash, size and whether it matches."""
    computed = block_hash("content")
    return blobs.select("content_hash", "fetched_at",
                        F.length("content").cast("bigint").alias("size_bytes"),
                        computed.alias("computed_hash"),
                        (computed == F.col("content_hash")).alias("matches"))


def blob_state(blobs: DataFrame) -> DataFrame:
    """Per stored hash: good and bad copy counts and the size of a good copy."""
    ok = block_hash("content") == F.col("content_hash")
    return (blobs.select("content_hash", ok.alias("_ok"),
                         F.length("content").cast("bigint").alias("_size"))
            .groupBy("content_hash")
            .agg(F.count(F.when(F.col("_ok"), 1)).alias("good_copies"),
                 F.count(F.when(~F.col("_ok"), 1)).alias("bad_copies"),
                 F.max(F.when(F.col("_ok"), F.col("_size"))).alias("good_size")))


def verified_status(blobs: DataFrame) -> DataFrame:
    """Per stored hash: copy counts and status ``good`` (some copy matches) or ``corrupt``."""
    return (blob_state(blobs)
            .withColumn("status", F.when(F.col("good_copies") > 0, "good").otherwise("corrupt"))
            .select("content_hash", "good_copies", "bad_copies", "status"))


class VerifiedContents:
    """A verified, one-copy-per-hash slice of the blob store, already read and checked.

    Operators that read texts (access lists, metadata) accept it wherever they accept the
    blob store, so a job that needs several kinds of text reads the store once."""

    def __init__(self, frame: DataFrame):
        self.frame = frame
        self.sparkSession = frame.sparkSession
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``make`` finds in the contents, written once under ``name`` for all steps that ask for it."""
        if name not in self._derived:
            self._derived[name] = stored(make(self.frame), name)
        return self._derived[name]


def verified_texts(blobs: DataFrame, *wanted: DataFrame) -> VerifiedContents:
    """Read the store once for every hash in ``wanted`` and keep the verified contents.

    The slice holds only the requested (small text) files; it is written to the
    shared folder so later steps read it instead of the store, and only its copies are
    hashed."""
    hashes = wanted[0].select("content_hash")
    for w in wanted[1:]:
        hashes = hashes.unionByName(w.select("content_hash"))
    # Selecting first and cutting lineage keeps the optimizer from pushing the hash check
    # below the join: only the requested copies are hashed, not the whole store.
    selected = stored(blobs.select("content_hash", "content")
                      .join(hashes.distinct(), "content_hash", "left_semi"), "selected-texts")
    return VerifiedContents(stored(good_contents(selected), "verified-texts"))


def good_contents(blobs, wanted: DataFrame | None = None) -> DataFrame:
    """One verified copy per hash: ``(content_hash, content)``.

    ``wanted`` (a frame with ``content_hash``) restricts the store first, so only the
    needed contents are hashed and moved. Copies of one hash that match are byte-equal,
    so any one of them serves.
    """
    if isinstance(blobs, VerifiedContents):
        store = blobs.frame
        if wanted is not None:
            store = store.join(wanted.select("content_hash").distinct(), "content_hash", "left_semi")
        return store
    store = blobs.select("content_hash", "content")
    if wanted is not None:
        store = store.join(wanted.select("content_hash").distinct(), "content_hash", "left_semi")
    return (store.filter(block_hash("content") == F.col("content_hash"))
            .dropDuplicates(["content_hash"]))


#: What tells the state of a written store; also valid for one without blobs.
STORE_STATE = "content_hash string, copies bigint, state string"


def store_blobs(blobs: DataFrame, out: str) -> DataFrame:
    """Write each verified hash once to ``out/state=good`` and every corrupt copy to
    ``out/state=corrupt``; return the per-hash status.

    One pass hashes the store: good copies collapse on their hash, corrupt ones keep one
    row per distinct copy. The status is then read back from the written folders without
    touching the contents (column pruning skips them).
    """
    ok = block_hash("content") == F.col("content_hash")
    checked = blobs.withColumn("_ok", ok)
    key = F.when(F.col("_ok"), F.col("content_hash")).otherwise(
        F.concat_ws("#", "content_hash", F.col("fetched_at").cast("string"), F.sha2("content", 256)))
    (checked.withColumn("_key", key)
     .groupBy("_key")
     .agg(F.first("content_hash").alias("content_hash"), F.first("content").alias("content"),
          F.min("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("copies"),
          F.first("_ok").alias("_ok"))
     .withColumn("state", F.when(F.col("_ok"), "good").otherwise("corrupt"))
     .drop("_key", "_ok")
     .write.mode("errorifexists").partitionBy("state").parquet(out))
    stored = blobs.sparkSession.read.schema(STORE_STATE).parquet(out)
    return (stored.groupBy("content_hash")
            .agg(F.sum(F.when(F.col("state") == "good", F.col("copies")).otherwise(0)).alias("good_copies"),
                 F.sum(F.when(F.col("state") == "corrupt", F.col("copies")).otherwise(0)).alias("bad_copies"))
            .withColumn("status", F.when(F.col("good_copies") > 0, "good").otherwise("corrupt")))


INDEX = "content_hash string, verified boolean, size_bytes bigint, prefix string"


def add_to_index(blobs: DataFrame, index: str) -> None:
    """Hash the copies in ``blobs`` once and add what is known of them to the index folder.

    The index is partitioned by the first two characters of the hash. Earlier batches are neither
    read nor hashed again."""
    known = (blobs.select("content_hash", (block_hash("content") == F.col("content_hash")).alias("ok"),
                          F.octet_length("content").cast("bigint").alias("size"))
             .groupBy("content_hash").agg(F.bool_or("ok").alias("verified"),
                                          F.max(F.when(F.col("ok"), F.col("size"))).alias("size_bytes"))
             .withColumn("prefix", F.substring("content_hash", 1, 2)))
    known.repartition("prefix").write.mode("append").partitionBy("prefix").parquet(index)


def read_index(spark: SparkSession, index: str, hashes: list[str] | None = None) -> DataFrame:
    """One row per hash of the index; with ``hashes``, only their partitions are read."""
    rows = spark.read.schema(INDEX).parquet(index)
    if hashes is not None:
        rows = rows.where(F.col("prefix").isin(sorted({h[:2] for h in hashes})) & F.col("content_hash").isin(hashes))
    return rows.groupBy("content_hash").agg(F.bool_or("verified").alias("verified"),
                                            F.max("size_bytes").alias("size_bytes"))
