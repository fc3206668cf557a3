"""Catalog lookups by key: one value is a filter, many keys are a semi-join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(table: DataFrame, keys: dict | DataFrame) -> DataFrame:
    """Rows of ``table`` matching ``keys``.

    ``keys`` is either a mapping of column to value (a pushed-down filter; ``None`` matches
    NULL) or a DataFrame of key rows (a left-semi join on its columns, planned as a
    broadcast by adaptive execution when the key set is small)."""
    if isinstance(keys, dict):
        if not keys:
            return table
        conds = [F.col(c).isNull() if v is None else F.col(c) == F.lit(v) for c, v in keys.items()]
        return table.filter(reduce(lambda a, b: a & b, conds))
    return table.join(keys.distinct(), keys.columns, "left_semi")


#: Wanted hashes up to this number are also compared in the scan, which skips row groups without them.
FEW = 1000
MANIFEST = "study_version_id bigint, file_path string, content_hash string, prefix string"


def _prefix(name: str) -> Column:
    return F.concat(F.lit("p"), F.lower(F.hex(F.substring(name, 1, 2))))


def index_manifest(version_files: DataFrame, index: str) -> None:
    """Add manifest rows to the index folder, laid out for lookups by content hash.

    Rows are partitioned by the first two characters of the hash and sorted by it. Those of new versions can be
    added later without reading the others."""
    rows = version_files.select("study_version_id", "file_path", "content_hash", _prefix("content_hash").alias("prefix"))
    # By range of the hash, so that one that very many versions share spreads over several tasks.
    (rows.repartitionByRange("content_hash", "study_version_id", "file_path").sortWithinPartitions("prefix", "content_hash")
     .write.mode("append").option("parquet.bloom.filter.enabled#content_hash", "true").partitionBy("prefix").parquet(index))


def indexed_files(wanted: DataFrame, index: str) -> DataFrame:
    """Manifest rows of the index with a ``content_hash`` in ``wanted``; reads only the partitions that can have some."""
    hashes = wanted.select("content_hash").distinct()
    prefixes = [r[0] for r in hashes.select(_prefix("content_hash")).distinct().collect()]
    rows = wanted.sparkSession.read.schema(MANIFEST).parquet(index).filter(F.col("prefix").isin(prefixes))
    few = [r[0] for r in hashes.limit(FEW + 1).collect()]
    rows = (rows.filter(F.col("content_hash").isin(few)) if len(few) <= FEW
            else rows.join(hashes, "content_hash", "left_semi"))
    return rows.select("study_version_id", "file_path", "content_hash")


def file_uses(files: DataFrame, versions: DataFrame, studies: DataFrame, orgs: DataFrame) -> DataFrame:
    """Manifest rows with their study, its names and whether the version is loaded; null where a row is missing."""
    return (files.join(versions.select(F.col("id").alias("study_version_id"), "study_id", "currently_loaded"),
                       "study_version_id", "left")
            .join(studies.select(F.col("id").alias("study_id"), "org_id", "study_name"),
                  "study_id", "left")
            .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id", "left")
            .select("study_version_id", "file_path", "content_hash", "study_id", "org_name", "study_name",
                    "currently_loaded"))
