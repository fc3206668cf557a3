"""Streaming readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.schemas import BLOBS, LISTING
from studyflow.session import is_folder, path_exists


def stream_table(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream table ``name`` below ``root``: one Parquet file, or a folder to which files are added.

    ``max_files`` bounds the files of a micro-batch. A missing table is an error, not an empty stream."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def listing_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Listing pages as they arrive; those of one snapshot may come in several files."""
    return stream_table(spark, root, "listing_snapshots", LISTING, max_files)


def blob_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "blobs", BLOBS, max_files)
