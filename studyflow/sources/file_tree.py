"""Scan a folder tree of study files: path, size and block content hash of every file.

Spark's ``binaryFile`` source skips empty files and names starting with '.' or '_', and
caps a file at 2 GiB. This scan lists every regular file and hashes it in 4 MiB blocks
on the executors, streaming each file, so file size is unbounded and memory stays at one
block. Listing is spread out too: the driver lists only the top level, executors list the
second level and then each sub-tree, and the files are spread evenly before hashing, so a
folder holding a large share of the files does not become one long task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from studyflow.functions.hashing import BLOCK_SIZE
from studyflow.session import ship_package

ENTRIES = T.StructType([T.StructField("path", T.StringType()), T.StructField("size", T.LongType()),
                        T.StructField("is_dir", T.BooleanType())])
SCANNED = T.StructType([T.StructField("remote_path", T.StringType()), T.StructField("size_bytes", T.LongType()),
                        T.StructField("content_hash", T.StringType())])


def _filesystem(root: str):
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(root)


def _lister(root: str, recursive: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, _ = _filesystem(root)
        for pdf in batches:
            rows = []
            for folder in pdf["path"]:
                for info in filesystem.get_file_info(pafs.FileSelector(folder, recursive=recursive)):
                    if info.type == pafs.FileType.Directory:
                        if not recursive:
                            rows.append((info.path, None, True))
                    elif info.type == pafs.FileType.File:
                        rows.append((info.path, info.size, False))
            yield pd.DataFrame(rows, columns=["path", "size", "is_dir"]).astype({"size": "Int64"})
    return run


def block_hash_file(stream, block_size: int = BLOCK_SIZE) -> str:
    """Block content hash of an open binary stream, reading one block at a time."""
    digests = []
    while True:
        block = b""
        while len(block) < block_size:
            piece = stream.read(block_size - len(block))
            if not piece:
                break
            block += piece
        if not block:
            break
        digests.append(hashlib.sha256(block).digest())
        if len(block) < block_size:
            break
    return hashlib.sha256(b"".join(digests)).hexdigest()


def _hasher(root: str, block_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        prefix = len(base.rstrip("/"))
        for pdf in batches:
            out = []
            for path, size in zip(pdf["path"], pdf["size"]):
                with filesystem.open_input_stream(path) as stream:
                    digest = block_hash_file(stream, block_size)
                out.append((path[prefix:], int(size), digest))
            yield pd.DataFrame(out, columns=["remote_path", "size_bytes", "content_hash"])
    return run


def scan_file_tree(spark: SparkSession, root: str, block_size: int = BLOCK_SIZE,
                   partitions: int | None = None) -> DataFrame:
    """One row per regular file below ``root``: ``remote_path`` ('/' plus the path below
    the root), ``size_bytes`` and ``content_hash``; empty and hidden files included."""
    from pyarrow import fs as pafs

    ship_package(spark)
    filesystem, base = _filesystem(root)
    top = filesystem.get_file_info(pafs.FileSelector(base, recursive=False))
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    seeds = spark.createDataFrame(
        [(i.path, i.size if i.type == pafs.FileType.File else None, i.type == pafs.FileType.Directory)
         for i in top if i.type in (pafs.FileType.File, pafs.FileType.Directory)], ENTRIES)
    second = (seeds.filter("is_dir").select("path").repartition(parts)
              .mapInPandas(_lister(root, recursive=False), ENTRIES))
    deeper = (second.filter("is_dir").select("path").repartition(parts)
              .mapInPandas(_lister(root, recursive=True), ENTRIES))
    files = (seeds.filter("not is_dir").unionByName(second.filter("not is_dir")).unionByName(deeper)
             .select("path", "size"))
    return files.repartition(parts).mapInPandas(_hasher(root, block_size), SCANNED)
