"""Study fingerprints: SHA-256 over a study's byte-sorted ``path || hash`` strings.

SHA-256 is a sequential chain, so one fingerprint cannot be split across tasks. Instead
of collecting a study's entries into one array, the entries are shuffled by study,
sorted inside each partition by Spark's external sorter (spilling as needed), and
streamed through an incremental hasher one Arrow batch at a time. Memory stays at one
batch whatever the size of a study; a study with a large share of all files costs one
task proportional to its bytes, never its bytes in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyflow.functions.hashing import fingerprint_entry
from studyflow.functions.paths import is_access_file
from studyflow.session import ship_package


def _stream_hashes(keys: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, hasher, files, last = None, None, 0, None
        out_keys: list[tuple] = []
        out_hash: list[str] = []
        out_files: list[int] = []

        def flush():
            if current is not None:
                out_keys.append(current)
                out_hash.append(hasher.hexdigest())
                out_files.append(files)

        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            cols = [pdf[k].to_numpy() for k in keys]
            entries = pdf["_entry"].to_numpy(dtype=object)
            starts = np.zeros(n, dtype=bool)
            starts[0] = True
            for arr in cols:
                starts[1:] |= arr[1:] != arr[:-1]
            # Rows arrive sorted by key and entry, so repeated entries are adjacent.
            repeat = np.zeros(n, dtype=bool)
            repeat[1:] = ~starts[1:] & (entries[1:] == entries[:-1])
            keep = ~repeat & pd.notna(entries)
            bounds = np.flatnonzero(starts).tolist() + [n]
            for a, b in zip(bounds[:-1], bounds[1:]):
                key = tuple(arr[a].item() if hasattr(arr[a], "item") else arr[a] for arr in cols)
                if key != current:
                    flush()
                    current, hasher, files, last = key, hashlib.sha256(), 0, None
                segment = entries[a:b][keep[a:b]]
                if len(segment) and segment[0] == last:
                    segment = segment[1:]
                if len(segment):
                    hasher.update("".join(segment.tolist()).encode("utf-8"))
                    files += len(segment)
                    last = segment[-1]
            if len(out_keys) >= 4096:
                yield _frame(keys, out_keys, out_hash, out_files)
                out_keys, out_hash, out_files = [], [], []
        flush()
        if out_keys:
            yield _frame(keys, out_keys, out_hash, out_files)
    return run


def _frame(keys, out_keys, out_hash, out_files) -> pd.DataFrame:
    pdf = pd.DataFrame(out_keys, columns=keys)
    pdf["fingerprint"] = out_hash
    pdf["files"] = pd.Series(out_files, dtype="int64")
    return pdf


def fingerprints(files: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group of ``files`` (columns ``file_path``, ``content_hash``):
    ``fingerprint`` and ``files``, the number of distinct versioned (path, hash) pairs.

    Files named exactly ``access.txt`` are not versioned; a group holding only those
    still gets a row, with the hash of zero bytes. A path listed with two hashes
    contributes both. The hash is fixed-width, so an entry string determines its pair, and
    repeated pairs are skipped as they stream past.
    """
    entry = F.when(~is_access_file("file_path"), fingerprint_entry("file_path", "content_hash"))
    entries = files.select(*keys, entry.alias("_entry"))
    ship_package(files.sparkSession)
    # One shuffle by group; repeats are dropped while streaming the sorted entries.
    ordered = entries.repartition(*keys).sortWithinPartitions(*keys, "_entry")
    key_fields = [f for f in entries.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [T.StructField("fingerprint", T.StringType()),
                                        T.StructField("files", T.LongType())])
    return ordered.mapInPandas(_stream_hashes(keys), schema)
