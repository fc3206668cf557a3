"""The store's block content hash, as a JVM-side column expression.

A file's content hash is the lower-case hex SHA-256 of the concatenated raw 32-byte SHA-256
digests of its consecutive 4 MiB blocks (the last block may be shorter). Empty content has
no blocks and hashes to the SHA-256 of zero bytes. A single-block file therefore hashes to
SHA-256 of its own SHA-256 digest, not to its plain SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash block size of the remote store, in bytes (4 MiB).
BLOCK_SIZE = 4194304

# SHA-256 of zero bytes, lower-case hex.
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_hash(content, block_size: int = BLOCK_SIZE) -> Column:
    """Block content hash of a binary column.

    One block, the usual case, is a plain codegen'd expression; longer contents fold the
    block digests with ``aggregate`` over the block numbers. Everything stays in the JVM.
    """
    c = _col(content)
    n = F.length(c)
    one_block = F.sha2(F.unhex(F.sha2(c, 256)), 256)
    blocks = F.ceil(n / F.lit(block_size)).cast("int")
    digests = F.aggregate(
        F.sequence(F.lit(0), blocks - 1),
        F.lit(b"").cast("binary"),
        lambda acc, i: F.concat(
            acc, F.unhex(F.sha2(F.substring(c, i * block_size + 1, F.lit(block_size)), 256))),
    )
    return (F.when(n == 0, F.lit(EMPTY_SHA256))
            .when(n <= block_size, one_block)
            .otherwise(F.sha2(digests, 256)))


def fingerprint_entry(path, content_hash) -> Column:
    """The string a versioned file contributes to its study's fingerprint: path then hash."""
    return F.concat(_col(path), _col(content_hash))
