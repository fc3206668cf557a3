"""Rearranging texts for fill-in-the-middle training, and restoring them.

A text is cut at two line ends into prefix, middle and suffix, which are written in another order behind
marks. Texts travel in pieces of bounded size with their place in the output. One shuffle by document and a
sort by place put them in order, so that each text streams through a task, whatever its length. The
original is restored from the output alone: its marks give each piece its old place, and the partition
is sorted once more, without a second shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, read
from studyflow.session import ship_package

PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")
#: Characters in a piece, at most.
PIECE_CHARS = 1 << 16

ABOUT = {"doc_id": "long", "n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
#: ``key`` tells documents apart that share an id.
PIECES = columns(key="long", **ABOUT, place="long", text="string")
RESTORED = columns(key="long", part="int", place="long", text="string", **ABOUT, output_sha256="string")
DIGESTS = columns(**ABOUT, output_sha256="string", restored_sha256="string")


def lines(text: str) -> int:
    """Number of lines; the last one may lack its line end."""
    return text.count("\n") + (not text.endswith("\n") if text else 0)


def after_lines(text: str, count: int, total: int) -> int:
    """Where the first ``count`` of ``total`` lines end."""
    if count in (0, total):
        return len(text) if count else 0
    return len(text) - len(text.split("\n", count)[count])


def cut(doc_id: int | None, text: str, seed: int, share: int, suffix_first: int) -> tuple[int, str, int | None, int | None]:
    """Number of lines, form, and where the prefix and the middle of a text end (null if it stays plain)."""
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
    n = lines(text)
    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= share:
        return n, "plain", None, None
    ends = sorted((first % (n + 1), second % (n + 1)))
    return n, "spm" if order % 100 < suffix_first else "psm", *(after_lines(text, k, n) for k in ends)


def rearranged(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The rearranged texts in pieces, sorted by document and ``place`` within partitions.

    ``share`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix ahead of the
    prefix (form ``spm``, else ``psm``). Ids and ``seed`` decide, so that reruns agree. Empty texts and those
    that contain a mark stay ``plain``. Null texts count as empty, and a null id draws like an empty one. Rows that
    repeat an id are rearranged each on their own; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for key, ident, whole in zip(*(c.to_pylist() for c in batch.columns)):
                n, form, a, b = cut(ident, whole, seed, share, suffix_first)
                parts = [whole]
                if form != "plain":
                    parts = [PREFIX + whole[:a], SUFFIX + whole[b:], MIDDLE + whole[a:b]]
                    if form == "spm":
                        parts[:2] = parts[1::-1]
                place = 0
                for part in parts:
                    for i in range(0, len(part) or 1, PIECE_CHARS):
                        rows.append((key, ident, n, form, a, None if b is None else b - a, place,
                                     part[i:i + PIECE_CHARS]))
                        place += 1
                held += len(whole)
                if held > 1 << 23:
                    yield _batch(rows, PIECES)
                    rows, held = [], 0
            yield _batch(rows, PIECES)

    source = docs.select(F.monotonically_increasing_id().alias("key"), F.col(doc_id).cast("long"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")))
    return source.mapInArrow(run, PIECES).repartition("key").sortWithinPartitions("key", "place")


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    made = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(made, to_arrow_schema(schema))], schema.names)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each piece of the output its part of the text; the last row of a document has the output's digest."""
    current, about, part, digest = None, (), 0, hashlib.sha256()

    def last() -> tuple:
        return current, len(MARKS), 0, None, *about, digest.hexdigest()

    for batch in batches:
        rows = []
        for key, *new, place, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                if current is not None:
                    rows.append(last())
                current, about, part, digest = key, new, 0, hashlib.sha256()
            digest.update(text.encode())
            if about[2] != "plain" and text[:3] in MARKS:
                part, text = MARKS.index(text[:3]), text[3:]
            rows.append((key, part, place, text, *[None] * len(ABOUT), None))
        yield _batch(rows, RESTORED)
    if current is not None:
        yield _batch([last()], RESTORED)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        rows = []
        for _, part, _, text, *about in zip(*(c.to_pylist() for c in batch.columns)):
            if part < len(MARKS):
                digest.update(text.encode())
            else:
                rows.append((*about, digest.hexdigest()))
                digest = hashlib.sha256()
        yield _batch(rows, DIGESTS)


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of the original texts, from those of ``rearranged``: sorted by document, ``part`` and ``place``.

    After the pieces of each document comes a row without text that describes it, with its output's SHA-256."""
    return pieces.mapInArrow(_restore, RESTORED).sortWithinPartitions("key", "part", "place")


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document of ``rearranged``: how it was cut, and the SHA-256 of its output and of the restored text."""
    return restored(pieces).mapInArrow(_digest, DIGESTS)


def texts(pieces: DataFrame) -> DataFrame:
    """The rearranged texts as a whole: doc_id, form and text. A task holds one text at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, about, parts = None, (), []
        for batch in batches:
            for key, ident, form, text in zip(*(batch.column(n).to_pylist() for n in ("key", "doc_id", "form", "text"))):
                if key != current and parts:
                    yield _batch([(*about, "".join(parts))], whole)
                    parts = []
                current, about = key, (ident, form)
                parts.append(text)
        if parts:
            yield _batch([(*about, "".join(parts))], whole)

    whole = columns(doc_id="long", form="string", text="string")
    return pieces.mapInArrow(run, whole)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document, restore it, and report digests of both texts."""
    return digests(rearranged(read(spark, root, "documents")))
