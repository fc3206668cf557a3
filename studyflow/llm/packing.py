"""Packing tokenized documents into training sequences with bounded space.

Each partition keeps a fixed number of open windows. A document goes, uncut, to the window that it
fills best. When it fits in none, it fills up the fullest window, which is emitted, and its rest goes on.
What is left open at the end of the partitions is merged in small groups.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.common import columns, read, stored
from studyflow.session import ship_package

PIECE = columns(doc_id="long", start="long", length="long", ids_crc32="long", doc_tokens="long",
                sequence_id="long", offset="long")
#: Pieces of windows that were still open carry their ids, so that they can be merged.
OPEN = columns(**{f.name: "long" for f in PIECE}, ids="binary")

#: Texts of these characters alone can be lower-cased and split at white space before tokenizing.
SIMPLE = re.compile(r"[\x00-\x1b\x20-\x3b\x3d-\xa9\xab-\xb4\xb6-\xb9\xbb-\xff]*")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Letters and the ASCII punctuation after them, which never share a token. (Other signs can change the letter before.)
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:;=-@\[-^`{-~]*)")


class WordTokenizer:
    """Ids of whole texts, from a cache of the ids of their words.

    For tokenizers that lower-case, drop white space and never join words or a word and the
    punctuation after it: a text's ids are then those of its words in turn. ``most`` bounds the cache,
    which is emptied when full.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most, self.cache = Tokenizer.from_file(path), most, {}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.ends = {"": b""}

    def _ids(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _plain(self, word: str, end: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.letters))
        if end not in self.ends:
            self.ends[end] = self._ids(end)
        return b"".join([t.id.to_bytes(4, "little") for t in tokens]) + self.ends[end]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        parts = [t.lower().split() if SIMPLE.fullmatch(t) else WORDS.findall(t) for t in texts]
        if len(self.cache) > self.most:
            self.cache.clear()
        for word in set(chain.from_iterable(parts)).difference(self.cache):
            plain = PLAIN.fullmatch(word)
            self.cache[word] = self._plain(*plain.groups()) if plain else self._ids(word)
        for words in parts:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, words)), dtype="<u4")


class Packer:
    """Open windows of one partition. ``emit`` gets each full window as a list of pieces.

    A piece is (document, start, document's tokens, ids).
    """

    def __init__(self, size: int, most_open: int, emit: Callable[[list], None]):
        self.size, self.most_open, self.emit = size, most_open, emit
        self.open: list[tuple[int, int]] = []  # (free, number of the window), sorted
        self.windows: dict[int, list] = {}
        self.made = 0

    def add(self, document: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        total = len(ids) if total is None else total
        while len(ids):
            at = bisect_left(self.open, (min(len(ids), self.size), -1))
            if at == len(self.open):  # fits in no open window
                if len(self.open) < self.most_open or len(ids) >= self.size:
                    self.made += 1
                    self.windows[self.made] = []
                    insort(self.open, (self.size, self.made))
                    continue
                at = 0  # the fullest
            free, window = self.open.pop(at)
            piece, ids = ids[:free], ids[free:]
            self.windows[window].append((document, start, total, piece))
            start += len(piece)
            if free > len(piece):
                insort(self.open, (free - len(piece), window))
            else:
                self.emit(self.windows.pop(window))

    def rest(self) -> list:
        """Pieces of the windows still open."""
        return [piece for _, window in self.open for piece in self.windows[window]]


def _rows(window: list, number: int) -> Iterator[tuple]:
    offset = 0
    for document, start, total, ids in window:
        yield document, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset
        offset += len(ids)


def _batch(rows: list[tuple], schema) -> pa.RecordBatch:
    made = zip(*rows) if rows else [()] * len(schema)
    types = [pa.binary() if f.name == "ids" else pa.int64() for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(made, types)], schema.names)


def _powers(pieces: list, size: int) -> Iterator[list]:
    """``pieces`` cut into windows whose sizes are falling powers of two, which need no padding."""
    left = sum(len(ids) for *_, ids in pieces)
    while left:
        window, room = [], min(size, 1 << (left.bit_length() - 1))
        left -= room
        while room:
            document, start, total, ids = pieces.pop(0)
            if len(ids) > room:
                pieces.insert(0, (document, start + room, total, ids[room:]))
            window.append((document, start, total, ids[:room]))
            room -= len(window[-1][3])
        yield window


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, most_open: int = 64, end: int = 1, fan_in: int = 256,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack every document, with the id ``end`` after it, into sequences of at most ``size`` tokens.

    Returns one row per piece: doc_id, start and length (in its document's ids), ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in its sequence). Each id lies in
    exactly one piece. Sequences are full, or a power of two long: at most one short run of those for
    about ``fan_in`` sequences that the partitions left open. Null texts count as empty and consist of ``end`` alone; repeated rows
    are packed each time.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    ship_package(docs.sparkSession)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, done, number = WordTokenizer(tokenizer), [], TaskContext.get().partitionId() << 34

        def emit(window: list) -> None:
            nonlocal number
            done.extend((*row, None) for row in _rows(window, number))
            number += 1

        packer = Packer(size, most_open, emit)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(keys), 256):
                for key, ids in zip(keys[i:i + 256], words.encode([t or "" for t in texts[i:i + 256]])):
                    packer.add(key, np.append(ids, np.array([end], dtype="<u4")))
            yield _batch(done, OPEN)
            done.clear()
        # Windows left open are filled up from each other; less than one stays for the merge.
        last = Packer(size, 1, emit)
        for document, start, total, ids in packer.rest():
            last.add(document, ids, start, total)
        yield _batch(done + [(document, start, len(ids), None, total, None, None, ids.tobytes())
                             for document, start, total, ids in last.rest()], OPEN)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, number = [], (TaskContext.get().partitionId() << 34) + (1 << 33)

        def emit(window: list) -> None:
            nonlocal number
            done.extend(_rows(window, number))
            number += 1

        packer = Packer(size, 1, emit)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], np.frombuffer(row["ids"], dtype="<u4"), row["start"], row["doc_tokens"])
            yield _batch(done, PIECE)
            done.clear()
        for window in _powers(packer.rest(), size):
            emit(window)
        yield _batch(done, PIECE)

    rows = stored(docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
                  .mapInArrow(first, OPEN), "packed")
    left = rows.where(F.col("ids").isNotNull())
    groups = max(1, (left.agg(F.sum("length")).first()[0] or 0) // (fan_in * size))
    return rows.where(F.col("ids").isNull()).drop("ids").unionByName(
        left.repartition(groups).mapInArrow(merge, PIECE))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return pack(read(spark, root, "documents"), tokenizer_file())
