"""Encoding texts as sentence pieces, and decoding them, for models of the merge type.

Such a model starts from single characters and merges the neighbours with the best score until none can be
merged. The result is the only sequence of pieces in which every two neighbours, merged anew on their own,
come out as the same two pieces. So no merging of whole texts is needed: an Aho-Corasick automaton gives the
longest piece at each place, and each is accepted if it is compatible with the piece before it. If no piece
fits, the last one is taken back, and its end is marked in a bitfield of places that lead nowhere, which are
never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from studyflow.llm.common import columns, map_texts, read
from studyflow.session import ship_package

#: The sign that stands for a space in pieces.
SPACE = "▁"


class MergeEncoder:
    """Ids of texts under the model file ``path``, equal to those of the sentencepiece library.

    Where no piece has a space after another character, nothing merges across the start of a word, so that
    words are encoded on their own and kept. Each time that
    ``most`` new ones are known, those not met since the last time are dropped.
    """

    def __init__(self, path: str, most: int = 250_000):
        from sentencepiece import SentencePieceProcessor

        self.model, self.most = SentencePieceProcessor(model_file=path), most
        size = self.model.get_piece_size()
        if any(self.model.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(self.model.id_to_piece(i)[3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        whole = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile("(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.codes: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, str | None] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` merged step by step: the best-scored pair of neighbours first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when they stand side by side; the left one may be empty."""
        found = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return found

    def shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, other than itself."""
        found = self.prefixes[piece] = next(
            (piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), None)
        return found

    def _ahead(self, text: str, at: int) -> list[str]:
        """Longest pieces, end to end from ``at`` on, in reversed order; at least one."""
        window = text[at:at + 4 * self.longest]
        found, end = [], 0
        for last, piece in self.automaton.iter_long(window):
            start = last + 1 - len(piece)
            if start > end:
                found += window[end:start]
            found.append(piece)
            end = last + 1
        found += window[end:]
        if at + len(window) < len(text):  # the last ones may go on behind the window
            short = self.longest
            while short > 0 and len(found) > 1:
                short -= len(found.pop())
        found.reverse()
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalized text; characters outside the vocabulary stand alone."""
        size, pairs, prefixes = len(text), self.pairs, self.prefixes
        ahead, last, out, at = self._ahead(text, 0), "", [], 0
        failed = None
        while at < size:
            if not ahead:
                ahead = self._ahead(text, at)
            piece = ahead.pop()
            while True:
                pair = last, piece
                if (pairs[pair] if pair in pairs else self.compatible(last, piece)) and not (
                        failed and failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1):
                    break
                ahead = None
                piece = prefixes[piece] if piece in prefixes else self.shorter(piece)
                while piece is None:  # nothing fits here: take the last piece back
                    failed = failed or bytearray(size // 8 + 1)
                    failed[at >> 3] |= 1 << (at & 7)
                    at -= len(last)
                    out.pop()
                    piece = prefixes[last] if last in prefixes else self.shorter(last)
                    last = out[-1] if out else ""
            out.append(piece)
            at += len(piece)
            last = piece
        return out

    def _code(self, piece: str) -> bytes:
        """The ids of a piece as little-endian 32-bit numbers; more than one for a character spelled in bytes."""
        if piece in self.ids:
            ids = [self.ids[piece]]
        else:
            ids = [self.bytes[b] for b in piece.encode()] if self.bytes else [self.model.unk_id()]
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without those for its start and end."""
        words = self.words.findall(self.model.normalize(text))
        for kept in (self.pairs, self.prefixes, self.codes):
            if len(kept) > self.most:
                kept.clear()
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        known, older, codes = self.known, self.older, self.codes
        for word in set(words).difference(known):
            if word in older:
                known[word] = older[word]
                continue
            pieces = self.pieces(word)
            for piece in pieces:
                if piece not in codes:
                    codes[piece] = self._code(piece)
            known[word] = b"".join([codes[piece] for piece in pieces])
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<i4")


@lru_cache(1)
def shared_encoder(path: str) -> MergeEncoder:
    """The encoder that all tasks of a Python worker use in turn, with the words it knows."""
    return MergeEncoder(path)


def encoded(docs: DataFrame, model: str, end: bool = True, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` in the struct ``row``, with ``ids``: the ids of each whole text, and the end id if ``end``.

    With ``decode``, the same workers also give ``decoded``: the text that the ids stand for.

    Null texts count as empty and have the end id alone; repeated rows are encoded each time; an empty
    table gives an empty one. ``model`` is the path of a model file that every worker can read.
    """
    def run(batches: Iterator[list[str]]) -> Iterator[list[tuple]]:
        encoder = shared_encoder(model)
        last = np.array([encoder.model.eos_id()] if end else [], dtype=np.int32)
        for texts in batches:
            ids = [np.append(encoder.encode(t), last) for t in texts]
            yield [(i, encoder.model.decode(i.tolist())) for i in ids] if decode else [(i,) for i in ids]

    return map_texts(docs, text, run, columns(ids="ints", decoded="string") if decode else columns(ids="ints"))


def decoded(rows: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``rows`` in the struct ``row``, with ``text``: what the column ``ids`` stands for.

    Start and end ids leave nothing behind. Null ids give an empty text.
    """
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model)
        for batch in batches:
            lists = batch.column(1)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [processor.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return rows.select(F.struct("*").alias("row"), F.col(ids).alias("ids")).mapInArrow(
        run, StructType([StructField("row", rows.schema), *columns(text="string").fields]))


def model_file(name: str = "piece_bpe_32k.model") -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and report digests of its ids and of the decoded text."""
    return encoded(read(spark, root, "documents").select("doc_id", "text"), model_file(), decode=True).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
