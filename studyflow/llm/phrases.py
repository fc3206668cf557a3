"""Collocations: phrases whose words stand together far more often than chance explains.

The texts are turned into numbers once, shard by shard. Words are counted first, then pairs, then phrases of up to
four words, up to eight and so on. Each time, only places are looked at where all shorter phrases are frequent.
Frequent phrases are numbered, so that two numbers tell a phrase of up to twice as many words exactly: that of the
phrase it begins with and that of the one it ends with. Shards report these pairs of numbers with their counts, and
each frequent phrase is spelled out once, after its counts have been added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.common import columns, read, stored
from studyflow.session import run_folder, ship_package

#: Lower-cases A-Z; phrases end at any of ``.,;:!?`` and line breaks, here all written as full stops.
LETTERS = bytes(ord(".") if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
STOP = b"."
#: Bytes of text that are split into words at once.
CHUNK = 1 << 22
#: Places whose phrases are counted at once.
PLACES = 1 << 22
#: Bytes of text whose phrases make up about one bucket.
BUCKET = 1 << 24

NUMBERED = columns(lang="string", words="binary", counts="binary", places="binary")
WORDS = columns(lang="string", bucket="long", words="binary", counts="binary")
WORD_COUNTS = columns(lang="string", phrase="string", n="long")
KEYS = columns(size="int", bucket="long", keys="binary", counts="binary")
KEY_COUNTS = columns(size="int", key="long", n="long")
COUNTED = columns(lang="string", phrase="string", size="int", n="long")


class Vocabulary(dict):
    """Numbers for words, in the order in which they are first asked for; 0 ends a phrase."""

    def __init__(self) -> None:
        super().__init__({STOP: 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Shard:
    """The words of some texts as numbers, by language."""

    def __init__(self) -> None:
        self.size, self.words = 0, {}

    def add(self, lang: str, texts: list[bytes]) -> None:
        joined = STOP.join(texts)
        words = joined.translate(LETTERS).replace(STOP, b" . ").split()
        vocabulary, places = self.words.setdefault(lang, (Vocabulary(), []))
        numbers = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        places.append(np.append(numbers, np.int32(0)))
        self.size += sum(map(len, texts))

    def rows(self) -> Iterator[pa.RecordBatch]:
        """For each language its words, their counts and the words' numbers by place. In place of the end of a phrase,
        which has number 0, stands the empty word with the number of all words. No texts can be added then."""
        for lang in list(self.words):
            vocabulary, parts = self.words.pop(lang)  # which frees the memory
            places = np.concatenate(parts)
            counts = np.bincount(places, minlength=len(vocabulary))
            counts[0] = len(places) - counts[0]
            yield _batch(NUMBERED, [lang], [b" ".join([b"", *list(vocabulary)[1:]])], [counts.astype(np.uint32).tobytes()],
                         [places.tobytes()])


def _batch(schema, *values) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_type

    return pa.RecordBatch.from_arrays([pa.array(v, to_arrow_type(f.dataType)) for v, f in zip(values, schema)],
                                      schema.names)


def _shards(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[Shard]:
    """The texts of a task in shards of about ``most_bytes``."""
    shard = Shard()
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        size = 0
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > CHUNK:
                for each in held.items():
                    shard.add(*each)
                held, size = {}, 0
                if shard.size > most_bytes:
                    yield shard
                    shard = Shard()
        for each in held.items():
            shard.add(*each)
    yield shard


def _spans(buckets: np.ndarray) -> list[tuple[int, int, int]]:
    """Each of the sorted ``buckets`` with its begin and end."""
    bucket, begin = np.unique(buckets, return_index=True)
    return list(zip(bucket.tolist(), begin.tolist(), [*begin[1:].tolist(), len(buckets)]))


def _spread(keys: np.ndarray, bits: int) -> np.ndarray:
    """A number of ``bits`` bits for each key, spread evenly."""
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _longer(number: np.ndarray, size: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases that are longer than ``size`` words, up to twice as long: their length, places and keys.

    ``number`` has, for each place, the number of the frequent phrase of ``size`` words that starts there, else -1."""
    place = np.flatnonzero(number >= 0)
    for longer in range(size + 1, min(2 * size, longest) + 1):
        place = place[number[place + (longer - size)] >= 0]
        yield longer, place, number[place] << 32 | number[place + (longer - size)]


class Frequent:
    """The frequent words, and the sorted keys of the frequent phrases of two, four, eight ... words."""

    def __init__(self, langs: list[str], words: pa.Array, filter_bits: int) -> None:
        self.langs, self.words, self.filter_bits = np.array(langs, dtype=object), words, filter_bits
        self.keys: dict[int, np.ndarray] = {}
        self.filter = np.zeros(-(-(1 << filter_bits) // 8), dtype=np.uint8)

    def add(self, size: int, keys: np.ndarray) -> None:
        """Keys are first looked up in 2 to the power of ``filter_bits`` bits, which spares most searches."""
        self.keys[size] = np.sort(keys)
        bits = np.unique(_spread(keys, self.filter_bits))
        np.bitwise_or.at(self.filter, bits >> 3, (1 << (bits & 7)).astype(np.uint8))

    def numbers(self, lang: str, words: bytes, places: bytes, size: int) -> np.ndarray:
        """For each place, the number of the frequent phrase of ``size`` words that starts there, else -1."""
        own = np.flatnonzero(self.langs == lang)
        among = pc.index_in(pa.array(words.split(b" "), pa.binary()), value_set=self.words.take(pa.array(own)))
        among = among.fill_null(-1).to_numpy()
        number = np.where(among >= 0, np.append(own, -1)[among], -1)[np.frombuffer(places, np.int32)]
        for known in self.keys:
            if known > size:
                break
            *_, (_, place, keys) = _longer(number, known // 2, known)
            bits = _spread(keys, self.filter_bits)
            maybe = (self.filter[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
            place, keys = place[maybe], keys[maybe]
            at = np.searchsorted(self.keys[known], keys)
            found = np.append(self.keys[known], -1)[at] == keys
            number = np.full(len(number), -1)
            number[place[found]] = at[found]
        return number

    def spelled(self, size: int, keys: np.ndarray) -> np.ndarray:
        """The numbers of the words of phrases of ``size`` words, one row for each key."""
        half = 1 << (size - 1).bit_length() - 1
        parts = keys >> 32, keys & 0xFFFFFFFF
        if half == 1:
            return np.column_stack(parts)
        first, last = (self.spelled(half, self.keys[half][part]) for part in parts)
        return np.hstack([first, last[:, 2 * half - size:]])


def _word_counts(numbered: DataFrame, minimum: int, bits: int) -> DataFrame:
    """(lang, phrase, n) of the frequent words of each language, and of the empty word."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                lang, words, counts = (value.as_py() for value in row)
                words, counts = words.split(b" "), np.frombuffer(counts, np.uint32)
                bucket = np.fromiter(map(crc32, words), np.int64, len(words)) & ((1 << bits) - 1)
                order = np.argsort(bucket, kind="stable")
                words, counts, spans = np.array(words, dtype=object)[order], counts[order], _spans(bucket[order])
                yield _batch(WORDS, [lang] * len(spans), [b for b, _, _ in spans],
                             [b" ".join(words[i:j]) for _, i, j in spans], [counts[i:j].tobytes() for _, i, j in spans])

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        words = pa.array(b" ".join(table["words"].to_pylist()).split(b" "), pa.binary())
        sums = pa.table({"word": words, "n": _joined(table, "counts", np.uint32).astype(np.int64)}).group_by(
            "word", use_threads=False).aggregate([("n", "sum")])
        sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], minimum), pc.equal(sums["word"], b"")))
        return pa.table([pa.array([key[0].as_py()] * len(sums), pa.string()), sums["word"].cast(pa.string()), sums["n_sum"]],
                        names=WORD_COUNTS.names)

    return (numbered.select("lang", "words", "counts").mapInArrow(deal, WORDS)
            .groupBy("lang", "bucket").applyInArrow(add_up, WORD_COUNTS))


def _key_counts(numbered: DataFrame, frequent: Frequent, size: int, longest: int, minimum: int, bits: int) -> DataFrame:
    """(size, key, n) of the frequent phrases of more than ``size`` words, up to twice as many."""
    known = numbered.sparkSession.sparkContext.broadcast(frequent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                number = known.value.numbers(*(value.as_py() for value in row), size)
                for longer, _, all_keys in _longer(number, size, longest):
                    for i in range(0, len(all_keys), PLACES):
                        keys, counts = np.unique(all_keys[i:i + PLACES], return_counts=True)
                        bucket = _spread(keys, bits)
                        order = np.argsort(bucket, kind="stable")
                        keys, counts, spans = keys[order], counts[order].astype(np.uint32), _spans(bucket[order])
                        yield _batch(KEYS, [longer] * len(spans), [b for b, _, _ in spans],
                                     *([part[i:j].tobytes() for _, i, j in spans] for part in (keys, counts)))

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _joined(table, "keys", np.int64), _joined(table, "counts", np.uint32)
        order = np.argsort(keys)
        keys = keys[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.add.reduceat(counts[order].astype(np.int64), begin)
        enough = n >= minimum
        return pa.table([pa.array(np.full(enough.sum(), key[0].as_py(), np.int32)), keys[begin][enough], n[enough]],
                        names=KEY_COUNTS.names)

    return (numbered.select("lang", "words", "places").mapInArrow(deal, KEYS)
            .groupBy("size", "bucket").applyInArrow(add_up, KEY_COUNTS))


def frequent_phrases(docs: DataFrame, minimum: int, longest: int = 5, shard_bytes: int = 1 << 24, filter_bits: int = 27,
                     text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, size, n) of all phrases of up to ``longest`` words that occur ``minimum`` times in a language.

    The phrase of no words stands for the number of all words. Shards have about ``shard_bytes`` of text, which bounds a
    task's memory. Tasks also hold the frequent words and 8 bytes for each frequent phrase of two, four, eight ... words,
    and 2 to the power of ``filter_bits`` bits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    source = source.coalesce(max(spark.sparkContext.defaultParallelism, -(-total // shard_bytes)))
    bits = max((total // BUCKET).bit_length(), 4)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_bytes):
            yield from shard.rows()

    path = run_folder(spark, "numbered")
    # The rows are large: with one to a page, fewer of them are held in memory.
    source.mapInArrow(number, NUMBERED).write.option("parquet.page.row.count.limit", 1).parquet(path)
    numbered = spark.read.schema(NUMBERED).parquet(path)
    words = stored(_word_counts(numbered, minimum, bits), "words")
    spelled = words.where("phrase != ''").select("lang", "phrase").toArrow()
    frequent = Frequent(spelled["lang"].to_pylist(), spelled["phrase"].combine_chunks().cast(pa.binary()), filter_bits)
    counted = words.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(1).alias("size"), "n")

    found, size = [], 1
    while size < longest:
        found.append(stored(_key_counts(numbered, frequent, size, longest, minimum, bits), "keys"))
        size *= 2
        if size < longest:
            frequent.add(size, found[-1].where(F.col("size") == size).select("key").toArrow()["key"].to_numpy())
    known = spark.sparkContext.broadcast(frequent)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, n = (column.to_numpy() for column in batch.columns)
            for size in np.unique(sizes).tolist():
                numbers = known.value.spelled(size, keys[sizes == size])
                parts = [known.value.words.take(pa.array(column)).cast(pa.string()) for column in numbers.T]
                yield _batch(COUNTED, known.value.langs[numbers[:, 0]], pc.binary_join_element_wise(*parts, " "),
                             np.full(len(numbers), size), n[sizes == size])

    for keys in found:
        counted = counted.unionByName(keys.mapInArrow(spell, COUNTED))
    return counted


def _without(phrase: str, first: bool) -> Column:
    """A phrase without its first or its last word."""
    return F.expr(f"substring({phrase}, instr({phrase}, ' ') + 1)" if first
                  else f"substring_index({phrase}, ' ', size - 1)")


def _ranked(rows: DataFrame, most: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)


def collocations(docs: DataFrame, minimum: int = 100, longest: int = 5, most: int = 2000, share: int = 100,
                 text: str = "text", lang: str = "lang", **mining: int) -> DataFrame:
    """The ``most`` best collocations of each language.

    A phrase of two to ``longest`` words that occurs at least ``minimum`` times (``a``) is cut in two where that speaks
    least for it: with ``l`` and ``r`` occurrences of the parts among ``n`` words, its score is 1000 * a * n / (l * r),
    rounded down. A phrase is left out if a longer one around it has at least ``share`` percent of its occurrences.
    Returns lang, rank, phrase, a, l, r, n and score.

    Null texts count as empty, a null language as ``und``, repeated rows each time. An empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, minimum, longest, text=text, lang=lang, **mining), "phrases")
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    # If any longer phrase has so many of the occurrences, one that is longer by one word has, too.
    around = (found.where("size > 2").select("lang", F.explode(F.array(_without("phrase", True), _without("phrase", False)))
                                             .alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    found = found.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share)).drop("longer")

    parts = counts.where(F.col("size").between(1, longest - 1)).select("lang", "phrase", "n")
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right", F.expr("substring(phrase, length(left) + 2)")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    totals = counts.where("size = 0").select("lang", "n")
    score = F.expr("1000 * cast(a AS decimal(18, 0)) * cast(n AS decimal(16, 0))"
                   " div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    scored = (cuts.join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # A language's phrases are first thinned out in parts, so that no task sorts all of them.
    best = _ranked(scored.withColumn("part", F.xxhash64("phrase") % 64), most, "lang", "part")
    return _ranked(best, most, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best collocations of each language, among phrases that occur 100 times."""
    return collocations(read(spark, root, "documents"))
