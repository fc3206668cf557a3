"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType)

from studyflow.session import run_folder, ship_package

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

TYPES = {"long": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
         "binary": BinaryType(), "longs": ArrayType(LongType()), "ints": ArrayType(IntegerType()),
         "floats": ArrayType(FloatType()), "strings": ArrayType(StringType())}


def columns(**types: str) -> StructType:
    """A schema by name and type; unlike a DDL string it can be made without a session, as in workers."""
    return StructType([StructField(name, TYPES[kind]) for name, kind in types.items()])


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, with the columns it has."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps read the files, also after an executor is lost, and an
    expensive step does not run again for each of its uses.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def map_texts(docs: DataFrame, text: str, function: Callable[[Iterator[list[str]]], Iterator[list[tuple]]],
              fields: StructType) -> DataFrame:
    """Run ``function`` over the texts of ``docs``, batch by batch, in Python workers.

    ``function`` gets an iterator of text lists (null texts are empty strings) and yields, for each
    list, one tuple of ``fields`` per text. The result has all input columns in the struct ``row``,
    whatever their names, beside ``fields``.
    """
    ship_package(docs.sparkSession)
    schema = StructType([StructField("row", docs.schema), *fields.fields])
    names = fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.Array] = []

        def texts() -> Iterator[list[str]]:
            for batch in batches:
                kept.append(batch.column(0))
                yield [t or "" for t in batch.column(1).to_pylist()]

        for rows in function(texts()):
            columns = list(zip(*rows)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [kept.pop(), *(pa.array(c, type=t) for c, t in zip(columns, types))], ["row", *names])

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in fields]
    return docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(run, schema)
