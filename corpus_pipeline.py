"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of tables, and
returns the next documents, with the same columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.llm import mixing, near_text, packing, personal_data, toxicity
from studyflow.llm.common import read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model learned from ``labels`` finds toxic."""
    return toxicity.without_toxic(docs, read(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_text.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's weight asks; sources weigh 5, 2, 1 in turn."""
    return mixing.mixed(docs, [5, 2, 1])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates),
          ("personal_data", redact_personal_data), ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
