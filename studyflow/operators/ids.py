"""Distributed row numbering: global ordinals and ids that rank above existing ones.

A window without a partition key moves every row into one task. Instead rows are
range-partitioned on the order, numbered inside each partition, and shifted by the row
counts of all earlier partitions. Only one row per partition reaches the offset step,
so the work stays parallel however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyflow.session import stored


def ordinal(df: DataFrame, order: list[Column], name: str = "position",
            start: int = 1) -> DataFrame:
    """Add ``name``: the 1-based (or ``start``-based) position of each row in ``order``.

    ``order`` must be a total order for the numbering to repeat across runs.
    """
    # Adaptive execution sets the number of partitions by the size of the rows.
    numbered = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_part", F.spark_partition_id())
                      .withColumn("_row", F.monotonically_increasing_id()), "positions")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per partition: the cumulative count is over a bounded, tiny table.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + F.lit(start)).cast("bigint"))
            .drop("_part", "_row", "_offset", "_first", "_n"))


def max_id(existing: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: the largest existing id, 0 for an empty table."""
    return existing.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def assign_ids(new_rows: DataFrame, existing: DataFrame, order: list[Column],
               id_col: str = "id", existing_id: str = "id") -> DataFrame:
    """Give each new row an id above every id in ``existing``, numbered in ``order``.

    The same inputs always give the same ids, so a later run ranks as newer and a rerun
    of the same run assigns nothing different.
    """
    numbered = ordinal(new_rows, order, name="_ordinal")
    return (numbered.withColumn(id_col, max_id(existing, existing_id) + F.col("_ordinal"))
            .drop("_ordinal"))
