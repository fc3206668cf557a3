"""Gene pairs that are mutated together, or avoid each other, more often than chance explains."""

from __future__ import annotations

from math import comb

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from studyflow.operators.contents import served_mutations
from studyflow.session import ship_package, stored


def chance(samples: int, a: int, b: int, both: int) -> float:
    """The smaller probability of at least, and of at most, ``both`` common samples of two independent genes.

    ``a`` and ``b`` of all ``samples`` are mutated in each gene. Whole numbers are counted, so that equal
    probabilities are equal numbers, however they come about."""
    a, b = min(a, b), max(a, b)
    lowest, ways = max(0, a + b - samples), comb(samples, a)
    upwards = both - lowest > a - both  # count the side with fewer terms
    first, last = (both, a) if upwards else (lowest, both)
    term = comb(b, first) * comb(samples - b, a - first)
    here, side = term, term
    for k in range(first, last):
        term = term * (b - k) * (a - k) // ((k + 1) * (samples - b - a + k + 1))
        side += term
    here = here if upwards else term
    return min(side, ways - side + here) / ways


@F.pandas_udf(DoubleType())
def _chance(samples: pd.Series, a: pd.Series, b: pd.Series, both: pd.Series) -> pd.Series:
    return pd.Series([chance(*row) for row in zip(samples.tolist(), a.tolist(), b.tolist(), both.tolist())],
                     dtype="float64")


def corrected(counts: DataFrame, key: str) -> DataFrame:
    """``(key, p_value, q_value)``: Benjamini-Hochberg correction within each ``key``.

    ``counts`` has a ``p_value`` and how many ``pairs`` have it. Windows run over distinct p-values only."""
    levels = counts.groupBy(key, "p_value").agg(F.sum("pairs").alias("pairs"))
    rising = Window.partitionBy(key).orderBy("p_value")
    falling = Window.partitionBy(key).orderBy(F.desc("p_value"))
    share = F.col("p_value") * F.sum("pairs").over(Window.partitionBy(key)) / F.sum("pairs").over(rising)
    return levels.withColumn("_share", share).select(key, "p_value", F.min("_share").over(falling).alias("q_value"))


def gene_co_occurrence(versions: DataFrame, version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per served study and pair of its mutated genes: the samples with both, one or none, and how likely that is.

    The result has a row for every pair, also for those without a common sample. Probabilities depend on four
    counts alone, so each combination of counts is worked out once, however many pairs have it. Studies with fewer
    than two mutated genes have no rows."""
    ship_package(blobs.sparkSession)
    files, counted = served_mutations(versions, version_files, blobs)
    content = "content_hash"
    carriers = counted.select(content, "sample", F.col("gene").alias("gene_a"))
    samples = counted.groupBy(content).agg(F.count_distinct("sample").alias("samples"))
    genes = counted.groupBy(content, F.col("gene").alias("gene_a")).agg(F.count(F.lit(1)).alias("a"))
    common = (carriers.join(carriers.withColumnRenamed("gene_a", "gene_b"), [content, "sample"])
              .filter("gene_a < gene_b").groupBy(content, "gene_a", "gene_b").agg(F.count(F.lit(1)).alias("both")))
    pairs = stored(genes.join(genes.select(content, F.col("gene_a").alias("gene_b"), F.col("a").alias("b")), content)
                   .filter("gene_a < gene_b").join(common, [content, "gene_a", "gene_b"], "left")
                   .join(samples, content).fillna(0, ["both"]), "gene-pairs")
    counts = ["samples", "a", "b", "both"]
    odds = stored(pairs.groupBy(content, *counts).agg(F.count(F.lit(1)).alias("pairs"))
                  .withColumn("p_value", _chance(*counts)), "gene-pair-odds")
    rated = odds.join(corrected(odds, content), [content, "p_value"]).drop("pairs")
    return (pairs.join(rated, [content, *counts]).join(files, content)
            .select("study_id", "gene_a", "gene_b", "both", (F.col("a") - F.col("both")).alias("only_a"),
                    (F.col("b") - F.col("both")).alias("only_b"),
                    (F.col("samples") - F.col("a") - F.col("b") + F.col("both")).alias("neither"), "p_value", "q_value"))
