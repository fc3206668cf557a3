"""The sign-up roster: a sheet exported as CSV, read in sheet order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyflow.operators.ids import ordinal


def read_roster(spark: SparkSession, path: str, header_map: dict[str, str] | None = None,
                first_row: int = 2) -> DataFrame:
    """Read a roster CSV with every column as text and a ``row_no`` in sheet order.

    Values keep their case, spaces, quotes and line breaks; empty ones are empty text.

    ``header_map`` renames sheet headers to column names (for example
    ``{"Approved in portal": "approved_in_portal"}``). Sheet order decides which row of a
    repeated email wins, so ``row_no`` is fixed at read time: file order is kept by the
    read's partition and row positions, then numbered from ``first_row`` (the row below
    the header). The file is read as one unsplit input so positions follow the sheet."""
    raw = (spark.read.option("header", True).option("multiLine", True).option("inferSchema", False)
           .option("escape", '"').option("nullValue", "\0")
           .csv(path)).na.fill("")
    names = [(header_map or {}).get(c, c) for c in raw.columns]
    typed = raw.select(*[F.col(f"`{c}`").cast(T.StringType()).alias(n) for c, n in zip(raw.columns, names)])
    positioned = typed.withColumn("_position", F.monotonically_increasing_id())
    numbered = ordinal(positioned, [F.col("_position")], "row_no", start=first_row)
    return numbered.select("row_no", *names)


def write_roster(roster: DataFrame, path: str, header_map: dict[str, str] | None = None) -> None:
    """Write the sheet back as CSV in row order, with its original headers."""
    back = {v: k for k, v in (header_map or {}).items()}
    cols = [F.col(c).alias(back.get(c, c)) for c in roster.columns if c != "row_no"]
    roster.orderBy("row_no").select(*cols).coalesce(1).write.mode("errorifexists").option("header", True) \
        .option("escape", '"').csv(path)
