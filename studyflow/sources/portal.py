"""Portal tables: users, authorities and portal studies, over JDBC or as Parquet.

Spark's JDBC writer only appends or overwrites, so inserts are appended to the live table
and updates or revocations are written to a staging table for the database to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.schemas import AUTHORITIES, CANCER_STUDY, PORTAL_USERS

PORTAL_SCHEMAS = {"users": PORTAL_USERS, "authorities": AUTHORITIES, "cancer_study": CANCER_STUDY}


def read_portal_table(spark: SparkSession, location: str, table: str, options: dict | None = None) -> DataFrame:
    """Read ``table`` from a JDBC URL (``jdbc:...``) or from ``<location>/<table>.parquet``."""
    if location.startswith("jdbc:"):
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", table)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        df = reader.load()
        schema = PORTAL_SCHEMAS.get(table)
        return df.select(*[c for c in schema.fieldNames() if c in df.columns]) if schema else df
    schema = PORTAL_SCHEMAS.get(table)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{location.rstrip('/')}/{table}.parquet")


def write_portal_changes(inserts: DataFrame, staged: DataFrame | None, location: str, table: str,
                         options: dict | None = None) -> None:
    """Append ``inserts`` to ``table``; write ``staged`` changes to ``<table>_staging``.

    With a Parquet location both go to new folders beside the table
    (``<table>_inserts.parquet`` and ``<table>_staging.parquet``)."""
    if location.startswith("jdbc:"):
        def target(name: str):
            return lambda df: _jdbc(df, location, name, options)
        target(table)(inserts)
        if staged is not None:
            target(f"{table}_staging")(staged)
        return
    inserts.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/{table}_inserts.parquet")
    if staged is not None:
        staged.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/{table}_staging.parquet")


def _jdbc(df: DataFrame, url: str, table: str, options: dict | None) -> None:
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
