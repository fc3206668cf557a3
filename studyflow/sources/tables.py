"""Reading and writing the catalog tables as Parquet folders."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.schemas import TABLES
from studyflow.session import path_exists, together


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_tables(path: str, **tables: DataFrame) -> None:
    """Write each table to ``<path>/<name>.parquet``, all at the same time."""
    together(*(partial(rows.write.mode("errorifexists").parquet, f"{path}/{name}.parquet")
               for name, rows in tables.items()))


class Tables:
    """Lazy access to every table below one folder: ``Tables(spark, root).studies``.

    ``state`` names the folders where earlier runs wrote their next tables, the latest last. A table
    is read from the last folder that has it, else from ``root``, so that a job continues from the
    last run and unchanged tables need no copy. ``overrides`` replaces some tables by given DataFrames, such as the catalog a previous step wrote."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 state: str | list[str] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        for folder in [state] if isinstance(state, str) else state or []:
            written = [n for n in TABLES if path_exists(spark, f"{folder}/{n}.parquet")]
            if not written:
                raise FileNotFoundError(f"no tables below {folder}")
            self.overrides.update({n: read_table(spark, folder, n) for n in written if n not in (overrides or {})})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("spark", "root", "overrides"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def with_catalog(self, catalog: "Catalog") -> "Tables":
        frames = {f.name: getattr(catalog, f.name) for f in fields(catalog)}
        return Tables(self.spark, self.root, {**self.overrides, **frames})


@dataclass
class Catalog:
    """The catalog state: the tables a sync or an import reads and writes."""

    orgs: DataFrame
    studies: DataFrame
    study_versions: DataFrame
    version_files: DataFrame
    validation_runs: DataFrame
    import_runs: DataFrame
    study_access: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Catalog":
        return cls(**{f.name: read_table(spark, root, f.name) for f in fields(cls)})

    @classmethod
    def of(cls, t: Tables) -> "Catalog":
        return cls(**{f.name: getattr(t, f.name) for f in fields(cls)})

    def write(self, path: str) -> None:
        """Write every table below ``path``; the ``_CATALOG_COMPLETE`` marker is written last."""
        write_tables(path, **{f.name: getattr(self, f.name) for f in fields(self)})
        (self.orgs.sparkSession.range(0, 1, 1, 1).select(F.lit("complete").alias("state"))
         .write.mode("errorifexists").text(f"{path}/_CATALOG_COMPLETE"))
