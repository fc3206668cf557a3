"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "studyflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    UTC session time (epoch seconds and month buckets are UTC), adaptive execution with
    partition coalescing and skew-join splitting, Arrow for the few pandas steps, and
    Spark's cleaner removing reliable checkpoints once nothing references them (long-running
    streaming jobs checkpoint every micro-batch).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only in local
    mode, and only when it is unset, a private folder is created and registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="studyflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Each run writes below its own folder, so a rerun never overwrites an earlier result.
    """
    return f"{checkpoint_root(spark)}/studyflow/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back.

    Cuts the lineage, also for lost executors, and computes ``df`` once, where a checkpoint
    computes it twice."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(*actions: Callable) -> list:
    """What the ``actions`` return. They run at the same time, so that small jobs do not wait for one another."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        return [done.result() for done in [pool.submit(inherit(a)) for a in actions]]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system Spark resolves it to."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """Sub-folders of ``base`` whose write committed (they hold ``_SUCCESS``), sorted by name.

    Only folder names are listed on the driver, never data."""
    fs, hpath = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    names = sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())
    return [n for n in names if path_exists(spark, f"{n}/_SUCCESS")]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Operators with a pandas step pickle functions by module reference. When workers
    cannot import the package from their own path (a cluster without it installed),
    the package is zipped into the shared folder and added with ``addPyFile``.
    """
    import hashlib
    import io
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    data = buffer.getvalue()
    target = f"{checkpoint_root(spark)}/studyflow-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    if not path_exists(spark, target):
        fs, hpath = _fs(spark, target)
        stream = fs.create(hpath, True)
        stream.write(bytearray(data))
        stream.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
