"""Analyses across listing snapshots: file changes, availability runs, content churn,
storage savings, shared contents, late pages and path conflicts.

Comparisons between consecutive snapshots read each file's states in order, after one shuffle
by path, so every file is compared independently and no study is ever gathered into one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyflow.operators.fingerprints import fingerprints
from studyflow.session import ship_package
from studyflow.sources.listing import FILE_KEYS, newest, study_rows

STUDY = ["org_name", "study_name"]
PATH = ["org_name", "study_name", "file_path"]


def file_states(raw: DataFrame) -> DataFrame:
    """Per (snapshot, org, study, path): sorted distinct hashes, the greatest hash and
    the greatest modified time, with all snapshots of a path in one partition."""
    rows = study_rows(raw).select(*FILE_KEYS, "content_hash", "server_modified")
    return (rows.repartition(*PATH).groupBy(*FILE_KEYS)
            .agg(F.array_sort(F.collect_set("content_hash")).alias("hashes"),
                 F.max("content_hash").alias("top_hash"),
                 F.max("server_modified").alias("modified")))


def paired_states(raw: DataFrame) -> DataFrame:
    """Each file's state at snapshot k beside its state at k-1; either may be missing.

    Each file's snapshots are read in order within one shuffle by path. A file that is not listed in
    the next snapshot adds a row there without a present state."""
    state = ["hashes", "top_hash", "modified"]
    before = ["prev_hashes", "prev_top", "prev_modified"]
    states = file_states(raw)
    in_order = Window.partitionBy(*PATH).orderBy("snapshot_id")
    k = F.col("snapshot_id")
    follows = F.lag("snapshot_id").over(in_order) == k - 1
    marked = states.select("*", *[F.when(follows, F.lag(c).over(in_order)).alias(p) for c, p in zip(state, before)],
                           F.coalesce(F.lead("snapshot_id").over(in_order) == k + 1, F.lit(False)).alias("_stays"))
    nothing = [F.lit(None).cast(states.schema[c].dataType).alias(c) for c in state]
    gone = F.struct((k + 1).alias("snapshot_id"), *nothing, *[F.col(c).alias(p) for c, p in zip(state, before)])
    rows = F.explode(F.when(F.col("_stays"), F.array(F.struct("snapshot_id", *state, *before)))
                     .otherwise(F.array(F.struct("snapshot_id", *state, *before), gone)))
    return (marked.select(*PATH, rows.alias("r")).select("r.*", *PATH)
            .filter(F.col("snapshot_id") <= raw.select(F.max("snapshot_id")).scalar()))


def snapshot_changes(raw: DataFrame) -> DataFrame:
    lo = raw.select(F.min("snapshot_id")).scalar()
    pairs = paired_states(raw).filter(F.col("snapshot_id") > lo)
    cur, prev = F.col("hashes").isNotNull(), F.col("prev_hashes").isNotNull()
    same = F.col("hashes") == F.col("prev_hashes")
    return (pairs.groupBy("snapshot_id", *STUDY)
            .agg(F.count(F.when(cur & ~prev, 1)).alias("added"),
                 F.count(F.when(prev & ~cur, 1)).alias("removed"),
                 F.count(F.when(cur & prev & ~same, 1)).alias("changed"),
                 F.count(F.when(cur & prev & same, 1)).alias("unchanged")))


def file_change_log(raw: DataFrame) -> DataFrame:
    pairs = paired_states(raw)
    cur, prev = F.col("hashes").isNotNull(), F.col("prev_hashes").isNotNull()
    event = (F.when(cur & ~prev, "added").when(prev & ~cur, "removed")
             .when(F.col("hashes") != F.col("prev_hashes"), "changed"))
    return (pairs.withColumn("event", event).filter(F.col("event").isNotNull())
            .select("snapshot_id", *PATH, "event", F.col("prev_top").alias("old_hash"),
                    F.col("top_hash").alias("new_hash")))


def modified_only_changes(raw: DataFrame) -> DataFrame:
    pairs = paired_states(raw)
    return (pairs.filter((F.col("hashes") == F.col("prev_hashes"))
                         & (F.col("modified") != F.col("prev_modified")))
            .select("snapshot_id", *PATH, F.col("prev_modified").alias("old_modified"),
                    F.col("modified").alias("new_modified")))


def availability_timeline(raw: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots in which each study folder is listed.

    Gaps and islands: within a study, snapshot id minus its rank is constant along a run.
    A study has at most one row per snapshot here, so each window is small."""
    listed = study_rows(raw).select("snapshot_id", *STUDY).distinct()
    by_study = Window.partitionBy(*STUDY).orderBy("snapshot_id")
    runs = (listed.withColumn("_run", F.col("snapshot_id") - F.row_number().over(by_study))
            .groupBy(*STUDY, "_run")
            .agg(F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot")))
    first_run = F.min("first_snapshot").over(Window.partitionBy(*STUDY))
    return runs.select(*STUDY, "first_snapshot", "last_snapshot",
                       (F.col("last_snapshot") - F.col("first_snapshot") + 1).alias("snapshots"),
                       (F.col("first_snapshot") > first_run).alias("returned"))


def snapshot_fingerprints(raw: DataFrame) -> DataFrame:
    """Fingerprint of every (snapshot, org, study) over its versioned files."""
    files = study_rows(raw).select("snapshot_id", *STUDY, "file_path", "content_hash")
    return fingerprints(files, ["snapshot_id", *STUDY])


def version_churn(raw: DataFrame) -> DataFrame:
    fp = snapshot_fingerprints(raw)
    by_study = Window.partitionBy(*STUDY).orderBy("snapshot_id")
    first_seen = F.min("snapshot_id").over(Window.partitionBy(*STUDY, "fingerprint"))
    marked = (fp.withColumn("_prev", F.lag("fingerprint").over(by_study))
              .withColumn("_first_seen", first_seen)
              .withColumn("_change", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("fingerprint"))))
    return (marked.groupBy(*STUDY)
            .agg(F.count(F.lit(1)).alias("snapshots_listed"),
                 F.count_distinct("fingerprint").alias("fingerprints"),
                 F.count(F.when(F.col("_change"), 1)).alias("changes"),
                 F.count(F.when(F.col("_change") & (F.col("_first_seen") < F.col("snapshot_id")), 1))
                 .alias("reverts")))


def storage_dedup_report(raw: DataFrame) -> DataFrame:
    rows = study_rows(newest(raw))
    pairs = rows.groupBy("org_name", "remote_path", "content_hash").agg(F.max("size_bytes").alias("size"))
    per_org_files = pairs.groupBy("org_name").agg(F.count(F.lit(1)).alias("files"),
                                                  F.sum("size").alias("listed_bytes"))
    org_hash = pairs.groupBy("org_name", "content_hash").agg(F.max("size").alias("size"))
    spread = org_hash.groupBy("content_hash").agg(F.count(F.lit(1)).alias("_orgs"))
    per_org_hash = (org_hash.join(spread, "content_hash")
                    .groupBy("org_name")
                    .agg(F.count(F.lit(1)).alias("distinct_hashes"), F.sum("size").alias("distinct_bytes"),
                         F.count(F.when(F.col("_orgs") >= 2, 1)).alias("shared_hashes")))
    return (per_org_files.join(per_org_hash, "org_name")
            .select("org_name", "files", F.col("listed_bytes").cast("bigint"), "distinct_hashes",
                    F.col("distinct_bytes").cast("bigint"), "shared_hashes"))


def shared_content(raw: DataFrame) -> DataFrame:
    """Contents of the newest listing carried by two or more study folders.

    A remote path belongs to exactly one study, so distinct paths per hash are the sum of
    the per-study distinct paths and one pre-aggregation per (hash, study) serves all."""
    rows = study_rows(newest(raw))
    per_study = (rows.groupBy("content_hash", *STUDY)
                 .agg(F.max("size_bytes").alias("_size"), F.min("remote_path").alias("_example"),
                      F.count_distinct("remote_path").alias("_paths")))
    return (per_study.groupBy("content_hash")
            .agg(F.count(F.lit(1)).alias("studies"), F.count_distinct("org_name").alias("orgs"),
                 F.sum("_paths").cast("bigint").alias("paths"), F.max("_size").alias("size_bytes"),
                 F.min("_example").alias("example_path"))
            .filter(F.col("studies") >= 2))


def late_listing_rows(raw: DataFrame) -> DataFrame:
    """Per snapshot: rows, rows listed at or after the next snapshot's start, and the
    largest such delay in whole seconds. The start table has one row per snapshot."""
    starts = raw.groupBy("snapshot_id").agg(F.min("listed_at").alias("_start"))
    nxt = starts.select((F.col("snapshot_id") - 1).alias("snapshot_id"), F.col("_start").alias("_next"))
    late = F.col("_next").isNotNull() & (F.col("listed_at") >= F.col("_next"))
    delay = F.floor((F.unix_micros("listed_at") - F.unix_micros("_next")) / F.lit(1000000)).cast("bigint")
    return (raw.select("snapshot_id", "listed_at").join(F.broadcast(nxt), "snapshot_id", "left")
            .groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
                 F.max(F.when(late, delay)).alias("max_delay_seconds")))


def top_studies_by_files(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` study folders of the newest listing with the most distinct paths.

    The limit is the report itself: Spark keeps a top-k per partition and merges them."""
    per_path = (study_rows(newest(raw)).groupBy(*PATH).agg(F.max("size_bytes").alias("_size")))
    per_study = per_path.groupBy(*STUDY).agg(F.count(F.lit(1)).alias("files"),
                                             F.sum("_size").cast("bigint").alias("bytes"))
    order = [F.col("files").desc(), F.col("org_name"), F.col("study_name")]
    top = per_study.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *STUDY, "files", "bytes")


def path_hash_conflicts(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("snapshot_id", "remote_path")
            .agg(F.array_sort(F.collect_set("content_hash")).alias("hashes"),
                 F.max("server_modified").alias("latest_modified"))
            .filter(F.size("hashes") >= 2))


@F.pandas_udf(T.StructType([T.StructField("nfc", T.StringType()), T.StructField("lowered", T.StringType()),
                            T.StructField("folded", T.StringType())]))
def _fold(paths: pd.Series) -> pd.DataFrame:
    nfc = paths.map(lambda p: unicodedata.normalize("NFC", p))
    return pd.DataFrame({"nfc": nfc, "lowered": paths.str.lower(), "folded": nfc.str.lower()})


def case_conflicting_paths(raw: DataFrame) -> DataFrame:
    """Paths of one snapshot equal after NFC normalisation and lower-casing.

    ASCII paths fold in the JVM (NFC leaves them unchanged); only paths holding other
    characters go through the Arrow-batched Python normaliser."""
    ship_package(raw.sparkSession)
    paths = raw.select("snapshot_id", "remote_path").distinct()
    ascii_only = F.col("remote_path").rlike(r"^[\x00-\x7f]*$")
    plain = paths.filter(ascii_only).select(
        "snapshot_id", "remote_path", F.col("remote_path").alias("nfc"),
        F.lower("remote_path").alias("lowered"), F.lower("remote_path").alias("folded"))
    other = (paths.filter(~ascii_only).withColumn("_f", _fold("remote_path"))
             .select("snapshot_id", "remote_path", "_f.nfc", "_f.lowered", "_f.folded"))
    folded = plain.unionByName(other)
    groups = (folded.groupBy("snapshot_id", F.col("folded").alias("folded_path"))
              .agg(F.count(F.lit(1)).alias("variants"), F.count_distinct("nfc").alias("_nfc"),
                   F.count_distinct("lowered").alias("_low"))
              .filter(F.col("variants") >= 2))
    kind = F.when(F.col("_nfc") == 1, "case").when(F.col("_low") == 1, "unicode").otherwise("both")
    return groups.select("snapshot_id", "folded_path", "variants", kind.alias("kind"))


def approx_distinct_blobs(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per org: HyperLogLog++ estimate of distinct hashes over all snapshots, exact rows."""
    from studyflow.functions.paths import org_of
    return (raw.select(org_of("remote_path").alias("org_name"), "content_hash")
            .groupBy("org_name")
            .agg(F.approx_count_distinct("content_hash", rsd).cast("double").alias("distinct_hashes"),
                 F.count(F.lit(1)).alias("files_listed")))


def approx_file_size_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per org of the newest listing: approximate median and 95th percentile file size
    (rank error at most 1/accuracy of the org's files)."""
    from studyflow.functions.paths import org_of
    per_path = newest(raw).groupBy("remote_path").agg(F.max("size_bytes").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.95], accuracy)
    return (per_path.withColumn("org_name", org_of("remote_path"))
            .groupBy("org_name").agg(F.count(F.lit(1)).alias("files"), q.alias("_q"))
            .select("org_name", "files", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p95")))


def version_first_seen(raw: DataFrame, orgs: DataFrame, studies: DataFrame, versions: DataFrame) -> DataFrame:
    """Per catalog version: the first and last snapshot in which its study's listed content
    had the version's fingerprint, and how many snapshots did. Versions whose content no
    listing shows keep NULL snapshots and a count of 0."""
    fp = snapshot_fingerprints(raw).select("snapshot_id", *STUDY, F.col("fingerprint").alias("aggregate_hash"))
    names = (studies.select(F.col("id").alias("study_id"), "org_id", "study_name")
             .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id"))
    seen = (versions.select(F.col("id").alias("study_version_id"), "study_id", "aggregate_hash")
            .join(names, "study_id", "left")
            .join(fp, [*STUDY, "aggregate_hash"], "left"))
    return (seen.groupBy("study_version_id", "study_id")
            .agg(F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
                 F.count("snapshot_id").alias("snapshots")))
