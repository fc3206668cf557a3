"""What became of studies over time: moved folders, served versions and open data problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyflow.operators.snapshots import snapshot_fingerprints

STUDY = ["org_name", "study_name"]
#: A problem in a validation log: level, file, line number and message.
PROBLEM = r"(?s)^(WARNING|ERROR): ([^:]+): line [0-9]+: (.+)\z"


def moved_studies(listing: DataFrame) -> DataFrame:
    """Folders that appear in a snapshot with the very content of one that is gone since the snapshot before.

    Of several such folders the first by name is given, with their number. Folders without versioned files
    do not count as moved."""
    by_id = Window.orderBy("snapshot_id")  # one row per snapshot
    order = (listing.select("snapshot_id").distinct()
             .select("snapshot_id", F.lag("snapshot_id").over(by_id).alias("before"),
                     F.lead("snapshot_id").over(by_id).alias("after")))
    by_study = Window.partitionBy(*STUDY).orderBy("snapshot_id")
    listed = (snapshot_fingerprints(listing).join(order, "snapshot_id")
              .withColumn("listed_before", F.lag("snapshot_id").over(by_study))
              .withColumn("listed_after", F.lead("snapshot_id").over(by_study)).filter("files > 0"))
    new = listed.filter("before IS NOT NULL AND NOT listed_before <=> before").select("snapshot_id", *STUDY, "fingerprint")
    # Gone folders are brought together by content first, so that many equal ones make no pairs.
    gone = (listed.filter("after IS NOT NULL AND NOT listed_after <=> after")
            .groupBy(F.col("after").alias("snapshot_id"), "fingerprint")
            .agg(F.min(F.struct(*STUDY)).alias("old"), F.count(F.lit(1)).alias("candidates")))
    return new.join(gone, ["snapshot_id", "fingerprint"]).select(
        "snapshot_id", *STUDY, F.col("old.org_name").alias("old_org_name"), F.col("old.study_name").alias("old_study_name"),
        "candidates")


def serving_periods(versions: DataFrame, imports: DataFrame) -> DataFrame:
    """The periods in which the portal served each version, by import attempts in the order of their ids.

    A success serves its version until an attempt fails or loads another one."""
    by_study = Window.partitionBy("study_id").orderBy("import_id")
    served = (imports.join(versions.select(F.col("id").alias("study_version_id"), "study_id"), "study_version_id")
              .select("study_id", F.col("id").alias("import_id"), "time_added",
                      F.when(F.col("success"), F.col("study_version_id")).alias("study_version_id")))
    changes = (served.withColumn("earlier", F.lag("study_version_id").over(by_study))
               .filter("NOT study_version_id <=> earlier"))
    return (changes.withColumn("served_to", F.lead("time_added").over(by_study))
            .withColumn("still_served", F.lead("import_id").over(by_study).isNull())
            .filter("study_version_id IS NOT NULL")
            .select("import_id", "study_id", "study_version_id", F.col("time_added").alias("served_from"), "served_to",
                    "still_served"))


def open_data_problems(versions: DataFrame, validations: DataFrame) -> DataFrame:
    """The problems in the last log of each study's newest checked version, and the version in which each began.

    A problem is its level, file and message. One that was fixed and came back counts from its return."""
    logs = (validations.groupBy("study_version_id").agg(F.max(F.struct("id", "output")).alias("last"))
            .select("study_version_id", F.col("last.output").alias("output")).filter("output IS NOT NULL")
            .join(versions.select(F.col("id").alias("study_version_id"), "study_id"), "study_version_id"))
    age = F.row_number().over(Window.partitionBy("study_id").orderBy(F.desc("study_version_id")))
    ages = logs.select("study_id", "study_version_id").withColumn("age", age)
    problem = ["study_id", "level", "file_name", "message"]
    found = (logs.select("study_id", "study_version_id", F.explode(F.split("output", "[\r\n]")).alias("line"))
             .filter(F.col("line").rlike(PROBLEM))
             .select("study_id", "study_version_id",
                     *(F.regexp_extract("line", PROBLEM, i).alias(name) for i, name in enumerate(problem[1:], 1)))
             .groupBy(*problem, "study_version_id").agg(F.count(F.lit(1)).alias("lines"))
             .join(ages, ["study_id", "study_version_id"]))
    # Without a gap since the newest version, the n-th newest version with the problem is the study's n-th newest.
    unbroken = F.row_number().over(Window.partitionBy(*problem).orderBy("age")) == F.col("age")
    return (found.withColumn("unbroken", unbroken).filter("unbroken").groupBy(*problem)
            .agg(F.max("study_version_id").alias("study_version_id"), F.max_by("lines", "study_version_id").alias("lines"),
                 F.min("study_version_id").alias("since_version_id")))
