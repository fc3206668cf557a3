"""Portal users from the sign-up roster and the admin list.

The roster is a sheet: ``row_no`` fixes its order, and for an email listed on several
rows the last row's values win while the first row is marked processed. Emails compare
exactly, case and spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.labels import authority_name
from studyflow.functions.text import strip_ws
from studyflow.operators.access import ADMINS

# Roster columns that make up a user, and the approval value that enables one.
DEFAULT_KEY_MAP = {"name": ["first_name", "last_name"], "email": "email", "enabled": "approved"}
TRUE_VALUE = "Yes"


def display_name(parts: list[str]) -> Column:
    """Mapped name columns joined by one space; a NULL part reads as empty text."""
    return F.concat_ws(" ", *[F.coalesce(F.col(p), F.lit("")) for p in parts])


def normalize_roster(roster: DataFrame, key_map: dict | None = None, true_value: str = TRUE_VALUE) -> DataFrame:
    km = key_map or DEFAULT_KEY_MAP
    return roster.select("row_no", F.col(km["email"]).alias("email"), display_name(km["name"]).alias("name"),
                         F.coalesce(F.col(km["enabled"]) == true_value, F.lit(False)).alias("enabled"))


def missing_admins(roster: DataFrame, admins=ADMINS, email_col: str = "email") -> DataFrame:
    """Admins on no roster row: enabled users named by their email."""
    listed = roster.select(F.col(email_col).alias("email")).filter(F.col("email").isNotNull()).distinct()
    wanted = roster.sparkSession.createDataFrame([(a,) for a in admins], "email string")
    return (wanted.join(listed, "email", "left_anti")
            .select("email", F.col("email").alias("name"), F.lit(True).alias("enabled")))


def incoming_users(roster: DataFrame, admins=ADMINS, key_map: dict | None = None,
                   true_value: str = TRUE_VALUE) -> DataFrame:
    """One user per roster email (its last row) plus the admins missing from the roster."""
    users = normalize_roster(roster, key_map, true_value).filter(F.col("email").isNotNull())
    last = (users.groupBy("email").agg(F.max_by(F.struct("name", "enabled"), "row_no").alias("u"))
            .select("email", "u.name", "u.enabled"))
    return last.unionByName(missing_admins(roster, admins, (key_map or DEFAULT_KEY_MAP)["email"]))


def user_sync(roster: DataFrame, users: DataFrame, admins=ADMINS) -> DataFrame:
    """Upsert plan: every existing or incoming email with its next values and an action."""
    incoming = incoming_users(roster, admins).select(
        "email", F.col("name").alias("_in_name"), F.col("enabled").alias("_in_enabled"), F.lit(True).alias("_in"))
    existing = users.select("email", "name", "enabled", F.lit(True).alias("_old"))
    both = existing.join(incoming, "email", "full_outer")
    differs = ~(F.col("name").eqNullSafe(F.col("_in_name")) & F.col("enabled").eqNullSafe(F.col("_in_enabled")))
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_in").isNull(), "unchanged")
              .when(differs, "update").otherwise("unchanged"))
    return both.select("email", F.when(F.col("_in").isNull(), F.col("name")).otherwise(F.col("_in_name")).alias("name"),
                       F.when(F.col("_in").isNull(), F.col("enabled")).otherwise(F.col("_in_enabled")).alias("enabled"),
                       action.alias("action"))


def roster_processed_marks(roster: DataFrame, mark: str = TRUE_VALUE) -> DataFrame:
    """The first row of every processed email gets ``approved_in_portal = mark``."""
    firsts = (roster.filter(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("_first")))
    marked = roster.join(firsts, "row_no", "left")
    new_value = F.when(F.col("_first"), F.lit(mark)).otherwise(F.col("approved_in_portal"))
    return marked.select("row_no", "email", new_value.alias("new_value"),
                         (~new_value.eqNullSafe(F.col("approved_in_portal"))).alias("changed"))


def duplicate_roster_emails(roster: DataFrame) -> DataFrame:
    """People on several rows under the same stripped, lower-cased email."""
    users = normalize_roster(roster).filter(F.col("email").isNotNull())
    return (users.withColumn("norm_email", F.lower(strip_ws("email")))
            .groupBy("norm_email")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("raw_forms"),
                 F.max("row_no").alias("last_row_no"),
                 ((F.count_distinct("enabled") > 1) | (F.count_distinct("name") > 1)).alias("conflicting"))
            .filter(F.col("rows") >= 2))


def stale_users(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Existing users whose name or enabled flag differ from their last roster row."""
    normalized = normalize_roster(roster).filter(F.col("email").isNotNull())
    last = (normalized.groupBy("email").agg(F.max_by(F.struct("name", "enabled"), "row_no").alias("u"))
            .select("email", F.col("u.name").alias("roster_name"), F.col("u.enabled").alias("roster_enabled")))
    return (users.select("email", "name", "enabled").join(last, "email")
            .filter(~(F.col("name").eqNullSafe(F.col("roster_name"))
                      & F.col("enabled").eqNullSafe(F.col("roster_enabled")))))


def public_grants(synced: DataFrame, public: DataFrame, authorities: DataFrame, most_names: int = 10_000) -> DataFrame:
    """Every enabled synced user gets every public study not already held.

    The result is by definition the product of users and public studies. Each user meets the
    names in lists of about ``most_names``, less those that the user holds, so that the product
    itself is never shuffled.
    """
    spark = synced.sparkSession
    users = synced.filter(F.col("enabled")).select("email").distinct()
    names = public.select(authority_name("cancer_study_identifier").alias("authority")).distinct()
    part = F.pmod(F.xxhash64("authority"), F.lit(names.count() // most_names + 1))
    lists = names.filter(F.col("authority").isNotNull()).groupBy(part).agg(F.collect_list("authority").alias("_names"))
    held = (authorities.join(names, "authority", "left_semi").groupBy("email")
            .agg(F.collect_set("authority").alias("_held")))
    new = F.array_except("_names", F.coalesce("_held", F.array().cast("array<string>")))
    pairs = (users.join(held, "email", "left").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
             .crossJoin(lists).select("email", F.explode(new).alias("authority")))
    return pairs.unionByName(users.crossJoin(names.filter(F.col("authority").isNull())))
