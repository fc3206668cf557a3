"""Portal grants: desired grants from metadata and access lists, and their reconciliation.

A grant is ``(email, authority)`` with authority ``portal:<UPPER IDENTIFIER>``. Desired
grants come from every study with a loaded version and a metadata identifier: the admins
plus the study's access list in force. ``additive`` mode only adds missing grants;
``replace`` mode revokes every grant on a resynced authority and writes the desired ones.
When several studies share an identifier, the highest study id alone supplies its emails
in ``replace`` mode (the union in ``additive`` mode).

Note: an access list that is deleted or made invalid leaves the last valid list in force,
so stale access can persist until a new valid list is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.labels import AUTHORITY_PREFIX
from studyflow.operators.access import (ADMINS, current_access_emails, recorded_access_files, study_authorities,
                                        text_inputs)
from studyflow.session import stored
from studyflow.sources.blobs import VerifiedContents


def desired_grants(orgs: DataFrame, studies: DataFrame, versions: DataFrame, version_files: DataFrame,
                   blobs: DataFrame, raw: DataFrame | None, admins=ADMINS,
                   study_access: DataFrame | None = None) -> DataFrame:
    """``(study_id, identifier, email, authority)`` for every study that will be resynced.

    With ``study_access``, the lists recorded there last are in force, whatever listings are kept; else all
    listings in ``raw`` tell. Access lists and metadata files are read from the blob store in one verified pass."""
    latest = None if study_access is None else recorded_access_files(orgs, studies, study_access)
    if not isinstance(blobs, VerifiedContents):
        blobs = text_inputs(raw, version_files, blobs, versions, latest)
    auth = stored(study_authorities(versions, version_files, blobs).select("study_id", "identifier", "authority"),
                  "study-authorities")
    names = (studies.select(F.col("id").alias("study_id"), "org_id", "study_name")
             .join(auth.select("study_id"), "study_id", "left_semi")
             .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id")
             .select("study_id", "org_name", "study_name"))
    listed = current_access_emails(names, raw, blobs, latest)
    admin_rows = auth.select("study_id", F.explode(F.array(*[F.lit(a) for a in admins])).alias("email"))
    emails = listed.unionByName(admin_rows).distinct()
    desired = auth.join(emails, "study_id").select("study_id", "identifier", "email", "authority")
    # Replace mode and drift read the desired grants several times; compute them once.
    return stored(desired, "desired-grants")


def replace_winners(desired: DataFrame) -> DataFrame:
    """Desired grants of the highest study id per authority."""
    winner = desired.groupBy("authority").agg(F.max("study_id").alias("study_id"))
    return desired.join(winner, ["authority", "study_id"], "left_semi")


def missing_grants(desired: DataFrame, authorities: DataFrame) -> DataFrame:
    """Desired (email, authority) pairs not held exactly."""
    return (desired.select("email", "authority").distinct()
            .join(authorities.select("email", "authority"), ["email", "authority"], "left_anti"))


def missing_grants_substring(desired: DataFrame, authorities: DataFrame) -> DataFrame:
    """Legacy rule: a pair counts as held when the email holds any authority matching
    ``LIKE '%' || upper(identifier) || '%'`` (so ``_`` matches any one character).

    Grants held exactly are set aside first. Rather than pairing each other one with every
    authority its email holds (which is quadratic for the admins, who hold grants
    everywhere), these authorities are indexed by their substrings, and each desired grant
    looks up the longest literal run of its pattern. Only authorities containing that run
    are tested with ``LIKE``.
    """
    want = (desired.select("email", F.upper("identifier").alias("_pattern"), "authority").distinct()
            .withColumn("_chunk", F.array_max(F.transform(
                F.split("_pattern", "[_%]"), lambda c: F.struct(F.length(c).alias("n"), c.alias("s"))))["s"]))
    exact = authorities.select("email", "authority", F.lit(True).alias("_exact")).distinct()
    want = stored(want.join(exact, ["email", "authority"], "left")
                  .where(~F.coalesce(F.col("_exact") & F.contains("authority", "_pattern"), F.lit(False)))
                  .drop("_exact"), "wanted-grants")
    held = (authorities.select("email", F.col("authority").alias("_held"))
            .join(want.select("email").distinct(), "email", "left_semi").distinct())
    # Only substrings as long as some pattern's literal run can match; the set of lengths
    # is bounded by the longest identifier, not by the data.
    lengths = sorted(r[0] for r in want.select(F.length("_chunk")).distinct().collect() if r[0] is not None)
    n = F.length("_held")
    subs = F.flatten(F.transform(
        F.array(*[F.lit(x) for x in lengths if x > 0]) if any(x > 0 for x in lengths) else F.array().cast("array<int>"),
        lambda w: F.transform(F.sequence(F.lit(1), F.greatest(n - w + 1, F.lit(1))),
                              lambda i: F.substring("_held", i, w))))
    index = held.select("email", "_held", F.explode(F.array_union(subs, F.array(F.lit("")))).alias("_chunk"))
    # Spark takes exploded rows to be as few as those before them, and would broadcast them.
    matched = (want.join(index.hint("merge"), ["email", "_chunk"])
               .filter(F.like(F.col("_held"), F.concat(
                   F.lit("%"), F.replace(F.col("_pattern"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))))
               .select("email", "_pattern").distinct())
    return (want.join(matched, ["email", "_pattern"], "left_anti")
            .select("email", "authority").distinct())


def resynced_authorities(desired: DataFrame) -> DataFrame:
    return desired.select("authority").distinct()


def revoked_grants(resynced: DataFrame, authorities: DataFrame) -> DataFrame:
    """Held grants on resynced authorities (exact match), with their repeat counts."""
    return (authorities.join(resynced, "authority", "left_semi")
            .groupBy("email", "authority").agg(F.count(F.lit(1)).alias("copies")))


def replace_grants(desired: DataFrame, authorities: DataFrame) -> DataFrame:
    """The next authorities table in replace mode: untouched grants plus the winners' grants."""
    kept = authorities.join(resynced_authorities(desired), "authority", "left_anti").select("email", "authority")
    return kept.unionByName(replace_winners(desired).select("email", "authority")).distinct()


def grant_drift(desired: DataFrame, authorities: DataFrame) -> DataFrame:
    """Held versus desired grants on resynced authorities: missing, extra or ok."""
    want = replace_winners(desired).select("email", "authority").distinct().withColumn("_want", F.lit(True))
    held = (authorities.join(resynced_authorities(desired), "authority", "left_semi")
            .select("email", "authority").distinct().withColumn("_held", F.lit(True)))
    both = want.join(held, ["email", "authority"], "full_outer")
    state = (F.when(F.col("_want") & F.col("_held"), "ok").when(F.col("_want"), "missing").otherwise("extra"))
    return both.select("email", "authority", state.alias("state"))


def identifier_conflicts(authorities_of_studies: DataFrame) -> DataFrame:
    """Identifiers claimed by two or more loaded studies; the highest study id wins."""
    return (authorities_of_studies.groupBy(F.upper("identifier").alias("authority_id"))
            .agg(F.sort_array(F.collect_list("study_id")).alias("study_ids"), F.max("study_id").alias("winner"))
            .filter(F.size("study_ids") >= 2))


def public_studies(cancer_study: DataFrame) -> DataFrame:
    """Identifiers whose group is exactly ``PUBLIC`` (no trimming, no list membership)."""
    return cancer_study.filter(F.col("groups") == "PUBLIC").select("cancer_study_identifier").distinct()


def dangling_grants(authorities: DataFrame, users: DataFrame, cancer_study: DataFrame,
                    prefix: str = AUTHORITY_PREFIX) -> DataFrame:
    """Grants whose email has no user, or whose authority names no portal study."""
    lead = prefix + ":"
    known_users = users.select(F.col("email").alias("_user")).distinct()
    known_studies = cancer_study.select(F.upper("cancer_study_identifier").alias("_study")).distinct()
    grants = authorities.select("email", "authority").distinct()
    named = F.when(F.col("authority").startswith(lead), F.substring("authority", len(lead) + 1, 1 << 30))
    flagged = (grants.withColumn("_name", named)
               .join(known_users, F.col("email") == F.col("_user"), "left")
               .join(known_studies, F.col("_name") == F.col("_study"), "left"))
    no_user, no_study = F.col("_user").isNull(), F.col("_study").isNull()
    reason = F.when(no_user & no_study, "both").when(no_user, "unknown_user").when(no_study, "unknown_study")
    return (flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("email", "authority", "reason"))
