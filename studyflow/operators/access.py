"""Access lists and study metadata read from the blob store.

Only the needed contents are hashed and read: hashes are chosen first from the listing
or the manifests, the blob store is semi-joined to them, and lines are parsed from one
verified copy per hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyflow.functions.labels import authority_name
from studyflow.functions.paths import is_access_file
from studyflow.functions.text import (CANCER_TYPE_KEY, IDENTIFIER_KEY, is_email, is_meta_path, meta_key,
                                      meta_value, strip_ws, text_lines)
from studyflow.operators.versions import active_versions
from studyflow.sources.blobs import VerifiedContents, good_contents, verified_texts
from studyflow.sources.listing import access_rows, study_rows

# Admin accounts granted on every synced study.
ADMINS = ("ops.admin@portal.example.org", "data.steward@portal.example.org")


def lines_of(contents: DataFrame) -> DataFrame:
    """``(content_hash, pos, line, stripped)``: non-empty pieces of CR/LF-split text."""
    return (contents.select("content_hash", F.posexplode(text_lines("content")).alias("pos", "line"))
            .withColumn("stripped", strip_ws("line")))


def listed_access_hashes(raw: DataFrame) -> DataFrame:
    return access_rows(raw).select("content_hash").distinct()


def access_file_lines(raw: DataFrame, blobs: DataFrame) -> DataFrame:
    contents = good_contents(blobs, listed_access_hashes(raw))
    return lines_of(contents).select("content_hash", F.col("pos").cast("int"), "line", "stripped")


def email_line_check(raw: DataFrame, blobs: DataFrame) -> DataFrame:
    return (access_file_lines(raw, blobs)
            .select("content_hash", "pos", "stripped", is_email("stripped").alias("is_email")))


def validity(contents: DataFrame) -> DataFrame:
    """Per verified content: line count, non-email lines, and validity (every stripped line
    an email; an empty file is valid). Counted on the line array, without exploding."""
    lines = text_lines("content")
    bad = F.size(F.filter(lines, lambda x: ~is_email(strip_ws(x))))
    return contents.select("content_hash", F.size(lines).cast("int").alias("lines"),
                           bad.cast("int").alias("bad_lines"))


def valid_lists(blobs, wanted: DataFrame) -> DataFrame:
    """``content_hash`` of verified contents that are valid access lists, at least of those in ``wanted``."""
    checked = (blobs.derived("list-validity", validity) if isinstance(blobs, VerifiedContents)
               else validity(good_contents(blobs, wanted)))
    return checked.filter(F.col("bad_lines") == 0).select("content_hash")


def access_file_validity(raw: DataFrame, blobs: DataFrame) -> DataFrame:
    hashes = listed_access_hashes(raw)
    checked = validity(good_contents(blobs, hashes))
    return (hashes.join(checked, "content_hash", "left")
            .select("content_hash", F.col("lines").isNotNull().alias("readable"), "lines", "bad_lines",
                    F.coalesce(F.col("bad_lines") == 0, F.lit(False)).alias("is_valid")))


def access_history(raw: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per (org, study, hash) of a valid access list: the first snapshot listing it there."""
    rows = (study_rows(raw).filter(is_access_file("file_path"))
            .groupBy("org_name", "study_name", "content_hash")
            .agg(F.min("snapshot_id").alias("first_snapshot")))
    valid = (validity(good_contents(blobs, rows)).filter(F.col("bad_lines") == 0)
             .select("content_hash", F.col("lines").alias("emails")))
    return rows.join(valid, "content_hash").select("org_name", "study_name", "content_hash",
                                                   "first_snapshot", "emails")


def latest_access_files(history: DataFrame) -> DataFrame:
    """Per study, the valid access list recorded last (highest first snapshot, then hash).

    Deleting the file or replacing it by an invalid one keeps the last valid list in force."""
    best = F.max(F.struct("first_snapshot", "content_hash"))
    return (history.groupBy("org_name", "study_name").agg(best.alias("b"))
            .select("org_name", "study_name", "b.content_hash", "b.first_snapshot"))


def metadata_entries(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """``key: value`` rows of every metadata file in the manifests; the last line of a key wins."""
    hashes = version_files.filter(is_meta_path("file_path")).select("content_hash").distinct()
    return _entries(good_contents(blobs, hashes))


def _entries(contents: DataFrame) -> DataFrame:
    return (lines_of(contents).select("content_hash", "pos", meta_key("line").alias("key"), meta_value("line").alias("value"))
            .groupBy("content_hash", "key").agg(F.max_by("value", "pos").alias("value")))


def metadata_summary(entries: DataFrame) -> DataFrame:
    """Per metadata content: whether both required keys exist, and their stripped values."""
    key = F.col("key")
    return (entries.groupBy("content_hash")
            .agg(F.bool_or(key == IDENTIFIER_KEY).alias("_has_id"),
                 F.bool_or(key == CANCER_TYPE_KEY).alias("_has_type"),
                 F.max(F.when(key == IDENTIFIER_KEY, F.col("value"))).alias("_id"),
                 F.max(F.when(key == CANCER_TYPE_KEY, F.col("value"))).alias("_type"))
            .filter(F.col("_has_id") & F.col("_has_type"))
            .select("content_hash", strip_ws("_id").alias("identifier"),
                    strip_ws("_type").alias("type_of_cancer")))


def study_meta_files(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per version, its metadata file: the lowest path among manifest files whose path
    contains 'meta' (any case) and whose content has both required keys."""
    summary = (blobs.derived("study-metadata", lambda texts: metadata_summary(_entries(texts)))
               if isinstance(blobs, VerifiedContents) else metadata_summary(metadata_entries(version_files, blobs)))
    candidates = (version_files.filter(is_meta_path("file_path"))
                  .select("study_version_id", "file_path", "content_hash")
                  .join(summary, "content_hash"))
    first = F.min_by(F.struct("file_path", "content_hash", "identifier", "type_of_cancer"), "file_path")
    return (candidates.groupBy("study_version_id").agg(first.alias("m"))
            .select("study_version_id", "m.file_path", "m.content_hash", "m.identifier", "m.type_of_cancer"))


def study_authorities(versions: DataFrame, version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per study with a loaded version: the identifier of that version's metadata file and
    the portal authority it maps to. Studies without a usable identifier are left out."""
    active = active_versions(versions).select("study_id", "study_version_id")
    meta = study_meta_files(version_files.join(active.select("study_version_id"), "study_version_id",
                                               "left_semi"), blobs)
    return (active.join(meta, "study_version_id")
            .filter(F.col("identifier").isNotNull() & (F.col("identifier") != ""))
            .select("study_id", "study_version_id", "identifier",
                    authority_name("identifier").alias("authority")))


def loaded_study_names(orgs: DataFrame, studies: DataFrame, versions: DataFrame) -> DataFrame:
    """``(study_id, org_name, study_name)`` of every study with a loaded version."""
    active = active_versions(versions).select("study_id")
    return (studies.select(F.col("id").alias("study_id"), "org_id", "study_name")
            .join(active, "study_id", "left_semi")
            .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id")
            .select("study_id", "org_name", "study_name"))


def recorded_access_files(orgs: DataFrame, studies: DataFrame, study_access: DataFrame) -> DataFrame:
    """``(org_name, study_name, content_hash)``: per study the list in force, which is the one recorded last.

    Studies that share org and study name are one. Old listings are not needed."""
    named = (studies.select(F.col("id").alias("study_id"), "org_id", "study_name")
             .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id"))
    return (study_access.join(named, "study_id").groupBy("org_name", "study_name")
            .agg(F.max_by("content_hash", "id").alias("content_hash")))


def current_access_emails(names: DataFrame, raw: DataFrame, blobs: DataFrame,
                          latest: DataFrame | None = None) -> DataFrame:
    """``(study_id, email)``: stripped non-empty lines of each study's access list in force.

    ``latest`` names these lists; without it they are derived from all listings in ``raw``."""
    latest = latest_access_files(access_history(raw, blobs)) if latest is None else latest
    chosen = names.join(latest, ["org_name", "study_name"])

    def entries(contents: DataFrame) -> DataFrame:
        return lines_of(contents).filter(F.col("stripped") != "").select("content_hash", "stripped")

    lines = (blobs.derived("list-entries", entries) if isinstance(blobs, VerifiedContents)
             else entries(good_contents(blobs, chosen)))
    return (chosen.select("study_id", "content_hash").join(lines, "content_hash")
            .select("study_id", F.col("stripped").alias("email")).distinct())


def authorized_emails(orgs: DataFrame, studies: DataFrame, versions: DataFrame, raw: DataFrame,
                      blobs: DataFrame, admins=ADMINS) -> DataFrame:
    """Admins plus the current access list of every study with a loaded version."""
    names = loaded_study_names(orgs, studies, versions)
    texts = verified_texts(blobs, listed_access_hashes(raw))
    listed = current_access_emails(names, raw, texts).withColumn("from_list", F.lit(True))
    admin_rows = names.select("study_id", F.explode(F.array(*[F.lit(a) for a in admins])).alias("email"),
                              F.lit(False).alias("from_list"))
    return (listed.unionByName(admin_rows)
            .groupBy("study_id", "email").agg(F.bool_or("from_list").alias("from_list")))


def stale_access_lists(orgs: DataFrame, studies: DataFrame, versions: DataFrame, raw: DataFrame,
                       blobs: DataFrame) -> DataFrame:
    """Loaded studies whose access list in force is not what the newest listing carries.

    The list in force is the last valid one recorded, so deleting ``access.txt``, replacing
    it with an invalid file, or returning to an older list all leave it granting access.
    ``state`` is 'deleted' (no access list listed now), 'invalid' (none listed now is
    valid) or 'reverted' (valid lists are listed, but another one is in force)."""
    from studyflow.sources.listing import newest

    names = loaded_study_names(orgs, studies, versions)
    blobs = verified_texts(blobs, listed_access_hashes(raw))
    in_force = names.join(latest_access_files(access_history(raw, blobs)), ["org_name", "study_name"])
    now = (study_rows(newest(raw)).filter(is_access_file("file_path"))
           .select("org_name", "study_name", "content_hash").distinct())
    valid_now = (now.join(validity(good_contents(blobs, now)).filter(F.col("bad_lines") == 0)
                          .select("content_hash"), "content_hash", "left_semi"))
    listed = now.groupBy("org_name", "study_name").agg(F.max("content_hash").alias("listed_hash"))
    valid = valid_now.groupBy("org_name", "study_name").agg(
        F.collect_set("content_hash").alias("_valid"))
    state = (F.when(F.col("listed_hash").isNull(), "deleted")
             .when(F.col("_valid").isNull(), "invalid")
             .when(~F.array_contains(F.col("_valid"), F.col("content_hash")), "reverted"))
    return (in_force.join(listed, ["org_name", "study_name"], "left").join(valid, ["org_name", "study_name"], "left")
            .withColumn("state", state).filter(F.col("state").isNotNull())
            .select("study_id", "org_name", "study_name", F.col("content_hash").alias("in_force_hash"),
                    "listed_hash", "state"))


def access_periods(orgs: DataFrame, studies: DataFrame, study_access: DataFrame, raw: DataFrame,
                   blobs: DataFrame) -> DataFrame:
    """Who could see which study when: each unbroken period of an email on the lists in force.

    ``from_snapshot`` is 0 if it held before the first snapshot, ``to_snapshot`` null if it still holds.
    A list recorded before never comes into force again. Windows are over one study's lists."""
    study = ["org_name", "study_name"]
    named = (studies.select(F.col("id").alias("study_id"), "org_id", "study_name")
             .join(orgs.select(F.col("id").alias("org_id"), "org_name"), "org_id").select("study_id", *study))
    recorded = study_access.join(named, "study_id").select(*study, "content_hash", "id")
    texts = verified_texts(blobs, listed_access_hashes(raw), recorded)
    first = recorded.groupBy(*study).agg(F.max_by("content_hash", "id").alias("content_hash"))
    later = (access_history(raw, texts).join(recorded, [*study, "content_hash"], "left_anti")
             .groupBy(*study, "first_snapshot").agg(F.max("content_hash").alias("content_hash")))
    in_order = Window.partitionBy(*study).orderBy("start")
    lists = (first.withColumn("start", F.lit(0).cast("bigint"))
             .unionByName(later.withColumnRenamed("first_snapshot", "start"))
             .select(*study, "content_hash", "start", F.lead("start").over(in_order).alias("end"),
                     F.row_number().over(in_order).alias("_turn")))
    emails = lines_of(good_contents(texts)).filter("stripped <> ''").select(
        "content_hash", F.col("stripped").alias("email")).distinct()
    # Within an unbroken period, the turns of the lists and the email's own count rise together.
    run = F.col("_turn") - F.row_number().over(Window.partitionBy(*study, "email").orderBy("start"))
    return (lists.join(emails, "content_hash").withColumn("_run", run)
            .groupBy(*study, "email", "_run")
            .agg(F.min("start").alias("from_snapshot"), F.max_by("end", "start").alias("to_snapshot"))
            .drop("_run"))


def text_inputs(raw: DataFrame, version_files: DataFrame, blobs, versions: DataFrame | None = None,
                lists: DataFrame | None = None):
    """One verified read of the access lists and metadata files a grant job needs: ``lists``, or every
    listed access list, and the metadata files of loaded versions (of all versions when
    ``versions`` is None)."""
    files = version_files.filter(is_meta_path("file_path"))
    if versions is not None:
        files = files.join(active_versions(versions).select("study_version_id"), "study_version_id", "left_semi")
    return verified_texts(blobs, listed_access_hashes(raw) if lists is None else lists, files.select("content_hash"))


def cycle_texts(raw: DataFrame, version_files: DataFrame, study_access: DataFrame, blobs: DataFrame) -> VerifiedContents:
    """One verified read of all texts that a cycle needs: the access lists and metadata files that ``raw`` lists
    or the catalog knows."""
    metas = (study_rows(raw).select("file_path", "content_hash")
             .unionByName(version_files.select("file_path", "content_hash")).filter(is_meta_path("file_path")))
    return verified_texts(blobs, listed_access_hashes(raw), study_access, metas)
