"""The portal's study data, built anew from the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.labels import authority_name
from studyflow.functions.text import is_meta_path
from studyflow.operators.access import ADMINS, lines_of
from studyflow.operators.contents import MUTATIONS_FILE, mutations
from studyflow.operators.portal import SAMPLES_FILE, STUDY_KEY, version_details, version_samples
from studyflow.operators.versions import active_versions
from studyflow.session import stored
from studyflow.sources.blobs import good_contents, verified_texts


@dataclass
class Portal:
    """Tables of a rebuilt portal. ``studies`` also names each study's version; the others have a row per sample,
    per mutation line, and per user of a study."""

    studies: DataFrame
    samples: DataFrame
    mutations: DataFrame
    users: DataFrame


def rebuild(versions: DataFrame, version_files: DataFrame, blobs: DataFrame, study_access: DataFrame,
            admins=ADMINS) -> Portal:
    """Every study's loaded version with its samples, mutations and users, whether the study is still listed or not.

    Versions without a usable identifier are left out; if several share one, the highest is taken. Users are the
    admins and the members of the access list recorded last. Contents are read once for all four tables."""
    path = F.col("file_path")
    active = active_versions(versions).select("study_id", "study_version_id")
    files = stored(version_files.filter(is_meta_path(path) | path.isin(SAMPLES_FILE, MUTATIONS_FILE))
                   .join(active, "study_version_id", "left_semi"), "portal-files")
    lists = (study_access.join(active, "study_id").groupBy("study_version_id")
             .agg(F.max_by("content_hash", "id").alias("content_hash")))
    texts = verified_texts(blobs, files, lists)
    newest = F.max(F.struct("study_version_id", "name", "type_of_cancer")).alias("v")
    studies = stored(version_details(files, texts).groupBy(F.col("identifier").alias(STUDY_KEY)).agg(newest)
                     .select(STUDY_KEY, "v.*"), "portal-studies")
    keys = studies.select(STUDY_KEY, "study_version_id")
    tables = files.filter(path == MUTATIONS_FILE).select("study_version_id", "content_hash").distinct().join(
        keys, "study_version_id")
    members = (lists.join(keys, "study_version_id")
               .join(lines_of(good_contents(texts, lists)).filter("stripped <> ''"), "content_hash")
               .select(STUDY_KEY, F.col("stripped").alias("email")))
    everywhere = keys.select(STUDY_KEY, F.explode(F.array(*[F.lit(a) for a in admins])).alias("email"))
    return Portal(
        studies,
        version_samples(files, texts).join(keys, "study_version_id").select(STUDY_KEY, "sample_id"),
        tables.join(mutations(good_contents(texts, tables)), "content_hash").select(STUDY_KEY, "gene", "sample"),
        members.unionByName(everywhere).distinct())


def grants(users: DataFrame) -> DataFrame:
    """``(email, authority)`` for each user of a study; identifiers that differ in case share an authority."""
    return users.select("email", authority_name(STUDY_KEY).alias("authority")).distinct()
