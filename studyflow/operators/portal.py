"""The portal's study data after an import: studies that loaded, with their samples, without those that failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.text import is_meta_path, strip_ws, text_lines
from studyflow.operators.access import metadata_entries, study_meta_files
from studyflow.sources.blobs import good_contents, verified_texts

SAMPLES_FILE = "data_clinical_sample.txt"
STUDY_KEY = "cancer_study_identifier"


def replace_rows(held: DataFrame, fresh: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """``held`` without the rows of the keys in ``gone``, and with those of ``fresh`` in place of its own.

    Rows of other keys stay as they are; columns that ``fresh`` lacks become null."""
    changed = fresh.select(key).unionByName(gone.select(key)).distinct()
    return held.join(changed, key, "left_anti").unionByName(fresh, allowMissingColumns=True).select(held.columns)


def version_details(version_files: DataFrame, texts) -> DataFrame:
    """``(study_version_id, identifier, name, type_of_cancer)`` from each version's metadata file.

    Versions without one, or with an empty identifier, are left out."""
    names = (metadata_entries(version_files, texts).filter(F.col("key") == "name")
             .select("content_hash", strip_ws("value").alias("name")))
    return (study_meta_files(version_files, texts).filter("identifier <> ''").join(names, "content_hash", "left")
            .select("study_version_id", "identifier", "name", "type_of_cancer"))


def version_samples(version_files: DataFrame, texts) -> DataFrame:
    """Distinct ``(study_version_id, sample_id)``: what stands before the first tab of the lines of each
    version's clinical file. Comments do not count."""
    files = version_files.filter(F.col("file_path") == SAMPLES_FILE).select("study_version_id", "content_hash").distinct()
    line = (good_contents(texts, files).select("content_hash", F.explode(text_lines("content")).alias("line"))
            .filter(~F.col("line").startswith("#")))
    samples = line.select("content_hash", F.substring_index("line", "\t", 1).alias("sample_id")).distinct()
    return files.join(samples, "content_hash").select("study_version_id", "sample_id").distinct()


def load_studies(attempts: DataFrame, version_files: DataFrame, blobs: DataFrame, cancer_study: DataFrame,
                 study_samples: DataFrame, loaded_at) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bring the portal's studies and samples up to date with the ``attempts`` (study_version_id, success) of a night.

    Each failed attempt takes its identifier's study out, then each success puts its own in; if several share an
    identifier, the highest version wins. Returns the next ``cancer_study``, the next ``study_samples``, and
    ``(cancer_study_identifier, study_version_id)`` of what was loaded."""
    files = version_files.join(attempts.select("study_version_id"), "study_version_id", "left_semi")
    tried = files.filter(is_meta_path("file_path") | (F.col("file_path") == SAMPLES_FILE))
    texts = verified_texts(blobs, tried)
    details = version_details(files, texts).withColumnRenamed("identifier", STUDY_KEY).join(
        attempts.select("study_version_id", "success"), "study_version_id")
    gone = details.filter(~F.col("success"))
    winner = F.max(F.struct("study_version_id", "name", "type_of_cancer")).alias("w")
    loaded = details.filter("success").groupBy(STUDY_KEY).agg(winner).select(STUDY_KEY, "w.*")
    studies = replace_rows(cancer_study, loaded.select(
        STUDY_KEY, "name", "type_of_cancer", F.lit(loaded_at).cast("timestamp").alias("import_date")), gone, STUDY_KEY)
    samples = (version_samples(files, texts).join(loaded.select(STUDY_KEY, "study_version_id"), "study_version_id")
               .select(STUDY_KEY, "sample_id"))
    # A study that loads without samples loses its earlier ones.
    return (studies, replace_rows(study_samples, samples, gone.select(STUDY_KEY).unionByName(loaded.select(STUDY_KEY)),
                                  STUDY_KEY), loaded.select(STUDY_KEY, "study_version_id"))
