"""Reports on what the files of a study's versions contain.

Files are found by manifest, each content is read once however many studies carry it, and lines are
counted before they are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.functions.text import strip_ws, text_lines
from studyflow.operators.portal import SAMPLES_FILE, version_samples
from studyflow.operators.versions import active_versions, import_candidates
from studyflow.session import stored
from studyflow.sources.blobs import good_contents, verified_texts

MUTATIONS_FILE = "data_mutations_extended.txt"
CASE_LISTS = "case_lists/"
CASES_KEY = "case_list_ids:"


def mutations(texts: DataFrame) -> DataFrame:
    """``(content_hash, gene, sample)`` of the lines of mutation files that name both."""
    table = (texts.select("content_hash", _uncommented().alias("lines"))
             .withColumn("header", F.split(F.get("lines", F.lit(0)), "\t")))

    def position(name: str) -> Column:
        return F.array_position("header", F.lit(name)).cast("int") - 1

    cell = F.split("line", "\t", -1)
    return (table.select("content_hash", position("Hugo_Symbol").alias("g"),
                         position("Tumor_Sample_Barcode").alias("s"), F.posexplode("lines").alias("pos", "line"))
            .filter("pos > 0 AND g >= 0 AND s >= 0")
            .select("content_hash", F.get(cell, F.col("g")).alias("gene"), F.get(cell, F.col("s")).alias("sample"))
            .filter("gene <> '' AND sample <> ''"))


def _uncommented() -> Column:
    return F.filter(text_lines("content"), lambda x: ~x.startswith("#"))


def listed_cases(texts: DataFrame) -> DataFrame:
    """``(content_hash, sample)`` for each mention of a sample in case lists.

    Samples follow the first ``case_list_ids:``, separated by tabs, also on further lines up to one with a colon."""
    # The position of the first line that has the key, and of the next one with a colon; 0 if there is none.
    start = F.array_position(F.transform("lines", lambda x: x.startswith(CASES_KEY)), F.lit(True)).cast("int")
    after = F.slice("lines", F.col("start") + 1, F.greatest(F.size("lines"), F.lit(1)))
    end = F.array_position(F.transform("after", lambda x: x.contains(":")), F.lit(True)).cast("int")
    first = F.substring(F.get("lines", F.col("start") - 1), len(CASES_KEY) + 1, 1 << 30)
    more = F.when(F.col("end") > 0, F.slice("after", 1, F.greatest(F.col("end") - 1, F.lit(0)))).otherwise(F.col("after"))
    return (texts.select("content_hash", _uncommented().alias("lines")).withColumn("start", start).filter("start > 0")
            .withColumn("after", after).withColumn("end", end)
            .select("content_hash", F.explode(F.concat(F.array(first), more)).alias("line"))
            .select("content_hash", F.explode(F.split("line", "\t")).alias("sample"))
            .select("content_hash", strip_ws("sample").alias("sample")).filter("sample <> ''"))


def sample_reference_check(version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Samples that a version's mutation file or case lists name although its clinical file does not define them.

    Versions without a readable clinical file are not checked."""
    path = F.col("file_path")
    files = version_files.filter(path.isin(SAMPLES_FILE, MUTATIONS_FILE) | path.startswith(CASE_LISTS)).select(
        "study_version_id", "file_path", "content_hash").distinct()
    texts = verified_texts(blobs, files)
    clinical = files.filter(path == SAMPLES_FILE)
    checked = clinical.join(texts.frame.select("content_hash"), "content_hash", "left_semi").select("study_version_id")

    def named(chosen: Column, find) -> DataFrame:
        # Each content is read once, however many versions have it.
        some = files.filter(chosen).join(checked, "study_version_id", "left_semi")
        counts = (find(good_contents(texts, some)).groupBy("content_hash", F.col("sample").alias("sample_id"))
                  .agg(F.count(F.lit(1)).alias("mentions")))
        return some.join(counts, "content_hash")

    return (named(path == MUTATIONS_FILE, mutations).unionByName(named(path.startswith(CASE_LISTS), listed_cases))
            .join(version_samples(clinical, texts), ["study_version_id", "sample_id"], "left_anti")
            .select("study_version_id", "file_path", "sample_id", "mentions"))


def served_mutations(versions: DataFrame, version_files: DataFrame, blobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(study_id, content_hash)`` of the mutation files of loaded versions, and what each readable one
    holds: ``n`` lines per ``(content_hash, gene, sample)``."""
    files = stored(active_versions(versions).join(version_files.filter(F.col("file_path") == MUTATIONS_FILE),
                                                  "study_version_id")
                   .select("study_id", "content_hash").distinct(), "mutation-files")
    return files, stored(mutations(verified_texts(blobs, files).frame).groupBy("content_hash", "gene", "sample")
                         .agg(F.count(F.lit(1)).alias("n")), "mutations")


def gene_mutation_frequency(versions: DataFrame, version_files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per study and gene of the loaded version: mutations, samples that carry one, and their share.

    The first line names the columns, in any order. Lines without a gene or a sample do not count;
    studies without a readable file or without both columns are left out."""
    files, counted = served_mutations(versions, version_files, blobs)
    samples = counted.groupBy("content_hash").agg(F.count_distinct("sample").alias("samples"))
    genes = counted.groupBy("content_hash", "gene").agg(
        F.sum("n").alias("mutations"), F.count(F.lit(1)).alias("mutated_samples"))
    return (files.join(genes, "content_hash").join(samples, "content_hash")
            .select("study_id", "gene", "mutations", "mutated_samples",
                    (F.col("mutated_samples") / F.col("samples")).alias("frequency")))


def release_preview(studies: DataFrame, versions: DataFrame, validations: DataFrame, version_files: DataFrame,
                    blobs: DataFrame) -> DataFrame:
    """Per file that the next import adds to, removes from or changes in a study: the lines added and removed.

    Lines are compared as bytes, as often as they occur and in any order; both numbers are null if a
    content is missing or damaged."""
    candidates = import_candidates(studies, versions, validations).select("study_id", "study_version_id")
    loaded = (active_versions(versions).select("study_id", "study_version_id")
              .join(candidates, "study_id", "left_semi"))

    def manifest(chosen: DataFrame, name: str) -> DataFrame:
        return (chosen.join(version_files, "study_version_id")
                .groupBy("study_id", "file_path").agg(F.max("content_hash").alias(name)))

    new, old = F.col("new"), F.col("old")
    changes = stored(manifest(candidates, "new").join(manifest(loaded, "old"), ["study_id", "file_path"], "full_outer")
                     .filter(~new.eqNullSafe(old))
                     .withColumn("state", F.when(old.isNull(), "added").when(new.isNull(), "removed")
                                 .otherwise("changed")), "release-changes")
    sides = (changes.select("old", "new").distinct()
             .select(F.coalesce("old", F.lit("")).alias("_old"), F.coalesce("new", F.lit("")).alias("_new"),
                     F.explode(F.array(F.struct(old.alias("content_hash"), F.lit(-1).alias("sign")),
                                       F.struct(new.alias("content_hash"), F.lit(1).alias("sign")))).alias("s"))
             .select("_old", "_new", "s.*").filter("content_hash IS NOT NULL"))
    # Latin-1 keeps every byte apart, valid text or not.
    text = F.split(F.decode("content", "ISO-8859-1"), "[\r\n]")
    readable = verified_texts(blobs, sides).frame
    lines = (readable.select("content_hash", F.explode(text).alias("line")).filter("line <> ''")
             .groupBy("content_hash", "line").agg(F.count(F.lit(1)).alias("n")))
    net = (sides.join(lines, "content_hash").groupBy("_old", "_new", "line")
           .agg(F.sum(F.col("sign") * F.col("n")).alias("n"))
           .groupBy("_old", "_new").agg(F.sum(F.greatest("n", F.lit(0))).alias("more"),
                                        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("less")))
    broken = sides.join(readable.select("content_hash"), "content_hash", "left_anti").select(
        "_old", "_new", F.lit(True).alias("_broken")).distinct()

    def number(name: str) -> Column:
        return F.when(F.col("_broken").isNull(), F.coalesce(name, F.lit(0)))

    return (changes.withColumn("_old", F.coalesce("old", F.lit(""))).withColumn("_new", F.coalesce("new", F.lit("")))
            .join(net, ["_old", "_new"], "left").join(broken, ["_old", "_new"], "left")
            .select("study_id", "file_path", "state", number("more").alias("lines_added"),
                    number("less").alias("lines_removed")))
