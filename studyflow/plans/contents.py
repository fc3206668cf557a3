"""Jobs that report on file contents: mutated genes, and what the next import would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyflow.operators import co_occurrence, contents
from studyflow.plans.access import _strip
from studyflow.plans.catalog import BLOCK_HASH
from studyflow.plans.reports import ACTIVE_VERSIONS_SQL, IMPORT_CANDIDATES_SQL
from studyflow.sources.tables import Tables


def gene_mutation_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each gene is mutated in each study that the portal serves."""
    t = Tables(spark, root)
    return contents.gene_mutation_frequency(t.study_versions, t.version_files, t.blobs)


def gene_co_occurrence(spark: SparkSession, root: str) -> DataFrame:
    """Gene pairs of each served study, with how far their common mutations depart from chance."""
    t = Tables(spark, root)
    return co_occurrence.gene_co_occurrence(t.study_versions, t.version_files, t.blobs)


def sample_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Samples that a version's files name but its clinical file does not define, which the portal would reject."""
    t = Tables(spark, root)
    return contents.sample_reference_check(t.version_files, t.blobs)


def release_preview(spark: SparkSession, root: str) -> DataFrame:
    """What tonight's import would change in each study, file by file, for curators to check."""
    t = Tables(spark, root)
    return contents.release_preview(t.studies, t.study_versions, t.validation_runs, t.version_files, t.blobs)


_GOOD = f"SELECT DISTINCT content_hash, content FROM blobs WHERE {BLOCK_HASH} = content_hash"

#: One row per line of a served study's mutation file that names a gene and a sample.
MUTATION_LINES_SQL = f"""
WITH f AS (
  SELECT DISTINCT a.study_id, g.content_hash,
         list_filter(regexp_split_to_array(decode(g.content), '[\\r\\n]'), lambda x: x <> '' AND x[1] <> '#') AS l
  FROM ({ACTIVE_VERSIONS_SQL}) a JOIN version_files v USING (study_version_id) JOIN ({_GOOD}) g USING (content_hash)
  WHERE v.file_path = 'data_mutations_extended.txt'),
r AS (SELECT study_id, string_split(l[1], chr(9)) AS h, string_split(unnest(l[2:]), chr(9)) AS c FROM f),
m AS (SELECT study_id, c[list_position(h, 'Hugo_Symbol')] AS gene,
             c[list_position(h, 'Tumor_Sample_Barcode')] AS sample FROM r)
SELECT * FROM m WHERE gene <> '' AND sample <> ''
"""

GENE_MUTATION_FREQUENCY_SQL = f"""
WITH k AS ({MUTATION_LINES_SQL})
SELECT study_id, gene, count(*) AS mutations, count(DISTINCT sample) AS mutated_samples,
       count(DISTINCT sample) / (SELECT count(DISTINCT sample) FROM k s WHERE s.study_id = k.study_id) AS frequency
FROM k GROUP BY study_id, gene
"""

SAMPLE_REFERENCE_CHECK_SQL = f"""
WITH g AS ({_GOOD}),
t AS (SELECT DISTINCT v.study_version_id, v.file_path,
             list_filter(regexp_split_to_array(decode(g.content), '[\\r\\n]'), lambda x: x <> '' AND x[1] <> '#') AS l
      FROM version_files v JOIN g USING (content_hash)),
c AS (SELECT study_version_id, list_transform(l, lambda x: string_split(x, chr(9))[1]) AS defined
      FROM t WHERE file_path = 'data_clinical_sample.txt'),
r AS (SELECT study_version_id, file_path, string_split(l[1], chr(9)) AS h, string_split(unnest(l[2:]), chr(9)) AS c
      FROM t WHERE file_path = 'data_mutations_extended.txt'),
n AS (SELECT study_version_id, file_path, regexp_extract(chr(10) || array_to_string(l, chr(10)) || chr(10),
               '\\ncase_list_ids:([^\\n]*\\n(?:[^:\\n]*\\n)*)', 1) AS ids
      FROM t WHERE starts_with(file_path, 'case_lists/')),
m AS (SELECT study_version_id, file_path, c[list_position(h, 'Tumor_Sample_Barcode')] AS sample_id
      FROM r WHERE c[list_position(h, 'Hugo_Symbol')] <> ''
      UNION ALL
      SELECT study_version_id, file_path, {_strip("s")} FROM (
        SELECT study_version_id, file_path, unnest(regexp_split_to_array(ids, '[\\t\\n]')) AS s FROM n))
SELECT study_version_id, file_path, sample_id, count(*) AS mentions
FROM m JOIN c USING (study_version_id) WHERE sample_id <> '' AND NOT list_contains(defined, sample_id) GROUP BY ALL
"""

RELEASE_PREVIEW_SQL = f"""
WITH c AS ({IMPORT_CANDIDATES_SQL}), a AS ({ACTIVE_VERSIONS_SQL}),
n AS (SELECT DISTINCT study_id, file_path, content_hash FROM c JOIN version_files USING (study_version_id)),
o AS (SELECT DISTINCT study_id, file_path, content_hash FROM a JOIN version_files USING (study_version_id)
      WHERE study_id IN (SELECT study_id FROM c)),
d AS (SELECT study_id, file_path, n.content_hash AS new, o.content_hash AS old
      FROM n FULL JOIN o USING (study_id, file_path) WHERE n.content_hash IS DISTINCT FROM o.content_hash),
g AS ({_GOOD}),
l AS (SELECT content_hash, line, count(*) AS n
      FROM (SELECT content_hash, unnest(regexp_split_to_array(decode(content), '[\\r\\n]')) AS line
            FROM g WHERE content_hash IN (SELECT new FROM d UNION SELECT old FROM d))
      WHERE line <> '' GROUP BY ALL),
s AS (SELECT study_id, file_path, line, n FROM d JOIN l ON l.content_hash = d.new
      UNION ALL SELECT study_id, file_path, line, -n FROM d JOIN l ON l.content_hash = d.old),
t AS (SELECT study_id, file_path, line, sum(n) AS n FROM s GROUP BY ALL),
u AS (SELECT study_id, file_path, sum(greatest(n, 0)) AS more, sum(greatest(-n, 0)) AS less FROM t GROUP BY ALL)
SELECT study_id, file_path,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS state,
       CASE WHEN ok THEN CAST(coalesce(more, 0) AS BIGINT) END AS lines_added,
       CASE WHEN ok THEN CAST(coalesce(less, 0) AS BIGINT) END AS lines_removed
FROM (SELECT *, (new IS NULL OR new IN (SELECT content_hash FROM g))
                AND (old IS NULL OR old IN (SELECT content_hash FROM g)) AS ok FROM d)
LEFT JOIN u USING (study_id, file_path)
"""
