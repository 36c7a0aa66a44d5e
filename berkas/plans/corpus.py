"""Jobs over the storage inventory: documents, folders, routing, party dimension, ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.operators import corpus
from berkas.plans.context import Job


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    return corpus.scan_documents(Job(spark, root).t.object_keys)


def list_folders(spark: SparkSession, root: str) -> DataFrame:
    return corpus.list_folders(Job(spark, root).t.object_keys)


def route_documents(spark: SparkSession, root: str) -> DataFrame:
    return Job(spark, root).routes


def filter_years(spark: SparkSession, root: str) -> DataFrame:
    return corpus.filter_years(Job(spark, root).routes)


def first_matching_folder(spark: SparkSession, root: str) -> DataFrame:
    return corpus.first_matching_folder(Job(spark, root).t.object_keys, "bendera")


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    return corpus.coverage_audit(Job(spark, root).t.object_keys)


def corpus_catalog(spark: SparkSession, root: str) -> DataFrame:
    return corpus.corpus_catalog(Job(spark, root).t.object_keys)


def register_parties(spark: SparkSession, root: str) -> DataFrame:
    t = Job(spark, root).t
    return corpus.register_parties(t.object_keys, t.party_registry)


def attach_party_id(spark: SparkSession, root: str) -> DataFrame:
    t = Job(spark, root).t
    docs = corpus.scan_documents(t.object_keys).select("doc_key", "party_name")
    return corpus.attach_party_id(docs, t.party_registry).select("doc_key", "party_name", "party_id")


def pending_documents(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return corpus.pending_documents(job.routes, job.t.processed_files)


def duplicate_scans(spark: SparkSession, root: str) -> DataFrame:
    keys = Job(spark, root).t.object_keys
    docs = corpus.scan_documents(keys).join(keys.select(F.col("object_key").alias("doc_key"), "etag"), "doc_key")
    return corpus.duplicate_scans(docs).select("etag", "n_copies", "doc_keys", "n_parties")


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

PDF_KEYS_SQL_CTE = """
pdfs AS (
    SELECT object_key AS doc_key, size_bytes, last_modified, etag, string_split(object_key, '/') AS segs
    FROM object_keys
    WHERE NOT ends_with(object_key, '/')
      AND ends_with(lower(string_split(object_key, '/')[-1]), '.pdf')
)
"""

SCAN_DOCUMENTS_SQL = f"""
WITH {PDF_KEYS_SQL_CTE}
SELECT doc_key, CASE WHEN len(segs) > 1 THEN segs[1] END AS party_name, segs[-1] AS filename,
       size_bytes, last_modified
FROM pdfs
"""

ROUTE_DOCUMENTS_SQL = f"""
WITH {PDF_KEYS_SQL_CTE},
fam(family) AS (VALUES ('pendaftaran'), ('bendera'), ('undang'), ('alamat'), ('nama')),
cert AS (
    SELECT p.doc_key, f.family, p.segs[1] AS party_name, p.segs[4] AS year_directory,
           p.segs[5] AS type_folder, p.segs[-1] AS filename
    FROM pdfs p JOIN fam f ON contains(lower(p.segs[5]), f.family)
    WHERE len(p.segs) = 6 AND p.segs[2] = 'Induk' AND p.segs[3] = 'Sijil'
),
other AS (
    SELECT doc_key,
           CASE WHEN segs[2] = 'Cawangan' AND segs[3] = 'Sijil' AND segs[4] IN ('SKC', 'SKMA', 'SKMN')
                     AND len(segs) >= 6 THEN lower(segs[4])
                WHEN segs[2] = 'Induk' AND segs[3] = 'Senarai AJK' AND len(segs) = 5 THEN 'ajk'
                WHEN segs[2] = 'Induk' AND segs[3] = 'Perlembagaan' AND len(segs) = 5 THEN 'perlembagaan'
                WHEN segs[2] = 'Cawangan' AND segs[3] = 'KMC' AND len(segs) >= 5 THEN 'kmc' END AS family,
           segs[1] AS party_name,
           CASE WHEN segs[2] = 'Cawangan' AND segs[3] = 'Sijil' THEN segs[5] ELSE segs[4] END AS year_directory,
           CAST(NULL AS VARCHAR) AS type_folder, segs[-1] AS filename
    FROM pdfs
)
SELECT * FROM cert
UNION ALL
SELECT * FROM other WHERE family IS NOT NULL
"""

FILTER_YEARS_SQL = f"""
WITH routes AS ({ROUTE_DOCUMENTS_SQL}),
y AS (SELECT *, regexp_replace(year_directory, '^\\s+|\\s+$', '', 'g') AS y FROM routes WHERE family = 'kmc')
SELECT doc_key, party_name, CAST(y AS INT) AS year, filename
FROM y WHERE regexp_full_match(y, '[0-9]+') AND TRY_CAST(y AS BIGINT) >= 2015
"""

LIST_FOLDERS_SQL = """
WITH k AS (SELECT object_key, string_split(object_key, '/') AS segs FROM object_keys),
prefixes AS (
    SELECT object_key, segs, unnest(range(1, len(segs))) AS depth FROM k WHERE len(segs) > 1
),
f AS (
    SELECT array_to_string(segs[1:depth], '/') || '/' AS folder, depth, segs[depth] AS name,
           depth = len(segs) - 1 AND NOT ends_with(object_key, '/') AS direct
    FROM prefixes
)
SELECT folder,
       CASE WHEN max(depth) > 1 THEN regexp_replace(folder, '[^/]*/$', '') ELSE '' END AS parent,
       max(name) AS name, CAST(max(depth) AS INT) AS depth, CAST(sum(CASE WHEN direct THEN 1 ELSE 0 END) AS BIGINT) AS n_objects
FROM f GROUP BY folder
"""

CORPUS_CATALOG_SQL = f"""
WITH {PDF_KEYS_SQL_CTE},
files AS (SELECT DISTINCT segs[1] AS party_name, segs[2] AS section, segs[3] AS folder, segs[-1] AS filename
          FROM pdfs WHERE len(segs) >= 4)
SELECT party_name, section, folder, list_sort(list(filename)) AS files, CAST(count(*) AS INT) AS n_files
FROM files GROUP BY 1, 2, 3
"""

DUPLICATE_SCANS_SQL = f"""
WITH {PDF_KEYS_SQL_CTE}
SELECT etag, count(*) AS n_copies, list_sort(list(doc_key)) AS doc_keys,
       count(DISTINCT CASE WHEN len(segs) > 1 THEN segs[1] END) AS n_parties
FROM pdfs GROUP BY etag HAVING count(*) >= 2
"""

ATTACH_PARTY_ID_SQL = f"""
WITH {PDF_KEYS_SQL_CTE},
ids AS (SELECT s3_party_name, min(id) AS party_id FROM party_registry GROUP BY 1)
SELECT p.doc_key, CASE WHEN len(p.segs) > 1 THEN p.segs[1] END AS party_name, i.party_id
FROM pdfs p LEFT JOIN ids i ON i.s3_party_name = (CASE WHEN len(p.segs) > 1 THEN p.segs[1] END)
"""

PENDING_DOCUMENTS_SQL = f"""
WITH routes AS ({ROUTE_DOCUMENTS_SQL})
SELECT doc_key, family, party_name, year_directory, filename
FROM routes r
WHERE family <> 'kmc'
  AND NOT EXISTS (SELECT 1 FROM processed_files f WHERE f.s3_path = r.doc_key AND f.is_processed)
"""

REGISTER_PARTIES_SQL = """
WITH names AS (
    SELECT DISTINCT string_split(object_key, '/')[1] AS s3_party_name FROM object_keys WHERE contains(object_key, '/')
),
new AS (SELECT s3_party_name FROM names WHERE s3_party_name NOT IN (SELECT s3_party_name FROM party_registry)),
top AS (SELECT coalesce(max(id), 0) AS m FROM party_registry)
SELECT id, s3_party_name, party_name FROM party_registry
UNION ALL
SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY s3_party_name COLLATE "C") AS id, s3_party_name,
       CAST(NULL AS VARCHAR) AS party_name
FROM new
"""

COVERAGE_AUDIT_SQL = """
WITH k AS (SELECT object_key, string_split(object_key, '/') AS segs FROM object_keys),
parties AS (SELECT DISTINCT segs[1] AS party_name FROM k WHERE len(segs) > 1),
kmc AS (
    SELECT segs[1] AS party_name, CASE WHEN len(segs) >= 5 THEN segs[4] END AS year_folder,
           NOT ends_with(object_key, '/') AND ends_with(lower(segs[-1]), '.pdf') AS is_pdf
    FROM k WHERE len(segs) >= 4 AND segs[2] = 'Cawangan' AND segs[3] = 'KMC'
),
e AS (SELECT *, year_folder IS NOT NULL AND regexp_full_match(year_folder, '[0-9]+')
                AND TRY_CAST(year_folder AS HUGEINT) >= 2015 AS eligible FROM kmc),
agg AS (
    SELECT party_name, count(DISTINCT year_folder) AS n_year_folders,
           count(DISTINCT CASE WHEN eligible THEN year_folder END) AS n_eligible,
           sum(CASE WHEN is_pdf AND eligible THEN 1 ELSE 0 END) AS n_pdfs
    FROM e GROUP BY 1
)
SELECT p.party_name,
       CASE WHEN a.party_name IS NULL THEN 'no_branch_folder'
            WHEN a.n_year_folders = 0 THEN 'no_year_folders' ELSE 'has_year_folders' END AS status,
       CAST(coalesce(a.n_year_folders, 0) AS BIGINT) AS n_year_folders,
       CAST(coalesce(a.n_eligible, 0) AS BIGINT) AS n_eligible,
       CAST(coalesce(a.n_pdfs, 0) AS BIGINT) AS n_pdfs
FROM parties p LEFT JOIN agg a USING (party_name)
"""

FIRST_MATCHING_FOLDER_SQL = """
WITH k AS (SELECT object_key, string_split(object_key, '/') AS segs FROM object_keys),
folders AS (
    SELECT DISTINCT segs[1] AS party_name, segs[4] AS year_directory, segs[5] AS type_folder
    FROM k WHERE len(segs) >= 6 AND segs[2] = 'Induk' AND segs[3] = 'Sijil'
),
cand AS (SELECT * FROM folders WHERE contains(lower(type_folder), 'bendera')),
pick AS (
    SELECT party_name, year_directory, min(type_folder COLLATE "C") AS type_folder, count(*) AS n_candidates
    FROM cand GROUP BY 1, 2
),
pdf AS (
    SELECT segs[1] AS party_name, segs[4] AS year_directory, segs[5] AS type_folder, count(*) AS n
    FROM k WHERE len(segs) = 6 AND segs[2] = 'Induk' AND segs[3] = 'Sijil' AND NOT ends_with(object_key, '/')
      AND ends_with(lower(segs[6]), '.pdf')
    GROUP BY 1, 2, 3
)
SELECT p.party_name, p.year_directory, p.type_folder, p.n_candidates, CAST(coalesce(d.n, 0) AS BIGINT) AS n_pdfs
FROM pick p LEFT JOIN pdf d USING (party_name, year_directory, type_folder)
"""
