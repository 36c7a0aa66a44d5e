"""Certificate jobs: registration, emblem, rules, address and name certificates of head
offices and branches, all on one code path (``berkas.operators.forms``).

Each job selects its family's documents from the key inventory, skips those the ledger
marks processed, resolves the OCR question answers and returns the accepted rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas import presets
from berkas.operators import blocks as B
from berkas.operators import forms
from berkas.plans.context import Job
from berkas.plans.corpus import ROUTE_DOCUMENTS_SQL
from berkas.plans.ocr_blocks import BLOCKS_SQL_CTE, QUERY_ANSWERS_SQL

FAMILIES = presets.HEAD_OFFICE_FAMILIES + list(presets.BRANCH_FAMILIES)


class CertificateJob(Job):
    def docs(self, family: str, skip_processed: bool = True) -> DataFrame:
        docs = self.with_blocks(self.cert_routes(family))
        if skip_processed:
            docs = self.unprocessed(docs)
        return self.with_party_id(docs)

    def resolved(self, docs: DataFrame, family: str | None = None) -> DataFrame:
        """Resolved fields of ``docs``; only their result pages are flattened."""
        questions = forms.family_questions(self.t.form_questions, family)
        return self.materialize(forms.resolve_fields(B.query_answers(self.blocks_of(docs)), questions, docs))

    def accepted(self, family: str, skip_processed: bool = True) -> DataFrame:
        docs = self.materialize(self.docs(family, skip_processed))
        return forms.accepted_forms(self.resolved(docs, family), docs, family)

    @cached_property
    def all_docs(self) -> DataFrame:
        """Documents of every family as their jobs read them (one row per document and
        family), written once: all eight families are resolved in one pass."""
        parts = [self.cert_routes(f) for f in FAMILIES]
        docs = parts[0]
        for p in parts[1:]:
            docs = docs.unionByName(p)
        return self.materialize(self.with_party_id(self.unprocessed(self.with_blocks(docs))))

    @cached_property
    def all_resolved(self) -> DataFrame:
        return self.resolved(self.all_docs)


def certificates(spark: SparkSession, root: str, family: str) -> DataFrame:
    return CertificateJob(spark, root).accepted(family)


def registration_certificates(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "pendaftaran")


def emblem_permits(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "bendera")


def rule_certificates(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "undang")


def address_changes(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "alamat")


def name_changes(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "nama")


def branch_certificates(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "skc")


def branch_address_changes(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "skma")


def branch_name_changes(spark: SparkSession, root: str) -> DataFrame:
    return certificates(spark, root, "skmn")


def form_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers of every document with question blocks, whatever its folder."""
    job = CertificateJob(spark, root)
    return forms.form_answers(B.query_answers(job.blocks), job.t.form_questions)


def form_rejects(spark: SparkSession, root: str) -> DataFrame:
    job = CertificateJob(spark, root)
    docs = job.with_blocks(job.all_cert_routes)
    return forms.form_rejects(job.resolved(docs))


def all_accepted(job: CertificateJob) -> DataFrame:
    """Accepted rows of all eight families, fields folded into a map, in one pass."""
    return forms.accepted_all(job.all_resolved, job.all_docs)


def enforce_contract(spark: SparkSession, root: str) -> DataFrame:
    return forms.contract_violations_all(all_accepted(CertificateJob(spark, root)))


def certificate_fields(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of all eight certificate families, one row per document and family."""
    return all_accepted(CertificateJob(spark, root))


# DuckDB statements over the input tables (registered as views by name) that state the
# results of the jobs above independently; the tests compare both.

FORM_ANSWERS_SQL = f"""
WITH {BLOCKS_SQL_CTE},
qa AS ({QUERY_ANSWERS_SQL}),
vocab AS (SELECT question_text, min(field) AS field FROM form_questions GROUP BY 1),
named AS (SELECT qa.doc_key, qa.seq, coalesce(v.field, qa.query_text) AS field, qa.answers
          FROM qa LEFT JOIN vocab v ON v.question_text = qa.query_text WHERE len(qa.answers) > 0),
win AS (SELECT doc_key, field, max_by(answers, seq) AS answers FROM named GROUP BY 1, 2)
SELECT doc_key, field, answers, CAST(len(answers) AS INT) AS n_answers,
       CASE WHEN len(answers) = 1 THEN answers[1] END AS value
FROM win
"""


def _resolved_sql(docs_sql: str) -> str:
    """Resolved fields per (doc_key, family) of the documents ``docs_sql`` returns."""
    return f"""
WITH {BLOCKS_SQL_CTE},
qa AS ({QUERY_ANSWERS_SQL}),
docs AS ({docs_sql}),
q AS (SELECT DISTINCT family, question_text, field, position, joinable FROM form_questions),
hits AS (
    SELECT d.doc_key, d.family, q.field, qa.seq, qa.answers, q.joinable
    FROM qa JOIN docs d ON d.doc_key = qa.doc_key
    JOIN q ON q.family = d.family AND q.question_text = qa.query_text
    WHERE len(qa.answers) > 0
),
win AS (SELECT doc_key, family, field, max_by(answers, seq) AS answers, max_by(joinable, seq) AS joinable
        FROM hits GROUP BY 1, 2, 3),
present AS (
    SELECT doc_key, family, field,
           CASE WHEN len(answers) = 1 THEN answers[1] ELSE array_to_string(answers, ' ') END AS value
    FROM win WHERE len(answers) = 1 OR (len(answers) > 1 AND joinable)
),
expected AS (SELECT d.doc_key, d.family, q.field, q.position FROM docs d JOIN q ON q.family = d.family),
checked AS (
    SELECT e.*, p.field IS NOT NULL AS found, p.value FROM expected e
    LEFT JOIN present p USING (doc_key, family, field)
)
"""


def certificate_docs_sql(family: str) -> str:
    """Documents one certificate job reads (DuckDB), with their party id."""
    from berkas.plans.corpus import FIRST_MATCHING_FOLDER_SQL

    depth = "AND len(string_split(r.doc_key, '/')) = 6" if family in presets.BRANCH_FAMILIES else ""
    pick = (
        f"AND (r.party_name, r.year_directory, r.type_folder) IN "
        f"(SELECT (party_name, year_directory, type_folder) FROM ({FIRST_MATCHING_FOLDER_SQL}))"
        if family == "bendera" else ""
    )
    return f"""
SELECT r.doc_key, r.family, r.party_name, r.year_directory, r.filename,
       (SELECT min(id) FROM party_registry p WHERE p.s3_party_name = r.party_name) AS party_id
FROM ({ROUTE_DOCUMENTS_SQL}) r
WHERE r.family = '{family}' {depth} {pick}
  AND r.doc_key IN (SELECT doc_key FROM blocks)
  AND r.doc_key NOT IN (SELECT s3_path FROM processed_files WHERE is_processed)
"""


def certificate_sql(family: str) -> str:
    fields = ", ".join(
        f"max(value) FILTER (WHERE field = '{f}') AS {f}" for f in presets.FORM_COLUMNS[family]
    )
    return _resolved_sql(certificate_docs_sql(family)) + f"""
SELECT d.doc_key, d.party_name, d.year_directory, d.filename, d.party_id, {fields}
FROM checked c JOIN docs d USING (doc_key, family)
GROUP BY d.doc_key, d.party_name, d.year_directory, d.filename, d.party_id
HAVING bool_and(found)
"""


FORM_REJECTS_SQL = _resolved_sql(f"""
SELECT r.doc_key, r.family FROM ({ROUTE_DOCUMENTS_SQL}) r
WHERE r.family IN ('pendaftaran', 'bendera', 'undang', 'alamat', 'nama', 'skc', 'skma', 'skmn')
  AND (r.family NOT IN ('skc', 'skma', 'skmn') OR len(string_split(r.doc_key, '/')) = 6)
  AND r.doc_key IN (SELECT doc_key FROM blocks)
""") + """
SELECT doc_key, family, list(field ORDER BY position) FILTER (WHERE NOT found) AS missing_fields,
       CAST(count(*) FILTER (WHERE found) AS INT) AS n_found
FROM checked GROUP BY 1, 2 HAVING bool_or(NOT found)
"""

REGISTRATION_CERTIFICATES_SQL = certificate_sql("pendaftaran")
EMBLEM_PERMITS_SQL = certificate_sql("bendera")
RULE_CERTIFICATES_SQL = certificate_sql("undang")
ADDRESS_CHANGES_SQL = certificate_sql("alamat")
NAME_CHANGES_SQL = certificate_sql("nama")
BRANCH_CERTIFICATES_SQL = certificate_sql("skc")
BRANCH_ADDRESS_CHANGES_SQL = certificate_sql("skma")
BRANCH_NAME_CHANGES_SQL = certificate_sql("skmn")
