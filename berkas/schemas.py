"""Declared schemas of every input table and of the shared intermediate frames.

Nothing is inferred: readers pass these to ``spark.read.schema``.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_BLOCK = (
    "Id STRING, BlockType STRING, Page INT, Text STRING, Confidence DOUBLE, RowIndex INT, "
    "ColumnIndex INT, Geometry STRUCT<BoundingBox: STRUCT<Top: DOUBLE>>, Query STRUCT<Text: STRING>, "
    "Relationships ARRAY<STRUCT<Type: STRING, Ids: ARRAY<STRING>>>"
)

TABLES = {
    "object_keys": "object_key STRING, size_bytes BIGINT, last_modified TIMESTAMP, etag STRING",
    "ocr_responses": (
        "doc_key STRING, job_id STRING, response_no INT, job_status STRING, status_message STRING, "
        "next_token STRING, document_pages INT, received_at TIMESTAMP, "
        f"blocks ARRAY<STRUCT<{RAW_BLOCK}>>"
    ),
    "party_registry": (
        "id BIGINT, s3_party_name STRING, party_name STRING, created_date TIMESTAMP, modified_date TIMESTAMP"
    ),
    "processed_files": (
        "id BIGINT, s3_path STRING, filename STRING, year_directory STRING, processing_date TIMESTAMP, "
        "is_processed BOOLEAN, total_pages INT, processed_pages INT, last_processed_page INT, "
        "sijil_type STRING, error_message STRING"
    ),
    "dead_letters": (
        "id BIGINT, s3_bucket STRING, s3_key STRING, page_number INT, row_number INT, error_type STRING, "
        "error_message STRING, error_details STRING, confidence_score DOUBLE, raw_text STRING, "
        "processed_at TIMESTAMP, is_reviewed BOOLEAN, reviewed_by STRING, reviewed_at TIMESTAMP, "
        "resolution_notes STRING, sijil_type STRING, retry_count INT"
    ),
    "review_decisions": (
        "id BIGINT, reviewed_by STRING, resolution_notes STRING, reviewed_at TIMESTAMP"
    ),
    "tagged_texts": "doc_key STRING, party_name STRING, text STRING",
    "stored_branches": (
        "id BIGINT, s3_path STRING, bil STRING, rujukan_ppm STRING, nama_cawangan STRING, "
        "alamat_cawangan STRING, state STRING, processed_at TIMESTAMP"
    ),
    "flagged_branches": (
        "id BIGINT, s3_path STRING, page_number INT, row_index INT, raw_column_1_text STRING, bil STRING, "
        "raw_column_2_text STRING, parsed_rujukan_ppm STRING, raw_column_3_text STRING, "
        "parsed_nama_cawangan STRING, raw_column_4_text STRING, parsed_alamat_cawangan STRING, "
        "state STRING, reason STRING, processed_at TIMESTAMP"
    ),
    "reprocessing_queue": (
        "id BIGINT, s3_path STRING, reason STRING, extraction_confidence DECIMAL(5,2), processed_at TIMESTAMP"
    ),
    "header_aliases": "profile STRING, field STRING, alias STRING, priority INT",
    "form_questions": (
        "family STRING, question_text STRING, field STRING, position INT, joinable BOOLEAN"
    ),
}

# One row per OCR block, in document order (doc_key, seq).
BLOCKS = (
    "doc_key STRING, job_id STRING, response_no INT, seq BIGINT, block_id STRING, block_type STRING, "
    "page INT, text STRING, confidence DOUBLE, row_index INT, col_index INT, top DOUBLE, "
    "query_text STRING, relationships ARRAY<STRUCT<type: STRING, ids: ARRAY<STRING>>>"
)


def struct_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def table_schema(name: str) -> T.StructType:
    return struct_of(TABLES[name])

# Member table of the roster cell audit, merged on (nama, no_kp, tahun, parti).
MEMBERS = (
    "nama STRING, no_kp STRING, tahun STRING, parti STRING, jawatan STRING, no_telefon STRING, "
    "alamat STRING, majikan STRING, jantina STRING"
)
