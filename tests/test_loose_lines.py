"""Loose record lines of branch lists, against their pattern over rows fetched with DuckDB."""

import os
import re

import pytest
from compare import duck
from conftest import data_dir

from berkas import presets
from berkas.plans import branch_lists
from berkas.plans.ocr_blocks import BLOCKS_SQL_CTE

FOLDERS = os.environ.get("BERKAS_TEST_FOLDERS", "sf0.01,odd").split(",")

ORPHAN = re.compile(presets.ORPHAN_LINE_PATTERN, re.IGNORECASE)


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphan_lines(spark, folder):
    con = duck(data_dir(folder))
    from berkas.plans.corpus import FILTER_YEARS_SQL

    rows = con.execute(f"""
        WITH {BLOCKS_SQL_CTE},
        docs AS (SELECT doc_key FROM ({FILTER_YEARS_SQL})),
        real_pages AS (SELECT DISTINCT doc_key, page FROM blocks WHERE block_type = 'PAGE'),
        table_cells AS (
            SELECT c.doc_key, c.block_id FROM edge_list t
            JOIN blocks c ON c.doc_key = t.doc_key AND c.block_id = t.child_id AND c.page = t.page AND c.block_type = 'CELL'
            JOIN real_pages rp ON rp.doc_key = t.doc_key AND rp.page = t.page
            WHERE t.block_type = 'TABLE' AND t.rel_type = 'CHILD'),
        used AS (
            SELECT e.doc_key, e.child_id FROM edge_list e JOIN table_cells tc ON tc.doc_key = e.doc_key AND tc.block_id = e.block_id
            JOIN blocks k ON k.doc_key = e.doc_key AND k.block_id = e.child_id AND k.page = e.page AND k.block_type IN ('WORD', 'LINE')
            WHERE e.rel_type = 'CHILD')
        SELECT b.doc_key, b.block_id, b.text FROM blocks b JOIN docs USING (doc_key) JOIN real_pages USING (doc_key, page)
        WHERE b.block_type = 'LINE' AND (b.doc_key, b.block_id) NOT IN (SELECT (doc_key, child_id) FROM used)
    """).fetchall()
    want = {}
    for doc, line_id, text in rows:
        t = (text or "").strip()
        m = ORPHAN.match(t)
        if m:
            want[(doc, line_id)] = (m.group(1), m.group(2).strip(), m.group(3).strip(), m.group(4).strip())
    got = {(r.doc_key, r.line_id): (r.bil, r.parsed_rujukan_ppm, r.parsed_nama_cawangan, r.parsed_alamat_cawangan)
           for r in branch_lists.orphan_branch_lines(spark, data_dir(folder)).collect()}
    assert got == want
