"""Inventories from a real folder tree and OCR results from per-document JSON files."""

import json
import os
import uuid

import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from berkas.sources import inventory, ocr


def test_folder_tree_inventory(spark, scratch):
    root = os.path.join(scratch, f"tree-{uuid.uuid4().hex}")
    # made-up scanned files under a registry-like tree
    names = ["Parti A/Induk/Sijil/2016/Sijil Pendaftaran/a.PDF", "Parti A/Cawangan/KMC/2015/x/b.pdf",
             "Parti B/Induk/Senarai AJK/2019/c.txt"]
    for n in names:
        os.makedirs(os.path.dirname(os.path.join(root, n)), exist_ok=True)
        with open(os.path.join(root, n), "wb") as fh:
            fh.write(b"%PDF-1.4 test")
    keys = {r.object_key: r.size_bytes for r in inventory.list_objects(spark, root).collect()}
    assert keys == {n: 13 for n in names}
    pdfs = {r.object_key for r in inventory.list_objects(spark, root, "*.[pP][dD][fF]").collect()}
    assert pdfs == set(names[:2])


def test_response_files_flatten_like_the_table(spark, scratch):
    src = data_dir("sf0.001")
    table = pq.read_table(os.path.join(src, "ocr_responses.parquet")).to_pylist()
    good = sorted({r["doc_key"] for r in table if r["job_status"] == "SUCCEEDED" and r["blocks"]})[:3]
    root = os.path.join(scratch, f"responses-{uuid.uuid4().hex}")
    for doc in good:
        pages = {}
        for r in table:
            if r["doc_key"] == doc:
                pages[r["response_no"]] = r
        body = [{"JobStatus": p["job_status"], "StatusMessage": p["status_message"], "NextToken": p["next_token"],
                 "DocumentMetadata": {"Pages": p["document_pages"]},
                 "Blocks": [{k: v for k, v in b.items()} for b in p["blocks"]]}
                for _, p in sorted(pages.items())]
        path = os.path.join(root, doc + ".json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump(body, fh, ensure_ascii=False)
    # a made-up broken file: it must be reported, not dropped
    os.makedirs(os.path.join(root, "Parti Rosak"), exist_ok=True)
    with open(os.path.join(root, "Parti Rosak", "x.pdf.json"), "w") as fh:
        fh.write("{not json")
    responses = ocr.read_response_files(spark, root)
    blocks = ocr.read_blocks(responses).select("doc_key", "seq", "block_id", "text", "confidence")
    expected = ocr.read_blocks(spark.read.parquet(os.path.join(src, "ocr_responses.parquet"))).filter(
        F.col("doc_key").isin(good)).select("doc_key", "seq", "block_id", "text", "confidence")
    assert blocks.exceptAll(expected).count() == 0 and expected.exceptAll(blocks).count() == 0
    failed = {r.doc_key: r.reason for r in ocr.split_failed_jobs(responses).collect()}
    assert list(failed) == ["Parti Rosak/x.pdf"]
