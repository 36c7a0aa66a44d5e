"""Small block tables built by hand for rule tests (all values are made up)."""

from berkas import schemas

def block(doc, seq, block_id, block_type, page=1, text=None, confidence=99.0, row=None, col=None, top=0.5,
          query=None, children=None, answers=None, job="j1", response_no=1):
    rels = []
    if children is not None:
        rels.append({"type": "CHILD", "ids": list(children)})
    if answers is not None:
        rels.append({"type": "ANSWER", "ids": list(answers)})
    return {
        "doc_key": doc, "job_id": job, "response_no": response_no, "seq": seq, "block_id": block_id,
        "block_type": block_type, "page": page, "text": text, "confidence": confidence, "row_index": row,
        "col_index": col, "top": top, "query_text": query, "relationships": rels or None,
    }


def blocks_df(spark, rows):
    return spark.createDataFrame(rows, schemas.struct_of(schemas.BLOCKS))
