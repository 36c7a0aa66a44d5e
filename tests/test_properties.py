"""Properties: results do not depend on input row order or partitioning, and one
document's result does not depend on the other documents."""

from compare import _norm
from conftest import data_dir
from pyspark.sql import functions as F

from berkas.plans.branch_lists import BranchJob
from berkas.plans.certificates import CertificateJob, all_accepted
from berkas.plans.context import Job
from berkas.plans.rosters import RosterJob


def _rows(df):
    cols = df.columns
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def _shuffled(spark, root, seed):
    pages = Job(spark, root).t.ocr_responses
    return pages.orderBy(F.rand(seed)).repartition(5)


def test_row_order_and_partitioning_do_not_matter(spark):
    root = data_dir("sf0.01")
    for seed in (1, 2):
        over = {"ocr_responses": _shuffled(spark, root, seed)}
        assert _rows(BranchJob(spark, root, over).accepted) == _rows(BranchJob(spark, root).accepted)
        assert _rows(RosterJob.pending(spark, root, over).members()) == _rows(RosterJob.pending(spark, root).members())
        assert _rows(all_accepted(CertificateJob(spark, root, over))) == _rows(all_accepted(CertificateJob(spark, root)))


def test_a_document_alone_gives_the_same_rows(spark):
    root = data_dir("sf0.01")
    full = BranchJob(spark, root)
    some = [r.doc_key for r in full.accepted.select("doc_key").distinct().orderBy("doc_key").limit(2).collect()]
    for doc in some:
        alone = BranchJob(spark, root, {"ocr_responses": full.t.ocr_responses.filter(F.col("doc_key") == doc)})
        assert _rows(alone.accepted) == _rows(full.accepted.filter(F.col("doc_key") == doc))
        assert _rows(alone.review) == _rows(full.review.filter(F.col("doc_key") == doc))
