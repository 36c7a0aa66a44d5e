"""Shared inputs of the jobs: the tables of one folder and the frames derived from them.

A ``Job`` is built per call from ``(spark, root)``. Its derived frames are lazy
DataFrames planned from the raw tables, except the few that many branches of one plan
read (the per-document job summary, a job's document blocks, small header maps): those
are written once to the session's checkpoint folder (``materialize``) and read back
from there. Only configuration (header vocabularies, after a size check) and scalars
reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas import presets
from berkas.functions import text as tx
from berkas.operators import corpus
from berkas.session import materialize, tune
from berkas.sources import ocr
from berkas.sources.tables import Tables


class Job:
    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = tune(spark)
        self.root = root
        self.t = Tables(spark, root, overrides)

    # frames that only depend on the input tables, shared between jobs of one run
    SHARED = ("blocks", "jobs", "routes", "docs_with_blocks", "processed", "party_ids")

    @classmethod
    def sharing(cls, other: "Job"):
        """A job of this kind over the same tables that reuses what ``other`` already
        derived (the job summary, blocks and routing), instead of deriving it again."""
        job = cls.__new__(cls)
        job.spark, job.root, job.t = other.spark, other.root, other.t
        for name in cls.SHARED:
            if name in other.__dict__:
                job.__dict__[name] = other.__dict__[name]
        return job

    @cached_property
    def blocks(self) -> DataFrame:
        return ocr.read_blocks(self.t.ocr_responses)

    @cached_property
    def jobs(self) -> DataFrame:
        """Per document: latest job, its status and message, and its block count.

        One row per document, read once from the result pages (the nested block lists
        are the costly column) and kept in the checkpoint folder for the whole job."""
        return self.materialize(ocr.job_status(self.t.ocr_responses))

    @cached_property
    def routes(self) -> DataFrame:
        return corpus.route_documents(self.t.object_keys)

    @cached_property
    def docs_with_blocks(self) -> DataFrame:
        """Documents whose latest readable job returned at least one block."""
        return self.jobs.filter(
            F.col("job_status").isin(presets.GOOD_JOB_STATES) & (F.col("n_good_blocks") > 0)
        ).select("doc_key")

    def with_blocks(self, docs: DataFrame) -> DataFrame:
        return docs.join(self.docs_with_blocks, "doc_key", "left_semi")

    def blocks_of(self, docs: DataFrame) -> DataFrame:
        """Blocks of ``docs`` only: the result pages are restricted to those documents
        before they are flattened, so a job explodes only the pages it reads."""
        return ocr.read_blocks(ocr.pages_of(self.t.ocr_responses, docs.select("doc_key")))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and read it from there.

        Jobs whose plans use one derived frame many times (the blocks of their
        documents) cut the lineage here: later stages neither recompute nor re-shuffle
        it, since the written frame keeps its ``doc_key`` partitioning.
        """
        return materialize(df)

    def family_docs(self, family: str, exact_depth: int | None = None) -> DataFrame:
        docs = self.routes.filter(F.col("family") == family)
        if exact_depth is not None:
            docs = docs.filter(F.size(tx.segments("doc_key")) == exact_depth)
        return docs

    @cached_property
    def branch_docs(self) -> DataFrame:
        """Branch-list documents under an eligible year folder (any OCR state)."""
        return corpus.filter_years(self.routes)

    @cached_property
    def roster_docs(self) -> DataFrame:
        return self.family_docs("ajk")

    @cached_property
    def constitution_docs(self) -> DataFrame:
        return self.family_docs("perlembagaan")

    @cached_property
    def party_ids(self) -> DataFrame:
        return corpus.party_ids(self.t.party_registry)

    def with_party_id(self, docs: DataFrame, default=None) -> DataFrame:
        return corpus.attach_party_id(docs, self.t.party_registry, default=default)

    @cached_property
    def processed(self) -> DataFrame:
        return corpus.processed_paths(self.t.processed_files)

    def unprocessed(self, docs: DataFrame) -> DataFrame:
        """Documents the ledger does not mark as processed."""
        return docs.join(self.processed, "doc_key", "left_anti")

    def cert_routes(self, family: str) -> DataFrame:
        """Certificate documents of one family, as the family's job reads them.

        Branch certificates sit directly in their year folder; flag permits are read only
        from the one type folder picked per party and year.
        """
        docs = self.routes.filter(F.col("family") == family)
        if family in presets.BRANCH_FAMILIES:
            docs = docs.filter(F.size(tx.segments("doc_key")) == 6)
        if family == "bendera":
            pick = corpus.first_matching_folder(self.t.object_keys, "bendera").select(
                "party_name", "year_directory", "type_folder"
            )
            docs = docs.join(pick, ["party_name", "year_directory", "type_folder"], "left_semi")
        return docs

    @cached_property
    def all_cert_routes(self) -> DataFrame:
        """Every certificate document with each family its path names (no folder pick)."""
        families = presets.HEAD_OFFICE_FAMILIES + list(presets.BRANCH_FAMILIES)
        docs = self.routes.filter(F.col("family").isin(families))
        branch = F.col("family").isin(list(presets.BRANCH_FAMILIES))
        return docs.filter(~branch | (F.size(tx.segments("doc_key")) == 6))
