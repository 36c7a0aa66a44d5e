"""Jobs about parties as a whole: their register, profiles, people and constitutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berkas.operators import parties as P
from berkas.operators import revisions
from berkas.plans import constitutions, runs
from berkas.plans.branch_lists import BranchJob
from berkas.plans.comparisons import current_party_details
from berkas.plans.context import Job
from berkas.plans.rosters import RosterJob
from berkas.sources import store
from berkas.sources.state import Change


def merge_party_registry(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge parties that are registered under several spellings; returns the row that stays for each id.

    Saves the merged register, and in ``party_id_map`` the id that now stands for each id
    ever merged. Merging again changes nothing.
    """
    state = runs.open_state(spark, root, state_dir or store.scratch_folder(spark, "party-registry"))
    registry = state.read("party_registry")
    found = P.merged_registry(registry, state.inputs.object_keys).checkpoint()
    names = found.filter("id = kept_id").select("id", "s3_party_name", "party_name")
    merged = names.join(registry.select("id", "created_date", "modified_date"), "id").select(*registry.columns)
    ids = found.select("id", "kept_id")
    if state.has("party_id_map"):
        # ids merged earlier follow the row that they were merged into
        gone = state.read("party_id_map").join(ids.select("id"), "id", "left_anti").withColumnRenamed("kept_id", "via")
        ids = ids.unionByName(gone.join(ids.withColumnRenamed("id", "via"), "via").select("id", "kept_id"))
    state.save({"party_registry": Change(merged), "party_id_map": Change(ids)})
    return found


def party_profiles(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Publish one record per party with what its filings say today."""
    state = runs.open_state(spark, root, state_dir or store.scratch_folder(spark, "party-profiles"))
    rosters = RosterJob(spark, root)
    rosters.jobs, rosters.routes
    branch_job = BranchJob.sharing(rosters)
    members = rosters.members().withColumn("year", P.folder_year("tahun"))
    branches = branch_job.accepted.join(branch_job.branch_docs.select("doc_key", "party_name", "year"), "doc_key")
    profiles = P.party_profiles(rosters.routes, current_party_details(spark, root), members, branches)
    return state.save({"results/party_profiles": Change(profiles)}).read("results/party_profiles")


def committee_people(spark: SparkSession, root: str) -> DataFrame:
    """Who serves on which parties' committees, despite misread identity numbers."""
    job = RosterJob(spark, root)
    return P.committee_people(job.members(), job.materialize)


def constitution_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines added to and removed from each party's constitution since its previous filing."""
    job = Job(spark, root)
    return revisions.constitution_changes(job.materialize(constitutions.texts(job, skip_processed=False)))
