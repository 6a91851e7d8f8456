"""Lifecycle and entitlement jobs over a folder of tables.

Every job plans its requests against staging as read, then writes below a new
run folder in the shared working area:

* ``plan``    one row per request (the job's result),
* ``audit``   one entry per request, with its message and error flag,
* ``staging`` the next staging snapshot, never over the one read; each written
  row has its pending flag set, and dry-run requests write nothing.

Several requests on one account all take effect, so the snapshot is the one that
applying them in ``seq`` order leaves.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.operators import correlate as C
from accessflow.operators import lifecycle as L
from accessflow.operators import mapping as M
from accessflow.operators import permissions as P
from accessflow.operators.requests import op_name
from accessflow.operators.staging import insert_rows, patch_rows, request_staging_lookup as _lookup
from accessflow.plans.replay import enrich, fold_requests, outcome_rows
from accessflow.session import new_run_dir
from accessflow.sources.tables import Tables


@dataclass
class JobResult:
    plan: DataFrame
    audit: DataFrame
    staging: DataFrame
    run_dir: str


# Decisions that write when the request is no dry run.
WRITES = ("Enable", "Disable", "Delete", "Grant", "Revoke", "Update", "Backfill")


def _planned(spark: SparkSession, name: str, plan: DataFrame, op: str, requests: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    """Write plan and audit; return the run folder, the plan and its rows that write, with their ``seq``."""
    run_dir = new_run_dir(spark, name)
    plan.write.parquet(f"{run_dir}/plan")
    written = spark.read.parquet(f"{run_dir}/plan")
    sent = requests.where(op_name() == op).select("request_id", "seq", "dry_run").distinct()
    marked = written.join(sent, "request_id").withColumn("wrote", ~F.col("dry_run") & F.col("decision").isin(*WRITES))
    L.audit_entries(marked, op).write.parquet(f"{run_dir}/audit")
    return run_dir, written, marked.where("wrote")


def _run(spark: SparkSession, name: str, plan: DataFrame, op: str, requests: DataFrame, staging: DataFrame,
         patches: Callable[[DataFrame], DataFrame]) -> JobResult:
    """Plan, audit and next staging snapshot of a job whose requests on one
    account combine without regard to the row they leave in between."""
    run_dir, written, live = _planned(spark, name, plan, op, requests)
    patch = patches(live)
    columns = [c for c in patch.columns if c != "_key"]
    patch_rows(staging, patch.withColumn("_set", F.array(*map(F.lit, columns))), columns).write.parquet(f"{run_dir}/staging")
    return JobResult(written, spark.read.parquet(f"{run_dir}/audit"),
                     spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging"), run_dir)


def enable_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> JobResult:
    t = Tables(spark, root)
    return _run(spark, "enable", L.plan_enable(t.requests, t.staging, as_of), "enable", t.requests, t.staging,
                L.validity_patches)


def disable_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> JobResult:
    t = Tables(spark, root)
    return _run(spark, "disable", L.plan_disable(t.requests, t.staging, as_of), "disable", t.requests, t.staging,
                L.validity_patches)


def delete_job(spark: SparkSession, root: str) -> JobResult:
    t = Tables(spark, root)
    return _run(spark, "delete", L.plan_delete(t.requests, t.staging), "delete", t.requests, t.staging, L.deletion_patches)


def apply_planned_updates(spark: SparkSession, compared: DataFrame, staging: DataFrame, as_of: str, run_dir: str,
                          spec: M.MappingSpec = M.MappingSpec()) -> tuple[DataFrame, DataFrame]:
    """Write ``compare_updates`` rows and the staging they leave; return both as read back."""
    compared.write.parquet(f"{run_dir}/compared")
    compared = spark.read.parquet(f"{run_dir}/compared")
    L.apply_updates(compared, staging, as_of, spec).write.parquet(f"{run_dir}/staging")
    return compared, spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging")


def update_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF,
               spec: M.MappingSpec = M.MappingSpec()) -> JobResult:
    t = Tables(spark, root)
    requests = L.with_person(L.requests_of(t.requests, "update"), t.persons, spec)
    compared = L.compare_updates(requests, t.staging, C.target_accounts(t.users, t.users_ext), spec)
    compared, staging = apply_planned_updates(spark, compared, t.staging, as_of, new_run_dir(spark, "updates"), spec)
    run_dir, written, _ = _planned(spark, "update", L.update_plan(compared), "update", t.requests)
    return JobResult(written, spark.read.parquet(f"{run_dir}/audit"), staging, run_dir)


def permission_job(spark: SparkSession, root: str, op: str, kind: str) -> JobResult:
    t = Tables(spark, root)
    planner = P.plan_grant if op == "grant" else P.plan_revoke
    return _run(spark, f"{op}-{kind}", planner(t.requests, t.staging, kind), op, t.requests, t.staging,
                lambda live: P.list_patches(live, op, kind))


def enable_accounts(spark: SparkSession, root: str) -> DataFrame:
    return enable_job(spark, root).plan


def disable_accounts(spark: SparkSession, root: str) -> DataFrame:
    return disable_job(spark, root).plan


def delete_accounts(spark: SparkSession, root: str) -> DataFrame:
    return delete_job(spark, root).plan


def update_accounts(spark: SparkSession, root: str) -> DataFrame:
    return update_job(spark, root).plan


def grant_group_permissions(spark: SparkSession, root: str) -> DataFrame:
    return permission_job(spark, root, "grant", "group").plan


def revoke_group_permissions(spark: SparkSession, root: str) -> DataFrame:
    return permission_job(spark, root, "revoke", "group").plan


def grant_zone_permissions(spark: SparkSession, root: str) -> DataFrame:
    return permission_job(spark, root, "grant", "zone").plan


def revoke_zone_permissions(spark: SparkSession, root: str) -> DataFrame:
    return permission_job(spark, root, "revoke", "zone").plan


def attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.attribute_changes(t.requests, t.persons, t.staging, C.target_accounts(t.users, t.users_ext))


def has_permission(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return P.has_permission(t.requests, t.staging)


def request_staging_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _lookup(t.requests, t.staging)


def backfill_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> JobResult:
    """Insert the missing staging rows of accounts that updates name but staging
    lacks, with update-mapped columns and the table's defaults.

    The plan lists dry-run requests' accounts too; only live requests write.
    """
    t = Tables(spark, root)
    requests = L.with_person(L.requests_of(t.requests, "update"), t.persons)
    run_dir = new_run_dir(spark, "backfill")
    L.compare_updates(requests, t.staging, C.target_accounts(t.users, t.users_ext)).where(
        F.col("staging_matches") == 0).write.parquet(f"{run_dir}/compared")
    compared = spark.read.parquet(f"{run_dir}/compared")
    checked = M.conform(L.backfill_rows(compared.where(~F.col("dry_run"))).drop("source"))
    inserts = insert_rows(checked.where(F.col("valid")).drop("valid", "violations"), as_of)
    checked.where(~F.col("valid")).write.parquet(f"{run_dir}/quarantine")
    t.staging.select(*schemas.STAGING_NAMES).unionByName(inserts).write.parquet(f"{run_dir}/staging")
    plan = L.backfill_rows(compared).select("ExtID", "dtActivation", "dtExpiration", "source")
    return JobResult(plan, spark.createDataFrame([], "request_id long, message string, is_error boolean"),
                     spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging"), run_dir)


def backfill_staging(spark: SparkSession, root: str) -> DataFrame:
    return backfill_job(spark, root).plan


def provision_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF,
                  spec: M.MappingSpec = M.MappingSpec()) -> JobResult:
    """Create for every person: insert new rows, overwrite create-mapped columns
    of rows staged under the employee id, and leave correlated accounts alone.
    Rows breaking the staging rules are errors, set aside with their violations."""
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "provision")
    L.plan_create(t.persons, C.target_accounts(t.users, t.users_ext), t.staging, spec).write.parquet(f"{run_dir}/decided")
    L.with_write_errors(spark.read.parquet(f"{run_dir}/decided")).write.parquet(f"{run_dir}/plan")
    planned = spark.read.parquet(f"{run_dir}/plan")
    message = F.format_string("create %s: %s%s", F.to_json(F.struct(F.col("account_ref").alias("ref"))), F.col("decision"),
                              F.when(F.size("violations") > 0, F.concat(F.lit("; not written: "), F.array_join("violations", ", ")))
                              .otherwise(""))
    planned.select("ExternalId", message.alias("message"), "is_error").write.parquet(f"{run_dir}/audit")
    planned.where(F.size("violations") > 0).write.parquet(f"{run_dir}/quarantine")

    columns = planned.schema["_values"].dataType.names
    rows = planned.where(~F.col("is_error")).select("decision", F.col("account_ref").alias("ExtID"), "_values.*")
    inserts = insert_rows(rows.where(F.col("decision") == "Create").drop("decision"), as_of)
    patches = rows.where(F.col("decision") == "Create-Update").select(
        match_key("ExtID").alias("_key"), F.array(*map(F.lit, columns)).alias("_set"), *columns)
    patch_rows(t.staging, patches, columns).unionByName(inserts).write.parquet(f"{run_dir}/staging")
    return JobResult(planned.select("ExternalId", "account_ref", "match_count", "decision", "is_error"),
                     spark.read.parquet(f"{run_dir}/audit"),
                     spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging"), run_dir)


def provision_accounts(spark: SparkSession, root: str) -> DataFrame:
    return provision_job(spark, root).plan


def preview(requests: DataFrame, persons: DataFrame, accounts: DataFrame, staging: DataFrame,
            as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Dry run: plan every dry-run request as its job would; nothing is written.

    Dry-run requests never change state, so folding only them plans each one
    against staging as read, with the same rules as every job, in one pass.
    """
    dry = requests.where(F.col("dry_run"))
    outcomes = outcome_rows(fold_requests(enrich(dry, persons, accounts, as_of), staging, outcomes_only=True))
    ref = F.when(F.col("op") == "create", F.coalesce(F.col("account_ref"), F.lit("PLACEHOLDER"))) \
        .otherwise(F.col("account_ref"))
    return outcomes.select("request_id", "op", ref.alias("account_ref"), "decision", "is_error")


def preview_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return preview(t.requests, t.persons, C.target_accounts(t.users, t.users_ext), t.staging)
