"""Access review, drift and staging health jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import access as A
from accessflow.operators import correlate as C
from accessflow.operators import mapping as M
from accessflow.operators import requests as Rq
from accessflow.operators import review as V
from accessflow.operators import staging as S
from accessflow.session import new_run_dir
from accessflow.sources.tables import Tables


def expired_accounts_with_access(spark: SparkSession, root: str) -> DataFrame:
    return V.expired_accounts_with_access(Tables(spark, root).staging)


def never_enabled_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.never_enabled_accounts(t.staging, t.users_ext)


def target_staging_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.target_staging_drift(C.target_accounts(t.users, t.users_ext), t.staging)


def permission_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.permission_drift(t.staging, t.users_ext, t.users_groups, t.groups_ext)


def zone_permission_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.zone_permission_drift(t.staging, t.users_ext, t.users_zones, t.zones)


def unknown_permission_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.unknown_permission_ids(t.staging, t.groups_ext, t.zones)


def permission_list_health(spark: SparkSession, root: str) -> DataFrame:
    return V.permission_list_health(Tables(spark, root).staging)


def person_access_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.person_access_summary(t.persons, C.target_accounts(t.users, t.users_ext), t.staging,
                                   t.users_groups, t.users_zones)


def orphan_account_access(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.orphan_account_access(C.target_accounts(t.users, t.users_ext), t.persons, t.users_groups, t.users_zones)


def unknown_permission_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return V.unknown_permission_requests(t.requests, t.groups_ext, t.zones)


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    return S.pending_changes(Tables(spark, root).staging)


def flatten_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_staging_rows(Tables(spark, root).staging)


def repair_validity(spark: SparkSession, root: str) -> DataFrame:
    return S.repair_validity(Tables(spark, root).staging)


def duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return S.duplicate_names(Tables(spark, root).staging)


def compose_surnames(spark: SparkSession, root: str) -> DataFrame:
    return M.compose_surnames(Tables(spark, root).persons)


def map_create_accounts(spark: SparkSession, root: str) -> DataFrame:
    return M.map_create_accounts(Tables(spark, root).persons)


def conform_staging(spark: SparkSession, root: str) -> DataFrame:
    """Check every person's create-mapped account against the staging rules.

    Writes the valid rows, cast to staging types, and the violators with their
    violations below a new run folder; returns one verdict per person.
    """
    run = new_run_dir(spark, "conform")
    mapped = M.map_create_accounts(Tables(spark, root).persons).withColumn("ExtID", F.col("ExternalId"))
    M.conform(mapped).write.parquet(f"{run}/checked")
    checked = spark.read.parquet(f"{run}/checked")
    valid, violators = M.split_conformed(checked)
    valid.write.parquet(f"{run}/valid")
    violators.write.parquet(f"{run}/quarantine")
    return checked.select("ExternalId", "valid", "violations")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validate every distinct request; invalid ones are also written, with
    their reason, to a quarantine table below a new run folder."""
    run = new_run_dir(spark, "validate")
    Rq.validate_requests(Tables(spark, root).requests).write.parquet(f"{run}/verdicts")
    verdicts = spark.read.parquet(f"{run}/verdicts")
    verdicts.where(~F.col("valid")).select("request_id", "op", "reason").write.parquet(f"{run}/quarantine")
    return verdicts


def lifecycle_dates(spark: SparkSession, root: str) -> DataFrame:
    return Rq.lifecycle_dates(Tables(spark, root).requests)


def out_of_order_requests(spark: SparkSession, root: str) -> DataFrame:
    return Rq.out_of_order_requests(Tables(spark, root).requests)


def evaluation_access_impact(spark: SparkSession, root: str, system: str = "DoorAccess") -> DataFrame:
    t = Tables(spark, root)
    return A.evaluation_access_impact(t.evaluation, t.persons, C.target_accounts(t.users, t.users_ext), t.users_groups,
                                      t.groups_ext, system)


def department_access_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.department_access_profile(t.persons, t.users, t.users_groups)


def contract_access_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.contract_access_mismatch(t.persons, C.target_accounts(t.users, t.users_ext), t.users_groups, t.users_zones)


def verify_target_import(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.verify_target_import(t.staging, C.target_accounts(t.users, t.users_ext))
