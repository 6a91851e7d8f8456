"""Target accounts that provisioning can't handle by itself: unknown to staging, or several of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.text import normalize_nulls
from accessflow.operators import correlate as C
from accessflow.operators import mapping as M
from accessflow.operators.adoption import adoptable_accounts, id_lists
from accessflow.operators.duplicate_accounts import LISTS, decide_duplicates, duplicate_accounts
from accessflow.operators.staging import insert_rows, patch_rows
from accessflow.session import new_run_dir
from accessflow.sources.tables import Tables


def permission_lists(t: Tables, owners: DataFrame, owner: str, managed_only: bool) -> tuple[DataFrame, DataFrame]:
    """Staging lists of the groups and zones that the accounts of each ``owner`` are in."""
    wanted = F.col("ManagedByDBSync") | F.lit(not managed_only)
    return (
        id_lists(t.users_groups.where(wanted).withColumnRenamed("id_group", "id"), t.groups_ext.toDF("id", "name"),
                 owners, owner, "ExtAccessLevelIDList"),
        id_lists(t.users_zones.where(wanted).withColumnRenamed("id_zone", "id"),
                 t.zones.select(F.col("id_zone").alias("id"), F.col("ExtZoneID").alias("name")), owners, owner, "ExtZoneIDList"))


def adoption_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Insert people's accounts that only the target knows into the next staging snapshot.

    Returns the adopted rows, each with ``valid`` and its violations, and the
    snapshot. Rows that staging can't hold go to ``quarantine`` in the run folder.
    """
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "adoption")
    adoptable_accounts(t.persons, C.target_accounts(t.users, t.users_ext), t.staging).write.parquet(f"{run_dir}/accounts")
    accounts = spark.read.parquet(f"{run_dir}/accounts")
    groups, zones = permission_lists(t, accounts, "id_user", managed_only=True)
    M.conform(accounts.join(groups, "id_user", "left").join(zones, "id_user", "left")).write.parquet(f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")
    rows.where("not valid").write.parquet(f"{run_dir}/quarantine")
    texts = {c.name: normalize_nulls(F.col(c.name), "insert") for c in schemas.STAGING_COLUMNS if c.max_length and c.name in rows.columns}
    inserts = insert_rows(rows.where("valid").withColumns(texts), as_of)
    t.staging.select(*schemas.STAGING_NAMES).unionByName(inserts).write.parquet(f"{run_dir}/staging")
    return rows, spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging")


def adopt_target_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The adopted accounts with their validity and permissions, and whether staging can hold them."""
    rows, _ = adoption_job(spark, root)
    return rows.select("ExternalId", "ExtID", "dtActivation", "dtExpiration", "MobileAppType",
                       "ExtAccessLevelIDList", "ExtZoneIDList", "valid")


def merge_job(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Merge each person's target accounts into one; returns the decisions and the next staging snapshot.

    The kept account is staged with the access of all enabled ones, the others
    for deletion, whether staging had a row for them or not. Unclear people are
    set aside in ``manual`` in the run folder, without a write.
    """
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "merge-accounts")
    duplicate_accounts(t.persons, C.target_accounts(t.users, t.users_ext), as_of).write.parquet(f"{run_dir}/owned")
    owned = spark.read.parquet(f"{run_dir}/owned")
    lists = permission_lists(t, owned.where("(kept or enabled) and not unclear"), "ExternalId", managed_only=False)
    decide_duplicates(owned, *lists).write.parquet(f"{run_dir}/decided")
    decided = spark.read.parquet(f"{run_dir}/decided")
    decided.where("decision = 'Manual'").write.parquet(f"{run_dir}/manual")

    keep = F.col("decision") == "Keep"
    rows = decided.where("decision != 'Manual'").withColumns({
        "_key": match_key("ExtID"), "Action": F.when(keep, 3).otherwise(4),
        "_set": F.when(keep, F.array(*map(F.lit, ("Action", *LISTS)))).otherwise(F.array(F.lit("Action"))),
        "dtActivation": F.coalesce("dtActivation", D.ts_ntz(D.NOT_YET_ACTIVE)), "dtExpiration": D.stored_expiration(F.col("dtExpiration")),
        "MobileAppType": F.greatest(F.col("MobileAppType") - 1, F.lit(0))})
    staged = t.staging.select(match_key("ExtID").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    inserts = insert_rows(rows.join(staged, "_key", "left_anti"), as_of)
    patch_rows(t.staging, rows, ["Action", *LISTS]).unionByName(inserts).write.parquet(f"{run_dir}/staging")
    return decided, spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging")


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """What happens to each account of people who own several."""
    decided, _ = merge_job(spark, root)
    return decided.select("ExternalId", "id_user", "ExtID", "decision", *LISTS)
