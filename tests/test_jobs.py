"""Jobs over a folder: what they write next to their plan."""

import os

import pytest
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions.dates import DEFAULT_AS_OF
from accessflow.plans import lifecycle as PL
from builders import staging_df, staging_row, ts


def _keyed(df):
    return {r["ExtID"].lower(): r for r in df.collect()}


def test_provision_writes_valid_creates_and_overwrites_create_updates(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    res = PL.provision_job(spark, root, as_of="2024-01-15 12:00:00")
    before = _keyed(spark.read.schema(schemas.STAGING).parquet(f"{root}/staging.parquet"))
    after = _keyed(res.staging)
    plan = {r["ExternalId"]: r for r in res.plan.collect()}
    rejected = {r["ExternalId"] for r in spark.read.parquet(f"{res.run_dir}/quarantine").collect()}
    creates = [p for p in plan.values() if p["decision"] == "Create" and p["ExternalId"] not in rejected]
    assert creates
    assert len(after) == len(before) + len(creates)
    for p in creates:
        row = after[p["account_ref"].lower()]
        assert row["pending"] == 1 and row["Action"] == 3 and row["Dummy2"] == p["ExternalId"]
        assert str(row["dtActivation"]) == "2099-12-01 00:00:00" and row["STKE_Period"] == 30
    for p in plan.values():
        key = (p["account_ref"] or "").lower()
        if p["decision"] == "Create-Update" and p["ExternalId"] not in rejected:
            row, old = after[key], before[key]
            assert row["pending"] == 1 and row["Title"] == p["ExternalId"]
            assert row["ProcessedDateTime"] == old["ProcessedDateTime"] and row["ErrorCode"] == old["ErrorCode"]
        if p["decision"] == "Correlate":
            assert after[key] == before[key]
    assert res.audit.count() == len(plan)


def test_enable_writes_only_changed_rows_and_keeps_feedback(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    res = PL.enable_job(spark, root)
    before = _keyed(spark.read.schema(schemas.STAGING).parquet(f"{root}/staging.parquet"))
    after = _keyed(res.staging)
    assert set(after) == set(before)
    plan = res.plan.collect()
    live = {r["request_id"] for r in spark.read.parquet(f"{root}/requests.parquet").where("NOT dry_run").collect()}
    enabled = {r["account_ref"].lower() for r in plan if r["decision"] == "Enable" and r["request_id"] in live}
    assert enabled
    for key in enabled:
        row, old = after[key], before[key]
        assert row["pending"] == 1 and row["dtExpiration"] is None and row["Action"] == 3
        assert (row["ProcessedDateTime"], row["ErrorCode"], row["ErrorMessage"]) == (
            old["ProcessedDateTime"], old["ErrorCode"], old["ErrorMessage"])
    touched_by_any = {r["account_ref"].lower() for r in plan if r["account_ref"]}
    for key, row in after.items():
        if key not in touched_by_any:
            assert row == before[key]
    assert res.audit.count() == len(plan) == res.plan.select("request_id").distinct().count()


def test_delete_marks_rows_and_keeps_lists(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    res = PL.delete_job(spark, root)
    before = _keyed(spark.read.schema(schemas.STAGING).parquet(f"{root}/staging.parquet"))
    after = _keyed(res.staging)
    live = {r["request_id"] for r in spark.read.parquet(f"{root}/requests.parquet").where("NOT dry_run").collect()}
    deleted = {r["account_ref"].lower() for r in res.plan.where(F.col("decision") == "Delete").collect()
               if r["request_id"] in live}
    assert deleted
    for key in deleted:
        row, old = after[key], before[key]
        assert row["Action"] == 4 and row["pending"] == 1
        assert row["ExtAccessLevelIDList"] == old["ExtAccessLevelIDList"] and row["ExtZoneIDList"] == old["ExtZoneIDList"]
        assert row["dtActivation"] == old["dtActivation"]


def test_many_grants_on_one_account_fill_the_list(spark, scratch):
    """Made-up requests: repeats, another spelling, a dry run, and more ids than the cell holds."""
    staging_df(spark, [staging_row("A1", ExtZoneIDList="Z1, Z2,")]).write.parquet(f"{scratch}/staging.parquet")
    ids = ["Z3", "z3", "Z1", "x" * 600, "y" * 600, "Z4", "Z5"]
    rows = [(i, i, ts("2024-01-01"), "grant", "P", "a1", "zone", z, None, z == "Z5") for i, z in enumerate(ids)]
    spark.createDataFrame(rows, schemas.REQUESTS).write.parquet(f"{scratch}/requests.parquet")
    job = PL.permission_job(spark, scratch, "grant", "zone")
    assert job.staging.collect()[0]["ExtZoneIDList"] == f"Z1,Z2,Z3,{'x' * 600},Z4"
    audit = {r["request_id"]: r["message"] for r in job.audit.collect()}
    assert audit[6].endswith("Grant; nothing written") and audit[0].endswith("Grant")


def test_backfill_inserts_missing_rows_with_defaults(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    res = PL.backfill_job(spark, root, as_of="2024-01-15 12:00:00")
    before = _keyed(spark.read.schema(schemas.STAGING).parquet(f"{root}/staging.parquet"))
    after = _keyed(res.staging)
    rows = res.plan.collect()
    inserted = set(after) - set(before)
    assert inserted and inserted <= {r["ExtID"].lower() for r in rows}
    for key in inserted:
        row = after[key]
        assert row["pending"] == 1 and row["dtExpiration"] is None and row["dtActivation"] is not None
        assert row["Dummy1"] == "IAM-SYNC" and row["NewKeyIsCancellableThroughBL"] is True
    assert all(r["source"] != "MultipleFound" or r["ExtID"].lower() not in inserted for r in rows)
