"""Synchronising everyone under an installation's own field mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.text import normalize_nulls
from accessflow.operators import correlate as C
from accessflow.operators import lifecycle as L
from accessflow.operators import mapping as M
from accessflow.plans.lifecycle import apply_planned_updates, provision_job
from accessflow.sources.tables import Tables

# A common installation: the department follows the person, the job title is set
# once, and a phone number may be changed by hand after the account exists.
DEPARTMENT_AND_TITLE = M.MappingSpec(
    create={"Dummy3": "PrimaryContract.Department.ExternalId", "Dummy4": "PrimaryContract.Title.Name"},
    update={"Dummy3": "PrimaryContract.Department.ExternalId", "PhoneNumber": None},
)
SHOWN = ("Dummy3", "Dummy4", "PhoneNumber")


def sync_custom_mapping(spark: SparkSession, root: str, spec: M.MappingSpec = DEPARTMENT_AND_TITLE,
                        as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Provision everyone, then update everyone from the staging that left, under one mapping.

    One row per person with both decisions and the staging values of ``SHOWN``
    after the update, which tell whether customised values survived it. People
    whose provisioning failed are not updated. Each step writes its own next
    staging snapshot.
    """
    t = Tables(spark, root)
    provisioned = provision_job(spark, root, as_of, spec)
    failed = provisioned.plan.where("is_error")
    # One live and valid update request for each provisioned person.
    requests = provisioned.plan.where(~F.col("is_error")).select(
        "ExternalId", "account_ref", F.col("decision").alias("create_decision"), F.col("ExternalId").alias("person_id"),
        F.lit(0).alias("seq"), F.col("ExternalId").alias("request_id"), F.lit(False).alias("dry_run"),
        F.lit(None).cast("string").alias("invalid"))
    compared = L.compare_updates(L.with_person(requests, t.persons, spec), provisioned.staging,
                                 C.target_accounts(t.users, t.users_ext), spec, keep=SHOWN)
    compared, _ = apply_planned_updates(spark, compared, provisioned.staging, as_of, f"{provisioned.run_dir}/updated", spec)

    plan = L.update_plan(compared, "ExternalId", "create_decision", *[F.col("_before")[c].alias(f"_old_{c}") for c in SHOWN],
                         *[(F.col("_person")[c] if c in M.update_columns(spec) else F.lit(None)).alias(f"_new_{c}") for c in SHOWN])
    after = [normalize_nulls(F.when(F.array_contains("changed_columns", c), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")),
                             "update").alias(c) for c in SHOWN]
    return plan.select(
        "ExternalId", "account_ref", "create_decision", "is_error", F.col("decision").alias("update_decision"),
        "changed_columns", *after,
    ).unionByName(failed.select("ExternalId", "account_ref", F.col("decision").alias("create_decision"), "is_error"),
                  allowMissingColumns=True)
