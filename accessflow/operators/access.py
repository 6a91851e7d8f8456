"""Who holds which door access, against the evaluation, the department and the contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.operators import correlate as C


def uniquely_named_owners(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """ExternalId, id_user and lower-cased display name of people who own exactly
    one account and share their name with nobody."""
    people = C.distinct_persons(persons, ("DisplayName",)).select("ExternalId", F.lower("DisplayName").alias("_name"))
    alone = people.where(F.col("_name").isNotNull()).groupBy("_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("ExternalId").alias("ExternalId")).where("n = 1")
    return C.match_accounts(alone, accounts, ()).where("match_count = 1").select("ExternalId", "_account.id_user", "_name")


def evaluation_access_impact(evaluation: DataFrame, persons: DataFrame, accounts: DataFrame, users_groups: DataFrame,
                             groups_ext: DataFrame, system: str = "DoorAccess") -> DataFrame:
    """What enforcing the evaluation would change, per person, entitlement and operation.

    The evaluation names people only, so those who share a name are left out.
    """
    rows = evaluation.where(
        (F.lower("System") == system.lower()) & (F.lower("Type") == "permission")
        & F.lower("Operation").isin("grant", "revoke", "unchanged") & (F.col("EntitlementName") != "")
    ).select(F.lower("Person").alias("_name"), F.lower("EntitlementName").alias("entitlement"),
             F.lower("Operation").alias("operation")).distinct()
    wished = rows.join(uniquely_named_owners(persons, accounts), "_name")
    groups = groups_ext.select(F.lower("ExtID").alias("entitlement"), "id_group")
    held = wished.join(groups, "entitlement", "left").join(
        users_groups.withColumn("_held", F.lit(True)), ["id_user", "id_group"], "left")
    decided = held.groupBy("ExternalId", "entitlement", "operation").agg(
        F.coalesce(F.bool_or("_held"), F.lit(False)).alias("held"),
        F.coalesce(F.bool_or("ManagedByDBSync"), F.lit(False)).alias("_managed"))
    operation = F.col("operation")
    effect = (F.when((operation == "grant") & ~F.col("held"), "Gain").when((operation == "revoke") & F.col("_managed"), "Loss")
              .when((operation == "unchanged") & ~F.col("held"), "Missing").otherwise("None"))
    return decided.select("ExternalId", "entitlement", "operation", "held", effect.alias("effect"))


def department_access_profile(persons: DataFrame, users: DataFrame, users_groups: DataFrame) -> DataFrame:
    """How many people of each department hold each group, next to the share overall.

    People count once however many accounts they have. The holders of a large
    group are counted before they meet, so a group that everyone has is a few
    rows per department.
    """
    people = persons.select("ExternalId", F.col("PrimaryContract.Department.ExternalId").alias("department")).distinct() \
        .where(F.col("department") != "")
    owners = people.withColumn("_key", match_key("ExternalId")).join(
        users.select(match_key("Dummy2").alias("_key"), "id_user").where(F.col("_key").isNotNull()), "_key")
    held = owners.join(users_groups, "id_user").select("ExternalId", "department", "id_group").distinct()
    holders = held.groupBy("department", "id_group").agg(F.count(F.lit(1)).alias("holders"))
    overall = holders.groupBy("id_group").agg(F.sum("holders").alias("_all"))
    sizes = people.groupBy("department").agg(F.count(F.lit(1)).alias("people"))
    everyone = people.agg(F.count(F.lit(1))).scalar()
    return holders.join(sizes, "department").join(overall, "id_group").select(
        "department", "id_group", "holders", "people", (F.col("holders") / F.col("people")).alias("share"),
        (F.col("_all") / everyone).alias("overall_share"))


def running_contracts(contracts: Column, as_of: Column) -> Column:
    """Whether any contract of an array runs at ``as_of``; its last day counts."""
    return F.coalesce(F.exists(F.array_compact(contracts), lambda c: (
        (c["StartDate"].isNull() | (c["StartDate"] <= as_of))
        & (c["EndDate"].isNull() | (F.to_date(c["EndDate"]) >= F.to_date(as_of))))), F.lit(False))


def contract_access_mismatch(persons: DataFrame, accounts: DataFrame, users_groups: DataFrame, users_zones: DataFrame,
                             as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Accounts that are open without a running contract, or closed despite one."""
    at = D.ts_ntz(as_of)
    people = persons.select(
        "ExternalId", match_key("ExternalId").alias("_key"), running_contracts(F.col("Contracts"), at).alias("_running"),
        F.array_max(F.col("Contracts.EndDate")).alias("last_end")).distinct()
    owned = people.join(accounts.withColumn("_key", match_key(C.ACCOUNT_KEY_FIELD)).where(F.col("_key").isNotNull()), "_key")
    enabled = D.enabled_at(F.col("dtActivation"), F.col("dtExpiration"), at)
    found = owned.where(enabled != F.col("_running")).select(
        "ExternalId", "id_user", "ExtID", F.when(enabled, "AccessWithoutContract").otherwise("ContractWithoutAccess").alias("finding"),
        "last_end")
    for memberships, name in ((users_groups, "group_count"), (users_zones, "zone_count")):
        found = found.join(memberships.groupBy("id_user").agg(F.count(F.lit(1)).alias(name)), "id_user", "left")
    return found.select("ExternalId", "id_user", "ExtID", "finding", "last_end",
                        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("group_count", "zone_count")])


def verify_target_import(staging: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of every processed staging row, by what the target holds now.

    The target reports no errors back, so a row without one may still not have
    been applied. Only a single account can be compared with its row.
    """
    texts = ("FirstName", "LastName", "Title", "Dummy2")
    state = F.struct(*texts, "dtActivation", D.stored_expiration(F.col("dtExpiration")).alias("dtExpiration"),
                     (F.col("MobileAppType") - 1).alias("MobileAppType"))
    targets = accounts.select(F.lower("ExtID").alias("_key"), state.alias("_state")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_state").alias("_state"))
    rows = staging.where("pending = 0").withColumn("_key", F.lower("ExtID")).join(targets, "_key", "left")

    def differs(name: str) -> Column:
        ours, theirs = F.col(name), F.col("_state")[name]
        if name in texts:
            return F.coalesce(ours, F.lit("")) != F.coalesce(theirs, F.lit(""))
        return ~ours.eqNullSafe(theirs)

    names = sorted((*texts, "dtActivation", "dtExpiration", "MobileAppType"))
    differing = F.array_compact(F.array(*[F.when(differs(n), F.lit(n)) for n in names]))
    n = F.coalesce("_n", F.lit(0))
    outcome = (F.when(F.col("ErrorCode") != 0, "Failed").when(F.col("Action") == 4, F.when(n == 0, "Deleted").otherwise("NotDeleted"))
               .when(n == 0, "Missing").when(n > 1, "Ambiguous").when(F.size(differing) > 0, "Differs").otherwise("Applied"))
    return rows.select("ExtID", outcome.alias("outcome"), differing.alias("_differing"), "ErrorCode", "ErrorMessage").select(
        "ExtID", "outcome", F.when(F.col("outcome") == "Differs", F.col("_differing")).otherwise(
            F.array().cast("array<string>")).alias("differing_columns"), "ErrorCode", "ErrorMessage")
