"""People with several target accounts: which one stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.lists import LIST_LIMIT
from accessflow.operators import correlate as C

LISTS = ("ExtAccessLevelIDList", "ExtZoneIDList")


def duplicate_accounts(persons: DataFrame, accounts: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """The accounts of everyone who owns several, with ``kept`` and ``unclear``.

    An enabled account stays before others, then the one named like the person,
    then the oldest. It is unclear what to do with a person if an account has no
    external id, or shares its id or external id with another account. People and
    accounts are compared by aggregates, so one who owns very many does no harm.
    """
    keyed = accounts.withColumn("_key", match_key(C.ACCOUNT_KEY_FIELD)).withColumn("_ref", match_key("ExtID"))
    several = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key")
    people = persons.select("ExternalId", match_key("ExternalId").alias("_key")).distinct()
    owned = keyed.join(several, "_key", "left_semi").join(people, "_key")
    for column in ("id_user", "_ref"):
        shared = keyed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
            column, F.lit(True).alias(f"_shared_{column}"))
        owned = owned.join(shared, column, "left")
    enabled = D.enabled_at(F.col("dtActivation"), F.col("dtExpiration"), D.ts_ntz(as_of))
    judged = owned.withColumn("enabled", enabled).withColumn(
        "_order", F.struct(~F.col("enabled"), ~F.coalesce(F.col("_ref") == F.col("_key"), F.lit(False)), F.col("id_user"), F.col("ExtID")))
    unclear = F.col("_ref").isNull() | F.col("_shared_id_user").isNotNull() | F.col("_shared__ref").isNotNull()
    best = judged.groupBy("ExternalId").agg(F.min("_order").alias("_best"), F.bool_or(unclear).alias("unclear"))
    return judged.join(best, "ExternalId").withColumn("kept", F.col("_order").eqNullSafe(F.col("_best"))).select(
        "ExternalId", *accounts.columns, "enabled", "kept", "unclear")


def decide_duplicates(owned: DataFrame, groups: DataFrame, zones: DataFrame) -> DataFrame:
    """Add decision and, for the kept account, the merged lists (from ``id_lists`` by ExternalId)."""
    merged = owned.join(groups, "ExternalId", "left").join(zones, "ExternalId", "left")
    full = F.lit(False)
    for column in LISTS:
        full |= F.coalesce(F.length(column) > LIST_LIMIT, F.lit(False))
    decision = F.when(F.col("unclear") | full, "Manual").when(F.col("kept"), "Keep").otherwise("Delete")
    return merged.withColumn("decision", decision).withColumns(
        {c: F.when(F.col("decision") == "Keep", F.col(c)) for c in LISTS})
