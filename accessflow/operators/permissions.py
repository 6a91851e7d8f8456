"""Entitlements: grant and revoke group and zone ids in staging lists.

Groups and zones share one implementation; only the list column differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import lists as Lst
from accessflow.functions.keys import match_key
from accessflow.operators.lifecycle import requests_of
from accessflow.operators.requests import distinct_requests, op_name
from accessflow.operators.staging import lookup_staging

# Staging list column of each permission kind.
LIST_COLUMN: dict[str, str] = {"group": "ExtAccessLevelIDList", "zone": "ExtZoneIDList"}


def plan_grant(requests: DataFrame, staging: DataFrame, kind: str) -> DataFrame:
    """Grant: append the id to the account's list unless it is held.

    Invalid: Error. No staging row: Error NotFound. Held (whole id, ignoring
    case): Skip AlreadyHeld. A new list over the cell's capacity: Error
    ListTooLong. Otherwise Grant with the new list.
    """
    r = Lst.with_parsed_list(lookup_staging(requests_of(requests, "grant", kind), staging),
                             F.col("_row")[LIST_COLUMN[kind]], "_items")
    pid = F.col("permission_id")
    r = r.withColumn("_new", F.array_join(F.concat(F.col("_items"), F.array(pid)), ","))
    new_list = F.col("_new")
    n = F.col("staging_matches")
    invalid = F.col("invalid")
    held = F.coalesce(F.array_contains("_items_lower", F.lower(pid)), F.lit(False))
    too_long = F.length(new_list) > Lst.LIST_LIMIT
    decision = (F.when(invalid.isNotNull(), "Error").when(n == 0, "Error").when(n > 1, "Error")
                .when(held, "Skip").when(too_long, "Error").otherwise("Grant"))
    reason = (F.when(invalid.isNotNull(), invalid).when(n == 0, "NotFound").when(n > 1, "MultipleFound")
              .when(held, "AlreadyHeld").when(too_long, "ListTooLong"))
    return r.select(
        "request_id", "account_ref", "permission_id", decision.alias("decision"), reason.alias("reason"),
        (decision == "Error").alias("is_error"), F.when(decision == "Grant", new_list).alias("new_list"),
    )


def plan_revoke(requests: DataFrame, staging: DataFrame, kind: str) -> DataFrame:
    """Revoke: remove the id from the account's list.

    Invalid: Error. No staging row: Skip NotFound. Not held: Skip NotHeld.
    Otherwise Revoke; an emptied list becomes NULL.
    """
    r = Lst.with_parsed_list(lookup_staging(requests_of(requests, "revoke", kind), staging),
                             F.col("_row")[LIST_COLUMN[kind]], "_items")
    items = F.col("_items")
    pid = F.col("permission_id")
    n = F.col("staging_matches")
    invalid = F.col("invalid")
    held = F.coalesce(F.array_contains("_items_lower", F.lower(pid)), F.lit(False))
    decision = (F.when(invalid.isNotNull(), "Error").when(n == 0, "Skip").when(n > 1, "Error")
                .when(~held, "Skip").otherwise("Revoke"))
    reason = (F.when(invalid.isNotNull(), invalid).when(n == 0, "NotFound").when(n > 1, "MultipleFound")
              .when(~held, "NotHeld"))
    return r.select(
        "request_id", "account_ref", "permission_id", decision.alias("decision"), reason.alias("reason"),
        (decision == "Error").alias("is_error"),
        F.when(decision == "Revoke", Lst.to_text(Lst.without(items, pid))).alias("new_list"),
    )


def list_patches(written: DataFrame, op: str, kind: str) -> DataFrame:
    """One staging patch per account from grant or revoke rows that write.

    Each row's ``new_list`` has its own change only. Grants are added in order
    of ``seq`` as far as the cell holds them; revokes leave what all rows leave.
    An account has one entry for each permission, however often it was asked for.
    """
    asked = written.groupBy(match_key("account_ref").alias("_key"), F.lower("permission_id").alias("_id")).agg(
        F.min(F.struct("seq", "permission_id", "new_list")).alias("_ask"))
    asks = asked.groupBy("_key").agg(F.sort_array(F.collect_list("_ask")).alias("_asks"))
    first, rest = F.col("_asks")[0]["new_list"], F.slice("_asks", F.lit(2), F.size("_asks"))
    if op == "grant":
        def add(held: Column, ask: Column) -> Column:
            longer = F.concat(held, F.lit(","), ask["permission_id"])
            return F.when(F.length(longer) <= Lst.LIST_LIMIT, longer).otherwise(held)

        value = F.aggregate(rest, first, add)
    else:
        value = Lst.to_text(F.aggregate(rest, Lst.raw_items(first), lambda left, ask: F.array_intersect(
            left, Lst.raw_items(ask["new_list"]))))
    return asks.select("_key", value.alias(LIST_COLUMN[kind]))


def has_permission(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """Per grant or revoke request with exactly one staging row: whether the
    account's list already holds the id."""
    r = distinct_requests(requests).where(op_name().isin("grant", "revoke") & F.col("permission_kind").isin(*LIST_COLUMN))
    found = lookup_staging(r, staging).where(F.col("staging_matches") == 1)
    lst = F.when(F.col("permission_kind") == "group", F.col("_row")["ExtAccessLevelIDList"]) \
        .otherwise(F.col("_row")["ExtZoneIDList"])
    lowered = F.transform(Lst.clean_items(lst), lambda x: F.lower(x))
    return found.select("request_id", F.coalesce(F.array_contains(lowered, F.lower("permission_id")), F.lit(False)).alias("held"))
