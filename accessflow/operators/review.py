"""Access reviews and drift reports across staging and the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions import lists as Lst
from accessflow.functions.keys import is_blank
from accessflow.operators import correlate as C
from accessflow.operators.requests import distinct_requests, op_name
from accessflow.operators.staging import DELETE_ACTION

LIST_NAMES = ("ExtAccessLevelIDList", "ExtZoneIDList")


def _live(staging: DataFrame) -> DataFrame:
    return staging.where(F.col("Action") != DELETE_ACTION)


def expired_accounts_with_access(staging: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Live rows whose validity ended before ``as_of`` but whose lists still
    hold an id."""
    at = D.ts_ntz(as_of)
    counted = (
        _live(staging)
        .where(F.col("dtExpiration").isNotNull() & (F.col("dtExpiration") < at))
        .select("ExtID", "dtExpiration",
                F.size(Lst.clean_items("ExtAccessLevelIDList")).alias("group_items"),
                F.size(Lst.clean_items("ExtZoneIDList")).alias("zone_items"))
    )
    return counted.where((F.col("group_items") > 0) | (F.col("zone_items") > 0))


def target_staging_drift(accounts: DataFrame, staging: DataFrame) -> DataFrame:
    """Target accounts missing from staging, and imported live staging rows
    whose account the target lacks; ExtIDs compare ignoring case."""
    t = accounts.select("id_user", "ExtID", F.lower("ExtID").alias("_k"))
    s = staging.select("ExtID", "pending", "Action", F.lower("ExtID").alias("_k"))
    target_only = t.join(s.select("_k").distinct(), "_k", "left_anti").select(
        F.lit("target_only").alias("side"), "ExtID", "id_user")
    staging_only = (
        s.where((F.col("pending") == 0) & (F.col("Action") != DELETE_ACTION))
        .join(t.select("_k").distinct(), "_k", "left_anti")
        .select(F.lit("staging_only").alias("side"), "ExtID", F.lit(None).cast("long").alias("id_user"))
    )
    return target_only.unionByName(staging_only)


def _list_items(staging: DataFrame) -> DataFrame:
    """(ExtID, list_name, item) for every cleaned, lower-cased, distinct item."""
    pairs = F.array(*[F.struct(F.lit(n).alias("list_name"), F.col(n).alias("value")) for n in LIST_NAMES])
    return (
        staging.select("ExtID", F.inline(pairs))
        .select("ExtID", "list_name", F.explode(Lst.clean_items("value")).alias("item"))
        .select("ExtID", "list_name", F.lower("item").alias("item"))
        .distinct()
    )


def unknown_permission_ids(staging: DataFrame, groups_ext: DataFrame, zones: DataFrame) -> DataFrame:
    """List items that name no identified group (group list) or zone (zone list)."""
    known = (
        groups_ext.where(~is_blank("ExtID")).select(F.lit("ExtAccessLevelIDList").alias("list_name"),
                                                    F.lower("ExtID").alias("item"))
        .unionByName(zones.where(~is_blank("ExtZoneID")).select(F.lit("ExtZoneIDList").alias("list_name"),
                                                                F.lower("ExtZoneID").alias("item")))
        .distinct()
    )
    return _list_items(staging).join(known, ["list_name", "item"], "left_anti").select("ExtID", "list_name", "item")


def permission_list_health(staging: DataFrame) -> DataFrame:
    """Shape of every non-NULL permission list: items, empty and repeated
    entries, padding, and length against the cell's capacity."""
    pairs = F.array(*[F.struct(F.lit(n).alias("list_name"), F.col(n).alias("value")) for n in LIST_NAMES])
    rows = staging.select("ExtID", F.inline(pairs)).where(F.col("value").isNotNull())
    raw = F.split("value", ",")
    trimmed = F.transform(raw, lambda x: F.trim(x))
    filled = F.filter(trimmed, lambda x: x != F.lit(""))
    item_count = F.size(filled)
    return rows.select(
        "ExtID", "list_name",
        F.length("value").alias("raw_length"),
        item_count.alias("item_count"),
        F.size(F.filter(trimmed, lambda x: x == F.lit(""))).alias("empty_items"),
        (item_count - F.size(F.array_distinct(F.transform(filled, lambda x: F.lower(x))))).alias("repeated_items"),
        F.exists(raw, lambda x: x != F.trim(x)).alias("padded"),
        (F.length("value") > Lst.LIST_LIMIT).alias("over_limit"),
    )


def _drift(staging: DataFrame, users_ext: DataFrame, memberships: DataFrame, catalog: DataFrame,
           list_column: str, key: str, id_name: str) -> DataFrame:
    """Ids on one side only, per imported live account: in its staging list but
    not among the target's managed memberships, or the reverse.

    ``memberships`` has (id_user, ``key``, ManagedByDBSync); ``catalog`` has
    (``key``, ``_ext``) with the external ids.
    """
    accts = (
        staging.where((F.col("pending") == 0) & (F.col("Action") != DELETE_ACTION))
        .select("ExtID", list_column, F.lower("ExtID").alias("_k"))
    )
    links = accts.select("ExtID", "_k").join(users_ext.select("id_user", F.lower("ExtID").alias("_k")), "_k")
    matched = accts.join(links.select("_k").distinct(), "_k", "left_semi")
    staged = matched.select("ExtID", F.explode(Lst.clean_items(list_column)).alias("_i")) \
        .select("ExtID", F.lower("_i").alias(id_name)).distinct().withColumn("_s", F.lit(True))
    known = catalog.where(~is_blank("_ext")).select(key, F.lower("_ext").alias(id_name))
    target = (
        memberships.where(F.col("ManagedByDBSync")).select("id_user", key)
        .join(links.select("id_user", "ExtID"), "id_user")
        .join(known, key)
        .select("ExtID", id_name).distinct().withColumn("_t", F.lit(True))
    )
    both = staged.join(target, ["ExtID", id_name], "full_outer")
    side = F.when(F.col("_t").isNull(), F.lit("staging_only")).when(F.col("_s").isNull(), F.lit("target_only"))
    return both.select("ExtID", id_name, side.alias("side")).where(F.col("side").isNotNull())


def permission_drift(staging: DataFrame, users_ext: DataFrame, users_groups: DataFrame,
                     groups_ext: DataFrame) -> DataFrame:
    """Group ids in an account's staging list but not among the target's
    managed group memberships, or the reverse."""
    catalog = groups_ext.select("id_group", F.col("ExtID").alias("_ext"))
    return _drift(staging, users_ext, users_groups, catalog, "ExtAccessLevelIDList", "id_group", "group_ext_id")


def zone_permission_drift(staging: DataFrame, users_ext: DataFrame, users_zones: DataFrame,
                          zones: DataFrame) -> DataFrame:
    """Zone ids in an account's staging list but not among the target's
    managed zone memberships, or the reverse."""
    catalog = zones.select("id_zone", F.col("ExtZoneID").alias("_ext"))
    return _drift(staging, users_ext, users_zones, catalog, "ExtZoneIDList", "id_zone", "zone_ext_id")


def _counts_per_user(memberships: DataFrame, name: str) -> DataFrame:
    return memberships.groupBy("id_user").agg(F.count(F.lit(1)).alias(name))


def person_access_summary(persons: DataFrame, accounts: DataFrame, staging: DataFrame, users_groups: DataFrame,
                          users_zones: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Per person: matching accounts, whether staged, and for a single match its
    enabled state and group and zone counts."""
    m = C.person_matches(persons, accounts, ())
    one_ext = F.nullif(F.col("_account")["ExtID"], F.lit(""))
    ref = (F.when(F.col("match_count") == 1, F.coalesce(one_ext, F.col("ExternalId")))
           .when(F.col("match_count") == 0, F.col("ExternalId")))
    staged_keys = staging.select(F.lower("ExtID").alias("_ref")).distinct().withColumn("staged", F.lit(True))
    one = F.col("match_count") == 1
    # People without a reference or a single account match nothing; keys of their own spread them over the tasks.
    base = m.select("ExternalId", "match_count", F.coalesce(F.lower(ref), F.concat(F.lit("\0"), "ExternalId")).alias("_ref"),
                    F.when(one, F.col("_account")["id_user"]).alias("id_user"),
                    F.when(one, D.enabled_at(F.col("_account")["dtActivation"], F.col("_account")["dtExpiration"],
                                             D.ts_ntz(as_of))).alias("enabled"))
    out = (
        base.withColumn("_user", F.coalesce("id_user", F.xxhash64("ExternalId"))).join(staged_keys, "_ref", "left")
        .join(_counts_per_user(users_groups, "_g").withColumnRenamed("id_user", "_user"), "_user", "left")
        .join(_counts_per_user(users_zones, "_z").withColumnRenamed("id_user", "_user"), "_user", "left")
    )
    return out.select(
        "ExternalId", F.col("match_count").alias("account_count"),
        F.coalesce("staged", F.lit(False)).alias("staged"),
        "id_user", "enabled",
        F.when(one, F.coalesce("_g", F.lit(0))).cast("long").alias("group_count"),
        F.when(one, F.coalesce("_z", F.lit(0))).cast("long").alias("zone_count"),
    )


def orphan_account_access(accounts: DataFrame, persons: DataFrame, users_groups: DataFrame,
                          users_zones: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Enabled accounts no person owns, with the access they still hold."""
    orphans = C.orphan_accounts(accounts, persons).where(
        D.enabled_at(F.col("dtActivation"), F.col("dtExpiration"), D.ts_ntz(as_of)))
    return (
        orphans.join(_counts_per_user(users_groups, "group_count"), "id_user", "left")
        .join(_counts_per_user(users_zones, "zone_count"), "id_user", "left")
        .select("id_user", "ExtID", "name", "Dummy2",
                F.coalesce("group_count", F.lit(0)).cast("long").alias("group_count"),
                F.coalesce("zone_count", F.lit(0)).cast("long").alias("zone_count"))
    )


def unknown_permission_requests(requests: DataFrame, groups_ext: DataFrame, zones: DataFrame) -> DataFrame:
    """Grant and revoke requests naming a group or zone id nobody can resolve."""
    r = distinct_requests(requests).where(op_name().isin("grant", "revoke") & F.col("permission_kind").isin("group", "zone"))
    known = (
        groups_ext.where(~is_blank("ExtID")).select(F.lit("group").alias("permission_kind"), F.lower("ExtID").alias("_id"))
        .unionByName(zones.where(~is_blank("ExtZoneID")).select(F.lit("zone").alias("permission_kind"),
                                                                F.lower("ExtZoneID").alias("_id")))
        .distinct()
    )
    keyed = r.withColumn("_id", F.lower("permission_id"))
    unknown = keyed.where(F.col("_id").isNotNull()).join(known, ["permission_kind", "_id"], "left_anti")
    missing = keyed.where(F.col("_id").isNull())
    return missing.unionByName(unknown).select("request_id", "permission_kind", "permission_id")
