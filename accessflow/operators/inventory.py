"""Read-only inventory of the target: accounts, groups, zones and memberships.

Groups and zones are small dimension tables; the optimizer broadcasts them by
their measured size (and adaptive execution re-checks it at run time), so the
large membership tables are shuffled at most once, on ``id_user``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.keys import is_blank
from accessflow.functions.names import display_name

LABEL_MAX = 100
GROUP_PREFIX = "Group - "
ZONE_PREFIX = "Zone - "


def import_accounts(users: DataFrame, users_ext: DataFrame, as_of: str = D.DEFAULT_AS_OF,
                    fields: tuple[str, ...] = ("FirstName", "LastName", "Title", "Dummy2", "dtActivation")) -> DataFrame:
    """Every account with its reference, display name, enabled state and
    ``fields`` copied as they are.

    A field name the users table does not have comes out as NULL text.
    """
    at = D.ts_ntz(as_of)
    joined = users.join(users_ext, "id_user", "inner")
    data = [F.col(f) if f in users.columns else F.lit(None).cast("string").alias(f) for f in fields]
    return joined.select(
        "id_user",
        F.col("ExtID").alias("AccountReference"),
        F.col("ExtID").alias("UserName"),
        display_name("FirstName", "LastName", "ExtID").alias("DisplayName"),
        D.enabled_at(F.col("dtActivation"), F.col("dtExpiration"), at).alias("Enabled"),
        *data,
        D.stored_expiration(F.col("dtExpiration")).alias("dtExpiration"),
    )


def _label(prefix: str, name) -> F.Column:
    return F.substring(F.concat(F.lit(prefix), F.coalesce(name, F.lit(""))), 1, LABEL_MAX)


def list_groups(groups: DataFrame, groups_ext: DataFrame) -> DataFrame:
    """Every group with an extension row, labelled ``Group - <name>``."""
    return groups.join(groups_ext, "id_group", "inner").select(
        "id_group", "ExtID", _label(GROUP_PREFIX, F.col("name")).alias("DisplayName")
    )


def list_zones(zones: DataFrame) -> DataFrame:
    """Every zone, labelled ``Zone - <name>``."""
    return zones.select("id_zone", "ExtZoneID", _label(ZONE_PREFIX, F.col("Name")).alias("DisplayName"))


def identified_groups(groups_ext: DataFrame) -> DataFrame:
    return groups_ext.where(~is_blank("ExtID"))


def identified_zones(zones: DataFrame) -> DataFrame:
    return zones.where(~is_blank("ExtZoneID"))


def identified_permissions(groups_ext: DataFrame, zones: DataFrame) -> DataFrame:
    """Groups and zones with a usable external id, the only grantable ones."""
    g = identified_groups(groups_ext).select(F.lit("group").alias("kind"), F.col("id_group").alias("id"), "ExtID")
    z = identified_zones(zones).select(F.lit("zone").alias("kind"), F.col("id_zone").alias("id"),
                                       F.col("ExtZoneID").alias("ExtID"))
    return g.unionByName(z)


def group_memberships(users_groups: DataFrame, users_ext: DataFrame, groups_ext: DataFrame) -> DataFrame:
    """Memberships in external ids of account and group, managed or not."""
    return (
        users_groups.join(users_ext, "id_user", "inner")
        .join(groups_ext.withColumnRenamed("ExtID", "Group_ExtID"), "id_group", "inner")
        .select("ManagedByDBSync", "id_user", "id_group", F.col("ExtID").alias("User_ExtID"), "Group_ExtID")
    )


def zone_memberships(users_zones: DataFrame, users_ext: DataFrame, zones: DataFrame) -> DataFrame:
    """Memberships in external ids of account and zone, managed or not."""
    return (
        users_zones.join(users_ext, "id_user", "inner")
        .join(zones.select("id_zone", F.col("ExtZoneID").alias("Zone_ExtID")), "id_zone", "inner")
        .select("ManagedByDBSync", "id_user", "id_zone", F.col("ExtID").alias("User_ExtID"), "Zone_ExtID")
    )


def membership_report(users_groups: DataFrame, users: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per membership with user and group details."""
    u = users.select("id_user", F.col("name").alias("user_name"), "FirstName", "LastName", "Dummy2")
    g = groups.select("id_group", F.col("name").alias("group_name"), "type", "status", "Description")
    return users_groups.join(u, "id_user", "inner").join(g, "id_group", "inner").select(
        "ManagedByDBSync", "id_user", "user_name", "FirstName", "LastName", "Dummy2",
        "id_group", "group_name", "type", "status", "Description",
    )


def _import_permissions(catalog: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Per identified permission with members: the members' ExtIDs.

    ``members`` has (key, ExtID). Partial aggregation gathers the lists map-side
    before the exchange, so a hot group is pre-combined per input partition.
    """
    lists = members.groupBy(key).agg(F.sort_array(F.collect_list("ExtID")).alias("AccountReferences"))
    return catalog.join(lists, key, "inner").select(
        "PermissionExtID", "DisplayName", "Description", "AccountReferences",
        F.size("AccountReferences").cast("long").alias("account_count"),
    )


def import_group_permissions(groups: DataFrame, groups_ext: DataFrame, users_groups: DataFrame,
                             users_ext: DataFrame) -> DataFrame:
    """Every identified group that has members, with its members' ExtIDs."""
    catalog = groups.join(identified_groups(groups_ext), "id_group", "inner").select(
        "id_group", F.col("ExtID").alias("PermissionExtID"), F.col("name").alias("DisplayName"), "Description"
    )
    members = users_groups.join(users_ext, "id_user", "inner").select("id_group", "ExtID")
    return _import_permissions(catalog, "id_group", members)


def import_zone_permissions(zones: DataFrame, users_zones: DataFrame, users_ext: DataFrame) -> DataFrame:
    """Every identified zone that has members, with its members' ExtIDs."""
    catalog = identified_zones(zones).select(
        "id_zone", F.col("ExtZoneID").alias("PermissionExtID"), F.col("Name").alias("DisplayName"), "Description"
    )
    members = users_zones.join(users_ext, "id_user", "inner").select("id_zone", "ExtID")
    return _import_permissions(catalog, "id_zone", members)


def _member_counts(catalog: DataFrame, memberships: DataFrame, key: str, name: str) -> DataFrame:
    counts = memberships.groupBy(key).agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("ManagedByDBSync"), 1)).alias("managed"),
        F.count(F.when(~F.col("ManagedByDBSync"), 1)).alias("unmanaged"),
    )
    return catalog.join(counts, key, "left").select(
        key, F.col(name).alias("name"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("members", "managed", "unmanaged")],
    )


def group_member_counts(groups: DataFrame, users_groups: DataFrame) -> DataFrame:
    """Exact member counts per group, managed and unmanaged; 0 without members."""
    return _member_counts(groups, users_groups, "id_group", "name")


def zone_member_counts(zones: DataFrame, users_zones: DataFrame) -> DataFrame:
    """Exact member counts per zone, managed and unmanaged; 0 without members."""
    return _member_counts(zones, users_zones, "id_zone", "Name")


# HLL sketch size: 2^14 buckets, about 0.8% standard error on large groups;
# small groups stay in the sketch's exact list mode.
SKETCH_LG_K = 14


def approx_group_member_counts(users_groups: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct members per group from mergeable HLL sketches.

    Each task builds one fixed-size sketch per group and only sketches cross
    the shuffle, so the hot all-staff group costs no more than any other.
    """
    return users_groups.groupBy("id_group").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id_user", lg_k)).cast("double").alias("members")
    )


def shift_app_type(users: DataFrame) -> DataFrame:
    """The target's mobile app type in staging numbering (one lower)."""
    shifted = F.col("MobileAppType") - 1
    return users.select("id_user", "MobileAppType", shifted.alias("staging_MobileAppType"),
                        F.coalesce(shifted >= 0, F.lit(False)).alias("valid"))
