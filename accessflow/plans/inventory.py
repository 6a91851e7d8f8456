"""Inventory jobs over a folder of tables: import accounts, groups and zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessflow.functions import dates as D
from accessflow.operators import inventory as I
from accessflow.sources.tables import Tables


def import_accounts(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return I.import_accounts(t.users, t.users_ext, as_of)


def list_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.list_groups(t.access_groups, t.groups_ext)


def list_zones(spark: SparkSession, root: str) -> DataFrame:
    return I.list_zones(Tables(spark, root).zones)


def identified_permissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.identified_permissions(t.groups_ext, t.zones)


def group_memberships(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.group_memberships(t.users_groups, t.users_ext, t.groups_ext)


def zone_memberships(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.zone_memberships(t.users_zones, t.users_ext, t.zones)


def membership_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.membership_report(t.users_groups, t.users, t.access_groups)


def import_group_permissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.import_group_permissions(t.access_groups, t.groups_ext, t.users_groups, t.users_ext)


def import_zone_permissions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.import_zone_permissions(t.zones, t.users_zones, t.users_ext)


def group_member_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.group_member_counts(t.access_groups, t.users_groups)


def zone_member_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return I.zone_member_counts(t.zones, t.users_zones)


def approx_group_member_counts(spark: SparkSession, root: str) -> DataFrame:
    return I.approx_group_member_counts(Tables(spark, root).users_groups)


def shift_app_type(spark: SparkSession, root: str) -> DataFrame:
    return I.shift_app_type(Tables(spark, root).users)
