"""Field mapping: from a nested person record to a flat desired staging account,
and the staging table's rules that a desired account must satisfy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.names import compose_surname
from accessflow.operators.correlate import distinct_persons

DEFAULT_OWNER_TAG = "IAM-SYNC"


@dataclass(frozen=True)
class MappingSpec:
    """An installation's field mapping.

    ``create`` and ``update`` change the shipped mapping for one action: each
    names a staging column with a SQL expression over the person record, or with
    None when the action must leave the column alone. Whatever compares, checks
    or writes mapped values takes them from here, so a customised value stays
    as it is until a mapping for updates says otherwise.
    """

    owner_tag: str = DEFAULT_OWNER_TAG
    create: Mapping[str, str | None] = field(default_factory=dict)
    update: Mapping[str, str | None] = field(default_factory=dict)


def _changed(shipped: dict[str, Column], changes: Mapping[str, str | None]) -> dict[str, Column]:
    unknown = set(changes) - set(schemas.MAPPABLE_NAMES)
    if unknown:
        raise ValueError(f"no staging columns to map: {sorted(unknown)}")
    merged = shipped | {
        name: F.expr(value).cast(schemas.STAGING_BY_NAME[name].dtype) for name, value in changes.items() if value is not None}
    return {name: value for name, value in merged.items() if changes.get(name, "") is not None}


def create_columns(spec: MappingSpec = MappingSpec()) -> dict[str, Column]:
    """Create-mapped staging columns, typed, from a person row."""
    return _changed({
        "Action": F.lit(3).cast("int"),
        "AntipassbackEnabled": F.lit(False),
        "AuditOpenings": F.lit(True),
        "Dummy1": F.lit(spec.owner_tag),
        "Dummy2": F.col("ExternalId"),
        "Dummy3": F.lit(None).cast("string"),
        "Dummy4": F.lit(None).cast("string"),
        "Dummy5": F.lit(None).cast("string"),
        "ExtID": F.lit(None).cast("string"),
        "FirstName": F.col("Name.NickName"),
        "LastName": compose_surname("Name"),
        "MobileAppType": F.lit(2).cast("int"),
        "PhoneNumber": F.col("Contact.Business.Phone.Fixed"),
        "Title": F.col("ExternalId"),
        "dtActivation": D.ts_ntz(D.NOT_YET_ACTIVE),
        "dtExpiration": D.null_ts(),
        "office": F.lit(False),
    }, spec.create)


def update_columns(spec: MappingSpec = MappingSpec()) -> dict[str, Column]:
    """Staging columns that an update compares and writes, typed, from a person row."""
    return _changed({
        "Action": F.lit(3).cast("int"),
        "AntipassbackEnabled": F.lit(False),
        "Dummy1": F.lit(spec.owner_tag),
        "Dummy2": F.col("ExternalId"),
        "FirstName": F.col("Name.NickName"),
        "LastName": compose_surname("Name"),
        "PhoneNumber": F.col("Contact.Business.Phone.Fixed"),
        "Title": F.col("ExternalId"),
    }, spec.update)


def mapped_persons(persons: DataFrame, **mappings: dict[str, Column]) -> DataFrame:
    """One row per ExternalId with a struct of mapped values for each of ``mappings``.

    Repeated records are identical, so their mapped values are too.
    """
    return persons.select("ExternalId", *[
        F.struct(*[value.alias(name) for name, value in columns.items()]).alias(struct)
        for struct, columns in mappings.items()]).distinct()


def too_long(name: str, value: Column) -> Column:
    """Whether a text exceeds the length of the staging column ``name``."""
    limit = schemas.STAGING_BY_NAME[name].max_length
    return F.lit(False) if limit is None else F.coalesce(F.length(value) > limit, F.lit(False))


def compose_surnames(persons: DataFrame) -> DataFrame:
    return distinct_persons(persons, ("Name",)).select("ExternalId", compose_surname("Name").alias("LastName"))


def map_create_accounts(persons: DataFrame, spec: MappingSpec = MappingSpec(),
                        overrides: dict[str, Column] | None = None) -> DataFrame:
    """The desired staging account of a create, one per distinct person.

    ``overrides`` replaces or adds mapped fields with any column expression
    over the person record (built-in functions, ``expr`` SQL, or a vectorized
    UDF); the person's own columns are all available to it.
    """
    cols = {**create_columns(spec), **(overrides or {})}
    return persons.select("ExternalId", *[c.alias(n) for n, c in cols.items()]).distinct()


def select_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep a run-time list of columns; a name ``df`` lacks comes out as NULL text."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])


def violations(df: DataFrame, key: str = "ExtID") -> Column:
    """Per-row broken staging rules of the columns ``df`` has, as sorted text:
    'Column:length' and 'Column:null'."""
    checks = []
    for c in schemas.STAGING_COLUMNS:
        if c.name not in df.columns:
            continue
        if c.max_length is not None:
            checks.append(F.when(F.length(F.col(c.name)) > c.max_length, F.lit(f"{c.name}:length")))
        if not c.nullable:
            checks.append(F.when(F.col(c.name).isNull(), F.lit(f"{c.name}:null")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def conform(df: DataFrame, key: str = "ExtID") -> DataFrame:
    """Add ``violations`` (sorted) and ``valid`` by the staging table's rules.

    Key uniqueness ignoring case is checked with a count per key joined back,
    which aggregates map-side and stays balanced even when one key is hot.
    """
    k = match_key(key)
    dupes = (
        df.select(k.alias("_k")).where(F.col("_k").isNotNull())
        .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .select("_k", F.lit(True).alias("_dup"))
    )
    checked = (
        df.withColumn("_k", k)
        .join(dupes, "_k", "left")
        .withColumn(
            "violations",
            F.array_sort(F.concat(violations(df, key),
                                  F.when(F.col("_dup"), F.array(F.lit(f"{key}:duplicate")))
                                  .otherwise(F.array().cast("array<string>")))),
        )
        .withColumn("valid", F.size("violations") == 0)
        .drop("_k", "_dup")
    )
    return checked


def conform_create_accounts(persons: DataFrame, spec: MappingSpec = MappingSpec()) -> DataFrame:
    """Check every person's create-mapped account, with ExtID the employee id."""
    mapped = map_create_accounts(persons, spec).withColumn("ExtID", F.col("ExternalId"))
    return conform(mapped).select("ExternalId", "valid", "violations")


def split_conformed(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows cast to staging types, violating rows with their violations)."""
    valid = checked.where(F.col("valid")).drop("valid", "violations")
    typed = valid.select(*[
        F.col(c).cast(schemas.STAGING_BY_NAME[c].dtype).alias(c) if c in schemas.STAGING_BY_NAME else F.col(c)
        for c in valid.columns
    ])
    return typed, checked.where(~F.col("valid"))


# Legacy staging column names and their current names.
LEGACY_NAMES: dict[str, str] = {
    "ExtUserID": "ExtID",
    "UserActivation": "dtActivation",
    "UserExpiration.ExpDate": "dtExpiration",
    "GPF1": "Dummy1",
    "GPF2": "Dummy2",
    "GPF3": "Dummy3",
    "GPF4": "Dummy4",
    "GPF5": "Dummy5",
    "Antipassback": "AntipassbackEnabled",
}


def migrate_columns(df: DataFrame, renames: dict[str, str] = LEGACY_NAMES) -> DataFrame:
    """Rename legacy columns to current names in place; current ones stay."""
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])
