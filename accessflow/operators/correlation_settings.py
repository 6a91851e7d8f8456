"""What different correlation settings would do, before one of them goes live."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions.keys import match_key


@dataclass(frozen=True)
class CorrelationSetting:
    """People match accounts when the two fields are equal; without fields nobody matches."""

    name: str
    person_field: str | None = None
    account_field: str | None = None


USUAL_SETTINGS = (
    CorrelationSetting("ExternalId=Dummy2", "ExternalId", "Dummy2"),
    CorrelationSetting("ExternalId=Title", "ExternalId", "Title"),
    CorrelationSetting("ExternalId=ExtID", "ExternalId", "ExtID"),
    CorrelationSetting("Name.FamilyName=LastName", "Name.FamilyName", "LastName"),
    CorrelationSetting("off"),
)


def _keys(fields: dict[str, str | None]) -> Column:
    """One (setting, key) row per setting; the key is NULL where the field has no value."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias("setting"), (match_key(field) if field else F.lit(None).cast("string")).alias("key"))
        for name, field in fields.items()]))


def compare_settings(persons: DataFrame, accounts: DataFrame, staging: DataFrame,
                     settings: tuple[CorrelationSetting, ...] = USUAL_SETTINGS) -> DataFrame:
    """How many people each setting would correlate, create or find ambiguous, and
    how many accounts no person would own.

    People and accounts are counted per setting and key before they meet, so one
    join serves all settings, and a surname that many bear is one row in it.
    """
    staged = staging.select(match_key("ExtID").alias("_ref")).where(F.col("_ref").isNotNull()).distinct() \
        .withColumn("staged", F.lit(True))

    def with_staged(df: DataFrame, ref: str) -> DataFrame:
        return df.withColumn("_ref", match_key(ref)).join(staged, "_ref", "left").withColumn(
            "staged", F.coalesce("staged", F.lit(False)))

    fields = sorted({s.person_field for s in settings if s.person_field} - {"ExternalId"})
    people = persons.select("ExternalId", *[F.col(f).alias(f.replace(".", "_")) for f in fields]).distinct()
    by_person_key = (
        with_staged(people, "ExternalId")
        .select("staged", _keys({s.name: s.person_field and s.person_field.replace(".", "_") for s in settings}))
        .groupBy("setting", "key").agg(F.count(F.lit(1)).alias("people"), F.count_if("staged").alias("staged_people")))
    by_account_key = (
        with_staged(accounts, "ExtID")
        .select("staged", match_key("ExtID").isNull().alias("unnamed"), _keys({s.name: s.account_field for s in settings}))
        .groupBy("setting", "key").agg(
            F.count(F.lit(1)).alias("accounts"), F.bool_or("staged").alias("staged"), F.bool_or("unnamed").alias("unnamed")))

    matched = F.coalesce("accounts", F.lit(0))
    usable = F.col("key").isNotNull() | F.col("setting").isin([s.name for s in settings if not s.person_field])
    # A single account without an external id is staged under the person's own id.
    correlated = F.when(F.col("unnamed"), F.col("staged_people")).when(F.col("staged"), F.col("people")).otherwise(0)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    counted = by_person_key.join(by_account_key, ["setting", "key"], "full").groupBy("setting").agg(
        total(F.col("people")).alias("persons"),
        total(F.when(~usable, F.col("people"))).alias("no_value"),
        total(F.when(matched > 1, F.col("people"))).alias("multiple_found"),
        total(F.when(matched == 1, F.when(F.col("people").isNotNull(), correlated))).alias("correlate"),
        total(F.when(usable & (matched == 0), F.col("staged_people"))).alias("create_update"),
        total(F.when(F.col("people").isNull(), F.col("accounts"))).alias("unowned_accounts"))
    every = persons.sparkSession.createDataFrame([(s.name,) for s in settings], "setting string")
    numbers = [c for c in counted.columns if c != "setting"]
    filled = every.join(counted, "setting", "left").select("setting", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers])
    rest = F.col("persons") - F.col("no_value") - F.col("multiple_found") - F.col("correlate") - F.col("create_update")
    return filled.select("setting", "persons", "no_value", "multiple_found", "correlate", "create_update",
                         rest.alias("create"), "unowned_accounts")
