"""Likely owners of target accounts that belong to nobody, by number or by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions.text import plain_text
from accessflow.operators import correlate as C

_ACCOUNT = ("id_user", "ExtID")


def _keys(*pairs: tuple[int, str]) -> Column:
    """Rows of a kind of evidence (0 number, 1 name) and the text that must agree for it."""
    return F.inline(F.array(*[F.struct(F.lit(rank).alias("rank"), F.col(name).alias("key")) for rank, name in pairs]))


def _with_near_texts(names: DataFrame, name: str) -> DataFrame:
    """Repeat each name per text it has in common with every name one edit away.

    These are the name itself and the name without one of its characters, as hashes.
    """
    near = F.transform(F.sequence(F.lit(0), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(F.col(name), F.lit(1), i), F.substring(F.col(name), i + 2, F.length(name)))))
    return names.withColumn("_near", F.explode(F.array_distinct(F.concat(near, F.array(F.xxhash64(name))))))


def similar_names(names: DataFrame, people: DataFrame) -> DataFrame:
    """For each of the distinct ``names``: how many people's names are one character away, and one of those people.

    ``people`` has a row per distinct name (``key``) with the number ``n`` of its
    bearers and an ``ExternalId``. Names meet only if they share a text with at
    most one character removed, and are then compared.
    """
    met = _with_near_texts(names, "name").join(_with_near_texts(people, "key"), "_near")
    return met.where(F.levenshtein("name", "key") == 1).select("name", "key", "n", "ExternalId").distinct() \
        .groupBy("name").agg(F.sum("n").alias("n"), F.min("ExternalId").alias("ExternalId"))


def suggest_account_owners(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per ownerless account with its strongest evidence, and the person if it points to only one.

    People are those without an account. They are counted per number and name
    before accounts meet them, so a name that many share is one row.
    """
    people = C.person_matches(persons, accounts, ("DisplayName",)).where("match_count = 0").select(
        "ExternalId", plain_text(F.col("ExternalId")).alias("number"), plain_text(F.col("DisplayName")).alias("name"))
    bearers = people.select("ExternalId", _keys((0, "number"), (1, "name"))).where("key is not null").groupBy("rank", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ExternalId").alias("ExternalId"))
    ownerless = C.orphan_accounts(accounts, persons).select(
        *_ACCOUNT, *[plain_text(F.col(c)).alias(f"_{c}") for c in ("Dummy2", "Title", "ExtID")],
        plain_text(F.col("FirstName"), F.col("LastName")).alias("name")).distinct()

    keys = ownerless.select(*_ACCOUNT, _keys((0, "_Dummy2"), (0, "_Title"), (0, "_ExtID"), (1, "name"))).where("key is not null")
    equal = keys.distinct().join(bearers, ["rank", "key"]).groupBy(*_ACCOUNT, "rank").agg(
        F.sum("n").alias("n"), F.min("ExternalId").alias("ExternalId"))
    strongest = equal.groupBy(*_ACCOUNT).agg(F.min(F.struct("rank", "n", "ExternalId")).alias("_equal"))

    open_names = ownerless.join(strongest, [*_ACCOUNT], "left_anti").where("name is not null").select("name").distinct()
    similar = similar_names(open_names, bearers.where("rank = 1").drop("rank")).toDF("name", "_n", "_person")
    best = ownerless.join(strongest, [*_ACCOUNT], "left").join(similar, "name", "left")
    evidence = (F.when(F.col("_equal.rank") == 0, "number").when(F.col("_equal.rank") == 1, "name")
                .when(F.col("_n").isNotNull(), "similar_name"))
    return best.select(
        *_ACCOUNT, evidence.alias("evidence"), F.coalesce("_equal.n", "_n", F.lit(0)).cast("long").alias("candidates"),
        F.coalesce("_equal.ExternalId", "_person").alias("_owner"),
    ).select(*_ACCOUNT, "evidence", "candidates", F.when(F.col("candidates") == 1, F.col("_owner")).alias("ExternalId"))
