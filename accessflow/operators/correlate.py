"""Correlation of people with target accounts.

A person matches an account when the person's ExternalId equals the account's
correlation value (Dummy2) ignoring case. Accounts are grouped by that key once
(map-side partial aggregation, so a key shared by millions of accounts is one
row after the exchange) and people are joined to the groups, which makes every
report a filter on the match count instead of a scan per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions.keys import match_key

# Contract fields of the reports, in report order: (output suffix, path).
CONTRACT_FIELDS: tuple[tuple[str, str], ...] = (
    ("ExternalId", "ExternalId"),
    ("StartDate", "StartDate"),
    ("EndDate", "EndDate"),
    ("DepartmentDisplayName", "Department.DisplayName"),
    ("DepartmentExternalId", "Department.ExternalId"),
    ("TitleName", "Title.Name"),
    ("TitleExternalId", "Title.ExternalId"),
    ("TitleCode", "Title.Code"),
)
# Account fields of the reports, in report order.
ACCOUNT_FIELDS: tuple[str, ...] = ("ExtID", "name", "FirstName", "LastName", "dtActivation", "dtExpiration")

PERSON_KEY_FIELD = "ExternalId"
ACCOUNT_KEY_FIELD = "Dummy2"


def distinct_persons(persons: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One record per ExternalId with ``columns`` (default: all).

    Repeated records are identical copies, so projecting first and then taking
    distinct rows is a hash aggregate that reads only the needed columns.
    """
    if columns is None:
        return persons.distinct()
    keep = [PERSON_KEY_FIELD] + [c for c in columns if c != PERSON_KEY_FIELD]
    return persons.select(*keep).distinct()


def target_accounts(users: DataFrame, users_ext: DataFrame) -> DataFrame:
    """Users with their external id; a user without one is no account, a user
    with two is two accounts."""
    return users.join(users_ext, "id_user", "inner").select(
        "id_user", "ExtID", "name", "Title", "FirstName", "LastName", "Dummy2",
        "dtActivation", "dtExpiration", "MobileAppType",
    )


def project_prefixed(source: Column, prefix: str, fields) -> list[Column]:
    """Extract dotted paths of ``source`` named prefix + path without dots."""
    out = []
    for suffix, path in fields:
        c = source
        for part in path.split("."):
            c = c[part]
        out.append(c.alias(prefix + suffix))
    return out


def account_groups(accounts: DataFrame, fields: tuple[str, ...] = ACCOUNT_FIELDS) -> DataFrame:
    """Accounts per correlation key: how many, and ``fields`` of the account when it is one.

    The single account is picked by ``min`` of its fields, which for a group of
    one is that account; groups of two or more keep only their count.
    """
    acct = F.struct("id_user", *fields)
    return (
        accounts.select(match_key(ACCOUNT_KEY_FIELD).alias("_key"), acct.alias("_account"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("match_count"), F.min("_account").alias("_account"))
    )


REPORT_PERSON_COLUMNS = ("DisplayName", "Source", "PrimaryContract")


def person_matches(persons: DataFrame, accounts: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Every distinct person (with ``columns``) with ``match_count`` and, for
    one match, the account as struct ``_account``."""
    return match_accounts(distinct_persons(persons, columns), accounts)


def match_accounts(people: DataFrame, accounts: DataFrame, fields: tuple[str, ...] = ACCOUNT_FIELDS) -> DataFrame:
    """``person_matches`` of people who are distinct already."""
    return (
        people.withColumn("_key", match_key(PERSON_KEY_FIELD)).join(account_groups(accounts, fields), "_key", "left")
        .withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("long"))
        .withColumn("_account", F.when(F.col("match_count") == 1, F.col("_account")))
    )


def evaluation_grants(evaluation: DataFrame, system: str = "DoorAccess") -> DataFrame:
    """Evaluation rows granting an account in ``system``, compared ignoring case."""
    return evaluation.where(
        (F.lower("System") == system.lower())
        & (F.lower("Operation") == "grant")
        & (F.lower("Type") == "account")
        & (F.lower("EntitlementName") == "account")
    )


def granted_names(grants: DataFrame) -> DataFrame:
    """Distinct lower-cased names of people in the grants."""
    return grants.select(F.lower("Person").alias("_name")).where(F.col("_name").isNotNull()).distinct()


def flag_in_evaluation(people: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``PersonInEvaluation``: the display name appears in the grants."""
    names = granted_names(grants).withColumn("_hit", F.lit(True))
    return (
        people.join(names, F.lower(people["DisplayName"]) == names["_name"], "left")
        .withColumn("PersonInEvaluation", F.coalesce("_hit", F.lit(False)))
        .drop("_name", "_hit")
    )


def persons_in_evaluation(persons: DataFrame, grants: DataFrame) -> DataFrame:
    """People whose display name appears in the grants; namesakes all pass."""
    names = granted_names(grants)
    people = distinct_persons(persons, ("DisplayName",))
    return people.join(names, F.lower(people["DisplayName"]) == names["_name"], "left_semi").select(
        "ExternalId", "DisplayName"
    )


def _person_columns() -> list[Column]:
    return [
        F.col("ExternalId").alias("PersonExternalId"),
        F.col("DisplayName").alias("PersonDisplayName"),
        F.col("PersonInEvaluation"),
        F.lit(PERSON_KEY_FIELD).alias("PersonCorrelationField"),
        F.col("ExternalId").alias("PersonCorrelationValue"),
        F.col("Source.DisplayName").alias("PersonSourceDisplayName"),
    ]


def expand_contracts(people: DataFrame, all_contracts: bool = False, keep_contractless: bool = False) -> DataFrame:
    """One row per person for the primary contract, or one per contract.

    People without a (primary) contract give no row unless
    ``keep_contractless`` is set.
    """
    if all_contracts:
        source = F.col("Contracts")
    else:
        source = F.array_compact(F.array(F.col("PrimaryContract")))
    explode = F.explode_outer if keep_contractless else F.explode
    return people.withColumn("_contract", explode(source))


def report_matches(persons: DataFrame, accounts: DataFrame, all_contracts: bool = False) -> DataFrame:
    """``person_matches`` with what the reports on people show."""
    return person_matches(persons, accounts, REPORT_PERSON_COLUMNS + (("Contracts",) if all_contracts else ()))


def correlated_persons(
    persons: DataFrame, accounts: DataFrame, grants: DataFrame, all_contracts: bool = False
) -> DataFrame:
    """People with exactly one matching account, with contract and account details."""
    return correlated_rows(report_matches(persons, accounts, all_contracts), grants, all_contracts)


def correlated_rows(matches: DataFrame, grants: DataFrame, all_contracts: bool = False) -> DataFrame:
    """``correlated_persons`` of ``report_matches``."""
    rows = expand_contracts(flag_in_evaluation(matches.where(F.col("match_count") == 1), grants), all_contracts)
    return rows.select(
        *_person_columns(),
        F.lit(None).cast("string").alias("AccountCorrelationWarning"),
        *project_prefixed(F.col("_contract"), "Contract", CONTRACT_FIELDS),
        *[F.col("_account")[f].alias("Account" + f) for f in ACCOUNT_FIELDS],
    )


def uncorrelated_persons(
    persons: DataFrame, accounts: DataFrame, grants: DataFrame, all_contracts: bool = False
) -> DataFrame:
    """People with no matching account, with contract details."""
    return uncorrelated_rows(report_matches(persons, accounts, all_contracts), grants, all_contracts)


def uncorrelated_rows(matches: DataFrame, grants: DataFrame, all_contracts: bool = False) -> DataFrame:
    """``uncorrelated_persons`` of ``report_matches``."""
    rows = expand_contracts(flag_in_evaluation(matches.where(F.col("match_count") == 0), grants), all_contracts)
    return rows.select(*_person_columns(), *project_prefixed(F.col("_contract"), "Contract", CONTRACT_FIELDS))


def orphan_accounts(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Account rows whose correlation value matches no person.

    Accounts without a value cannot match and skip the join: sending them
    through it would put every one of them on the same shuffle partition.
    """
    keyed = accounts.withColumn("_key", match_key(ACCOUNT_KEY_FIELD))
    person_keys = persons.select(match_key(PERSON_KEY_FIELD).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unmatched = keyed.where(F.col("_key").isNotNull()).join(person_keys, "_key", "left_anti")
    return keyed.where(F.col("_key").isNull()).unionByName(unmatched).drop("_key")


def uncorrelated_accounts(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Accounts whose correlation value matches no person."""
    return orphan_accounts(accounts, persons).select(
        "id_user", *[F.col(f).alias("Account" + f) for f in ACCOUNT_FIELDS])


def ambiguous_matches(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """People whose correlation value matches two or more accounts.

    Counting runs first with partial aggregation; id lists are gathered only
    for the keys that are ambiguous.
    """
    keyed = accounts.select(match_key(ACCOUNT_KEY_FIELD).alias("_key"), "id_user", "ExtID").where(
        F.col("_key").isNotNull()
    )
    shared = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("match_count")).where(F.col("match_count") >= 2)
    lists = (
        keyed.join(shared.select("_key"), "_key", "left_semi")
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.sort_array(F.collect_list("id_user")).alias("id_users"),
            F.sort_array(F.collect_list("ExtID")).alias("account_ext_ids"),
        )
    )
    people = distinct_persons(persons, ("DisplayName",)).withColumn("_key", match_key(PERSON_KEY_FIELD))
    return people.join(lists, "_key", "inner").select(
        F.col("ExternalId").alias("PersonExternalId"),
        F.col("DisplayName").alias("PersonDisplayName"),
        "match_count",
        "id_users",
        "account_ext_ids",
    )


def create_reference() -> Column:
    """The staging key of a create, from the columns of ``match_accounts``: the
    single account's ExtID, else the employee id; NULL for several accounts."""
    one_ext = F.nullif(F.col("_account")["ExtID"], F.lit(""))
    return (F.when(F.col("match_count") == 1, F.coalesce(one_ext, F.col("ExternalId")))
            .when(F.col("match_count") == 0, F.col("ExternalId")))


def person_account_matches(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per person: match count, the staging key a create would use, and the
    single matched account."""
    m = person_matches(persons, accounts, ())
    return m.select(
        "ExternalId",
        "match_count",
        create_reference().alias("staging_key"),
        F.col("_account")["id_user"].alias("matched_id_user"),
    )


def namesake_persons(persons: DataFrame) -> DataFrame:
    """Display names held by two or more people, compared ignoring case."""
    people = distinct_persons(persons, ("DisplayName",)).select(F.lower("DisplayName").alias("display_name"), "ExternalId").where(
        F.col("display_name").isNotNull()
    )
    shared = people.groupBy("display_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (
        people.join(shared.select("display_name"), "display_name", "left_semi")
        .groupBy("display_name")
        .agg(
            F.count(F.lit(1)).alias("person_count"),
            F.sort_array(F.collect_list("ExternalId")).alias("external_ids"),
        )
    )


def person_contracts_all(persons: DataFrame) -> DataFrame:
    """One row per contract of every person, each with its own values."""
    rows = expand_contracts(distinct_persons(persons, ("DisplayName", "Contracts")), all_contracts=True)
    return rows.select(
        F.col("ExternalId").alias("PersonExternalId"),
        F.col("DisplayName").alias("PersonDisplayName"),
        *project_prefixed(F.col("_contract"), "Contract", CONTRACT_FIELDS),
    )


def correlation_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named stage, one row per stage (0 when empty)."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluated_persons(persons: DataFrame, grants: DataFrame) -> DataFrame:
    """Person records whose display name appears in the grants (all columns)."""
    names = granted_names(grants)
    return persons.join(names, F.lower(persons["DisplayName"]) == names["_name"], "left_semi")


def correlation_report(persons: DataFrame, accounts: DataFrame, grants: DataFrame,
                       all_contracts: bool = False, evaluation_only: bool = False,
                       matches: DataFrame | None = None) -> dict[str, DataFrame]:
    """The three reports of the correlation job, by name.

    ``evaluation_only`` first narrows the people to those in the grants; the
    ownerless-account report is then taken against that narrower set, so it
    grows. ``all_contracts`` gives one row per contract instead of the primary.
    ``matches``, when given, are the ``report_matches`` of all these people.
    """
    if matches is not None:
        persons = matches
    else:
        if evaluation_only:
            persons = evaluated_persons(persons, grants)
        matches = report_matches(persons, accounts, all_contracts)
    return {
        "correlated": correlated_rows(matches, grants, all_contracts),
        "uncorrelated_person": uncorrelated_rows(matches, grants, all_contracts),
        "uncorrelated_account": uncorrelated_accounts(accounts, persons),
    }
