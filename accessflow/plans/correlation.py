"""Correlation jobs over a folder of tables: who owns which target account."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.operators import account_owners
from accessflow.operators import correlate as C
from accessflow.operators.correlation_settings import compare_settings
from accessflow.operators.ordering import with_position
from accessflow.sources.tables import Tables

log = logging.getLogger(__name__)


def _accounts(t: Tables) -> DataFrame:
    return C.target_accounts(t.users, t.users_ext)


def target_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _accounts(t)


def evaluation_grants(spark: SparkSession, root: str, system: str = "DoorAccess") -> DataFrame:
    return C.evaluation_grants(Tables(spark, root).evaluation, system)


def persons_in_evaluation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.persons_in_evaluation(t.persons, C.evaluation_grants(t.evaluation))


def correlated_persons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.correlated_persons(t.persons, _accounts(t), C.evaluation_grants(t.evaluation))


def uncorrelated_persons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.uncorrelated_persons(t.persons, _accounts(t), C.evaluation_grants(t.evaluation))


def uncorrelated_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.uncorrelated_accounts(_accounts(t), t.persons)


def suggest_account_owners(spark: SparkSession, root: str) -> DataFrame:
    """An owner for each ownerless target account, from people without one."""
    t = Tables(spark, root)
    return account_owners.suggest_account_owners(t.persons, _accounts(t))


def ambiguous_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.ambiguous_matches(t.persons, _accounts(t))


def person_account_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.person_account_matches(t.persons, _accounts(t))


def namesake_persons(spark: SparkSession, root: str) -> DataFrame:
    return C.namesake_persons(Tables(spark, root).persons)


def person_contracts_all(spark: SparkSession, root: str) -> DataFrame:
    return C.person_contracts_all(Tables(spark, root).persons)


def accounts_by_last_name(spark: SparkSession, root: str) -> DataFrame:
    """Target accounts in report order: last name ignoring case, NULL first."""
    accounts = _accounts(Tables(spark, root)).select("id_user", "ExtID", "LastName")
    order = [F.lower("LastName").asc_nulls_first(), F.col("id_user").asc(), F.col("ExtID").asc_nulls_first()]
    return with_position(accounts, order).select("position", "id_user", "ExtID", "LastName")


def correlation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the inputs and the default reports.

    The three person reports are filters on one match table, so their counts
    come from a single aggregation over it instead of three report plans.
    """
    t = Tables(spark, root)
    accounts = _accounts(t)
    grants = C.evaluation_grants(t.evaluation)
    m = C.person_matches(t.persons, accounts, ("PrimaryContract",))
    n, contract = F.col("match_count"), F.col("PrimaryContract").isNotNull()
    people = m.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when((n == 1) & contract, 1)).alias("correlated"),
        F.count(F.when((n == 0) & contract, 1)).alias("uncorrelated_persons"),
        F.count(F.when(n >= 2, 1)).alias("ambiguous"),
    ).select(F.expr("stack(4, 'persons', persons, 'correlated', correlated, 'uncorrelated_persons', "
                    "uncorrelated_persons, 'ambiguous', ambiguous) AS (stage, row_count)"))
    others = C.correlation_counts({
        "evaluation_grants": grants,
        "accounts": accounts,
        "uncorrelated_accounts": C.uncorrelated_accounts(accounts, t.persons),
    })
    return others.unionByName(people)


def report_rows(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """The three correlation reports on the people of ``matches`` as one tagged key table."""
    employed = matches.where(F.col("PrimaryContract").isNotNull())
    correlated = employed.where(F.col("match_count") == 1).select(
        F.lit("correlated").alias("report"),
        F.col("ExternalId").alias("person_external_id"),
        F.col("_account")["id_user"].alias("id_user"),
        F.col("_account")["ExtID"].alias("account_ext_id"),
    )
    lonely = employed.where(F.col("match_count") == 0).select(
        F.lit("uncorrelated_person").alias("report"),
        F.col("ExternalId").alias("person_external_id"),
        F.lit(None).cast("long").alias("id_user"),
        F.lit(None).cast("string").alias("account_ext_id"),
    )
    orphans = C.uncorrelated_accounts(accounts, matches).select(
        F.lit("uncorrelated_account").alias("report"),
        F.lit(None).cast("string").alias("person_external_id"),
        "id_user",
        F.col("AccountExtID").alias("account_ext_id"),
    )
    return correlated.unionByName(lonely).unionByName(orphans)


def run_correlation_report(
    spark: SparkSession,
    snapshot_path: str,
    evaluation_path: str | None,
    users: DataFrame,
    users_ext: DataFrame,
    out_dir: str,
    system: str = "DoorAccess",
    all_contracts: bool = False,
    evaluation_only: bool = False,
    layout: str = "document",
) -> DataFrame:
    """The whole correlation job.

    Reads the person snapshot (in the given ``layout``) and the evaluation extract, correlates
    people with the target's accounts, writes the three reports as
    ';'-separated files below ``out_dir`` (each run a newer version that
    replaces the earlier one for readers), logs the row count of every input
    and report, and returns the reports as one tagged key table. People are
    matched once; all reports and counts read the kept matches.
    """
    from accessflow.session import new_run_dir
    from accessflow.sources.files import read_evaluation, read_person_snapshot, write_report

    persons = read_person_snapshot(spark, snapshot_path, layout)
    evaluation = read_evaluation(spark, evaluation_path)
    grants = C.evaluation_grants(evaluation, system)
    people = C.evaluated_persons(persons, grants) if evaluation_only else persons
    accounts = C.target_accounts(users, users_ext).persist()
    matches = C.report_matches(people, accounts, all_contracts).persist()
    reports = C.correlation_report(people, accounts, grants, all_contracts, matches=matches)
    written = {name: write_report(df, f"{out_dir}/{name}") for name, df in reports.items()}
    counts = C.correlation_counts(
        {
            "evaluation_grants": grants,
            "persons": C.distinct_persons(persons if evaluation_only else matches, ()),
            "accounts": accounts,
            **{name: spark.read.option("header", True).option("sep", ";").csv(path) for name, path in written.items()},
        }
    )
    for row in counts.collect():
        log.info("correlation stage %s: %d rows", row["stage"], row["row_count"])
    rows_dir = f"{new_run_dir(spark, 'correlation-report')}/rows"
    report_rows(matches, accounts).write.parquet(rows_dir)
    matches.unpersist()
    accounts.unpersist()
    return spark.read.parquet(rows_dir)


def correlation_settings_trial(spark: SparkSession, root: str) -> DataFrame:
    """The usual correlation settings side by side, for the choice of one before go-live."""
    t = Tables(spark, root)
    return compare_settings(t.persons, C.target_accounts(t.users, t.users_ext), t.staging)
