"""The daily run: everyone's access follows their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.operators import correlate as C
from accessflow.operators import mapping as M
from accessflow.operators.daily_run import apply_actions, decide_today
from accessflow.session import new_run_dir
from accessflow.sources.tables import Tables


def run_day(persons: DataFrame, accounts: DataFrame, staging: DataFrame, run_dir: str, as_of: str = D.DEFAULT_AS_OF,
            spec: M.MappingSpec = M.MappingSpec()) -> tuple[DataFrame, DataFrame]:
    """Decide and write one day; returns the decisions and the next staging snapshot.

    The new folder ``run_dir`` also gets an ``audit`` entry per action and, in
    ``quarantine``, the people who could not be handled, with the reason.
    """
    spark = staging.sparkSession
    decide_today(persons, accounts, staging, as_of, spec).write.parquet(f"{run_dir}/decided")
    decided = spark.read.parquet(f"{run_dir}/decided")
    decided.select("ExternalId", "account_ref", F.explode("actions").alias("action")).select(
        "ExternalId", "action", F.format_string("%s %s", "action", F.to_json(F.struct(F.col("account_ref").alias("ref")))).alias("message"),
        F.lit(False).alias("is_error")).write.parquet(f"{run_dir}/audit")
    decided.where("reason is not null").select("ExternalId", "account_ref", "reason").write.parquet(f"{run_dir}/quarantine")
    apply_actions(decided, staging, as_of).write.parquet(f"{run_dir}/staging")
    return decided, spark.read.schema(schemas.STAGING).parquet(f"{run_dir}/staging")


def daily_lifecycle_run(spark: SparkSession, root: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """What the day's run did for each person, and the validity of their staging row afterwards."""
    t = Tables(spark, root)
    decided, _ = run_day(t.persons, C.target_accounts(t.users, t.users_ext), t.staging, new_run_dir(spark, "daily"), as_of)
    return decided.select("ExternalId", "account_ref", "employed", "actions", F.col("reason").isNotNull().alias("is_error"),
                          "dtActivation", "dtExpiration")
