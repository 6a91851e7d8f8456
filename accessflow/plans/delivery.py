"""Delivery of staging changes to the staging database.

A delivery is a folder with everything one merge needs: the rows, the text of
the merge, the rows that the table can't hold, and a record once it was sent.
A retried run sends a delivery again only if that record is missing, and then
replaces the rows in the load table, so nothing arrives twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.operators import correlate as C
from accessflow.operators.staging import staging_changes
from accessflow.plans.replay import written_rows
from accessflow.session import new_run_dir
from accessflow.sources.database import merge_statement, publish_staging
from accessflow.sources.files import path_exists
from accessflow.sources.tables import Tables


@dataclass
class Delivery:
    folder: str
    changes: DataFrame
    quarantine: DataFrame
    merge: str
    load_table: str


def prepare_delivery(previous: DataFrame, written: DataFrame, folder: str, staging_table: str = "staging",
                     load_table: str = "staging_load", names: dict[str, str] | None = None) -> Delivery:
    """Put what changed in the ``written`` staging rows into a new ``folder``.

    ``names`` maps staging columns to the database's own names.
    """
    spark = previous.sparkSession
    staging_changes(previous, written).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    merge = merge_statement(staging_table, load_table, names)
    spark.createDataFrame([(merge,)], "value string").coalesce(1).write.text(f"{folder}/merge")
    broken = F.size("violations") > 0
    return Delivery(folder, changes.where(~broken).drop("violations"), changes.where(broken), merge, load_table)


def send_delivery(delivery: Delivery, url: str, options: dict[str, str] | None = None) -> bool:
    """Fill the load table for the merge, unless that was done before; tells whether it sent anything."""
    spark = delivery.changes.sparkSession
    record = f"{delivery.folder}/sent"
    if path_exists(spark, f"{record}/_SUCCESS"):
        return False
    publish_staging(delivery.changes, url, delivery.load_table, options, mode="overwrite")
    delivery.changes.groupBy("change").count().write.mode("append").parquet(record)
    return True


def staging_publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """New and changed staging rows after the whole request log of ``root``.

    Only rows that requests wrote are compared with staging as read.
    """
    t = Tables(spark, root)
    folder = new_run_dir(spark, "delivery")
    written = written_rows(t.requests, t.persons, C.target_accounts(t.users, t.users_ext), t.staging)
    return prepare_delivery(t.staging.select(*schemas.STAGING_NAMES), written, folder).changes
