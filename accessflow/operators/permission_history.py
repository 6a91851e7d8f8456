"""Which account held which permission when, from the starting lists and the requests that changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions.lists import clean_items
from accessflow.operators.permissions import LIST_COLUMN

_HELD = ("account", "permission_kind", "permission_id")


def _ids(value: Column) -> Column:
    return F.transform(clean_items(value), lambda item: F.lower(item))


def held_permissions(staging: DataFrame) -> DataFrame:
    """account, permission_kind and permission_id of every item in the staging lists, all lower-cased, once each."""
    lists = F.array(*[F.struct(F.lit(kind).alias("permission_kind"), _ids(F.col(column)).alias("ids"))
                      for kind, column in LIST_COLUMN.items()])
    return staging.select(F.lower("ExtID").alias("account"), F.inline(lists)).select(
        "account", "permission_kind", F.explode("ids").alias("permission_id")).distinct()


def permission_periods(staging: DataFrame, written: DataFrame) -> DataFrame:
    """Unbroken periods in which an account's list held a permission, numbered from 1 in ``seq`` order.

    ``staging`` is as it was before the requests ``written``, which are the
    grants and revokes that changed a list. A period without a first request
    was there from the start; one without a last request goes on.
    """
    changes = written.select(
        F.lower("account_ref").alias("account"), "permission_kind", F.explode(_ids(F.col("permission_id"))).alias("permission_id"),
        "seq", "request_id", "ts", (F.col("op") == "grant").alias("_holds"))
    events = held_permissions(staging).withColumn("_holds", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    in_order = Window.partitionBy(*_HELD).orderBy(F.col("seq").asc_nulls_first(), "request_id")
    # An id that a list holds already starts no new period.
    turns = events.withColumn("_held", F.lag("_holds", 1, False).over(in_order)).where(F.col("_holds") != F.col("_held"))
    return turns.select(
        *_HELD, "_holds", F.sum(F.col("_holds").cast("int")).over(in_order).cast("int").alias("period"),
        F.col("request_id").alias("from_request_id"), F.col("ts").alias("from_ts"),
        F.lead("request_id").over(in_order).alias("to_request_id"), F.lead("ts").over(in_order).alias("to_ts"),
    ).where("_holds").drop("_holds")
