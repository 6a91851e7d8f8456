"""The staging outbox: lookups by key, inserts and patches, and what the
target's import will pick up.

Staging is never updated in place. A job computes the next snapshot from the
current one and its writes and stores it at a new location; the pending flag
of every written row is set so the consumer imports it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.lists import names_where
from accessflow.functions.text import flatten_to_text, normalize_nulls

# Decoded values of the Action column.
ACTION_NAMES: dict[int, str] = {
    1: "create",
    2: "update",
    3: "upsert",
    4: "delete",
    8: "cancel key",
    9: "ban",
    10: "unban",
    11: "upsert with mobile key",
}
DELETE_ACTION = 4


def staging_row() -> Column:
    """All staging columns as one struct, in staging order."""
    return F.struct(*[F.col(n) for n in schemas.STAGING_NAMES])


def staging_key_counts(staging: DataFrame) -> DataFrame:
    """Number of staging rows per lower-cased ExtID (hash aggregate on the key only)."""
    return (
        staging.select(match_key("ExtID").alias("_key")).where(F.col("_key").isNotNull())
        .groupBy("_key").agg(F.count(F.lit(1)).alias("staging_matches"))
    )


def lookup_staging(requests: DataFrame, staging: DataFrame, ref: str = "account_ref") -> DataFrame:
    """Add the staging row of each request's reference, ignoring case.

    ``staging_matches`` is 0, 1 or more; ``_row`` holds the row when it is 1.
    Rows are joined only to requests whose key has exactly one row, so the join
    never multiplies requests. Requests without a reference get keys of their
    own that match nothing, so that they don't meet in one task.
    """
    alone = F.concat(F.lit("\0"), F.xxhash64(*requests.columns).cast("string"))
    keyed = requests.withColumn("_key", F.coalesce(match_key(ref), alone)).join(staging_key_counts(staging), "_key", "left") \
        .withColumn("staging_matches", F.coalesce("staging_matches", F.lit(0)).cast("long"))
    rows = staging.select(match_key("ExtID").alias("_rkey"), staging_row().alias("_row")).where(F.col("_rkey").isNotNull())
    cond = (keyed["_key"] == rows["_rkey"]) & (keyed["staging_matches"] == 1)
    return keyed.join(rows, cond, "left").drop("_rkey")


def request_staging_lookup(requests: DataFrame, staging: DataFrame) -> DataFrame:
    from accessflow.operators.requests import distinct_requests

    r = distinct_requests(requests).where(F.col("account_ref").isNotNull() & (F.col("account_ref") != ""))
    found = lookup_staging(r, staging)
    lookup = (F.when(F.col("staging_matches") == 0, F.lit("none"))
              .when(F.col("staging_matches") == 1, F.lit("one")).otherwise(F.lit("many")))
    return found.select(
        "request_id", "account_ref", "staging_matches", lookup.alias("lookup"),
        *[F.col("_row")[c].alias(c) for c in ("ExtID", "Action", "pending", "dtActivation", "dtExpiration")],
    )


def insert_rows(rows: DataFrame, as_of: Column | str) -> DataFrame:
    """Complete new staging rows: columns ``rows`` lacks take the table's
    defaults, ProcessedDateTime defaults to ``as_of`` and pending is 1."""
    at = D.ts_ntz(as_of) if isinstance(as_of, str) else as_of
    cols = []
    for c in schemas.STAGING_COLUMNS:
        if c.name == "pending":
            value = F.lit(1)
        elif c.name in rows.columns:
            value = F.col(c.name)
        elif c.default == "AS_OF":
            value = at
        else:
            value = F.lit(c.default)
        cols.append(value.cast(c.dtype).alias(c.name))
    return rows.select(*cols)


def patch_rows(staging: DataFrame, patches: DataFrame, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of the keyed rows and set pending; the rest stays.

    ``patches`` has ``_key`` (lower-cased ExtID), ``_set`` (the names to
    overwrite, so a value can be cleared to NULL) and one column per name in
    ``columns`` holding the new value. Each key must occur at most once.
    """
    p = patches.select("_key", "_set", *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = staging.withColumn("_key", match_key("ExtID")).join(p, "_key", "left")
    hit = F.col("_set").isNotNull()
    out = []
    for c in schemas.STAGING_COLUMNS:
        if c.name == "pending":
            value = F.when(hit, F.lit(1)).otherwise(F.col("pending"))
        elif c.name in columns:
            value = F.when(F.coalesce(F.array_contains("_set", c.name), F.lit(False)),
                           F.col(f"_new_{c.name}").cast(c.dtype)).otherwise(F.col(c.name))
        else:
            value = F.col(c.name)
        out.append(value.cast(c.dtype).alias(c.name))
    return joined.select(*out)


def pending_changes(staging: DataFrame) -> DataFrame:
    """Rows the consumer imports next, with the action decoded."""
    mapping = F.create_map(*[x for k, v in ACTION_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return staging.where(F.col("pending") == 1).select(
        "ExtID", "Action", F.coalesce(mapping[F.col("Action")], F.lit("unknown")).alias("action_name"),
        "dtActivation", "dtExpiration", "ProcessedDateTime",
    )


def flatten_staging_rows(staging: DataFrame) -> DataFrame:
    return flatten_to_text(staging.select(*schemas.STAGING_NAMES))


def repair_validity(staging: DataFrame) -> DataFrame:
    """Rows whose expiration day is on or before their activation day, with the
    activation that puts it back before the expiration."""
    broken = F.col("dtExpiration").isNotNull() & (F.to_date("dtExpiration") <= F.to_date("dtActivation"))
    return staging.where(broken).select(
        "ExtID", "dtActivation", "dtExpiration", D.days_before(F.col("dtExpiration"), 1).alias("repaired_dtActivation")
    )


def duplicate_names(staging: DataFrame) -> DataFrame:
    """Names (Title, FirstName, LastName joined by spaces) held by two or more rows,
    compared lower-cased; the target requires unique names."""
    named = staging.where(F.col("Title").isNotNull() | F.col("FirstName").isNotNull() | F.col("LastName").isNotNull()) \
        .select(F.lower(F.concat_ws(" ", "Title", "FirstName", "LastName")).alias("name_key"), "ExtID")
    shared = named.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return (
        named.join(shared.select("name_key"), "name_key", "left_semi")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sort_array(F.collect_list("ExtID")).alias("ext_ids"))
    )


def never_enabled_accounts(staging: DataFrame, users_ext: DataFrame) -> DataFrame:
    """Live rows still at the not-yet-active activation, and whether the target
    knows the account."""
    rows = staging.where((F.col("Action") != DELETE_ACTION) & (F.col("dtActivation") == D.ts_ntz(D.NOT_YET_ACTIVE)))
    known = users_ext.select(match_key("ExtID").alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn("in_target", F.lit(True))
    return rows.withColumn("_key", match_key("ExtID")).join(known, "_key", "left").select(
        "ExtID", "pending", "ProcessedDateTime", F.coalesce("in_target", F.lit(False)).alias("in_target")
    )


def staging_changes(previous: DataFrame, written: DataFrame) -> DataFrame:
    """What a delivery must send for the rows ``written`` since ``previous``.

    One row per new key (``change`` is insert) or key with other values (update,
    with the names of the columns that differ). Columns that ``written`` lacks are
    as before, in new rows the table's defaults. The texts '' and 'NULL' count as
    NULL. A row that waits for the import again counts as changed, so a delete
    repeated after processing is sent again; the import's feedback is not
    compared. ``violations`` names the texts too long for the table.
    """
    compared = [c for c in schemas.STAGING_COLUMNS if c.name not in schemas.FEEDBACK_COLUMNS]
    values = {c.name: (normalize_nulls(F.col(c.name), "update") if c.max_length else F.col(c.name)).alias(c.name) for c in compared}
    others = [n for n in values if n != "ExtID"]
    given = [n for n in values if n in written.columns]
    new = F.col("_old").isNull()
    # Dealt by key first, rows move once for both the distinct rows and the join.
    before = previous.select(*values.values()).repartition("ExtID").distinct().select("ExtID", F.struct(*others).alias("_old"))
    joined = written.select(*[values[n] for n in given]).repartition("ExtID").distinct().join(before, "ExtID", "left").withColumns({
        c.name: F.when(new, F.lit(c.default).cast(c.dtype)).otherwise(F.col("_old")[c.name])
        for c in compared if c.name not in given})
    differs = {n: ~F.col(n).eqNullSafe(F.col("_old")[n]) for n in sorted(given) if n != "ExtID"}
    too_long = {f"{c.name}:length": F.length(c.name) > c.max_length for c in compared if c.max_length}
    return joined.where(new | reduce(or_, differs.values())).select(
        F.when(new, "insert").otherwise("update").alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(names_where(differs)).alias("changed_columns"),
        F.lit(1).alias("pending"), *[c.name for c in compared if c.name != "pending"],
        F.coalesce(names_where(too_long), F.array().cast("array<string>")).alias("violations"))
