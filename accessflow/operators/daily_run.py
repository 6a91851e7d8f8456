"""What each person's contracts ask for today, and the staging writes that bring it about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessflow import schemas
from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.text import normalize_nulls
from accessflow.operators import correlate as C
from accessflow.operators import lifecycle as L
from accessflow.operators import mapping as M
from accessflow.operators.access import running_contracts
from accessflow.operators.staging import insert_rows, lookup_staging, patch_rows

# What enabling and disabling an account writes.
VALIDITY = ("Action", "dtActivation", "dtExpiration")


def _does(action: str) -> Column:
    return F.array_contains("actions", action)


def decide_today(persons: DataFrame, accounts: DataFrame, staging: DataFrame, as_of: str = D.DEFAULT_AS_OF,
                 spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """One row per person: the actions that are due at ``as_of``, in order, and the validity they leave.

    People under contract get a current, open account; the account of others is
    closed unless it is staged for deletion. ``reason`` says why a person can't
    be handled: several accounts (MultipleFound), a reference that another person
    has too (SharedReference) or a value that staging can't hold (ValueTooLong).
    Those people have no actions. ``_create``, ``_person`` and ``_diffs`` hold what the writes need.
    """
    at = D.ts_ntz(as_of)
    create = {n: c for n, c in M.create_columns(spec).items() if n != "ExtID"}
    people = M.mapped_persons(persons, _create=create, _person=M.update_columns(spec),
                              _work={"employed": running_contracts(F.col("Contracts"), at)})
    known = C.match_accounts(people, accounts).select(
        "ExternalId", "match_count", C.create_reference().alias("account_ref"), "_work.employed", "_create", "_person")
    found = L.with_differences(lookup_staging(known, staging), spec, keep=VALIDITY)
    sharers = known.groupBy(match_key("account_ref").alias("_key")).agg(F.count(F.lit(1)).alias("_sharers")).where("_sharers > 1")
    found = found.join(sharers.where(F.col("_key").isNotNull()), "_key", "left")

    new, before = F.col("staging_matches") == 0, F.col("_before")
    differs = ~new & (F.size("_diffs") > 0)

    def mapped(name: str) -> Column:
        """The column after a create or update."""
        created = F.col("_create")[name] if name in create else F.lit(schemas.STAGING_BY_NAME[name].default)
        updated = before[name]
        if name in M.update_columns(spec):
            updated = F.when(F.exists("_diffs", lambda d: d["column_name"] == name), F.col("_person")[name]).otherwise(updated)
        return F.when(F.col("employed"), F.when(new, created).otherwise(updated)).otherwise(before[name])

    activation, expiration = mapped("dtActivation"), mapped("dtExpiration")
    is_open = F.coalesce((activation <= at) & (expiration.isNull() | (expiration >= at)), F.lit(False))
    due = F.when(F.col("employed"), F.array(F.when(new, "create").when(differs, "update"), F.when(~is_open, "enable"))).otherwise(
        F.array(F.when(~new & is_open & (before["Action"] != 4), "disable")))
    writes_too_long = F.when(new, M.too_long("ExtID", F.col("account_ref")) | F.exists(
        F.array(*[M.too_long(n, F.col("_create")[n]) for n in create]), lambda long: long)).otherwise(
        F.exists("_diffs", lambda d: d["too_long"]))
    reason = (F.when((F.col("match_count") > 1) | (F.col("staging_matches") > 1), "MultipleFound")
              .when(F.col("_sharers").isNotNull(), "SharedReference").when(F.col("employed") & writes_too_long, "ValueTooLong"))
    closed = L.disable_values(before["dtActivation"], at)
    decided = found.withColumn("reason", reason).withColumn(
        "actions", F.when(F.col("reason").isNull(), F.array_compact(due)).otherwise(F.array().cast("array<string>")))

    def after(name: str, enabled: Column, disabled: Column) -> Column:
        unchanged = F.when(F.size("actions") > 0, mapped(name)).otherwise(before[name])
        return F.when(_does("enable"), enabled).when(_does("disable"), disabled).otherwise(unchanged).alias(name)

    return decided.select(
        "ExternalId", "account_ref", "employed", "actions", "reason", after("dtActivation", D.midnight(at), closed[0]),
        after("dtExpiration", D.null_ts(), closed[1]), "_key", "_create", "_person",
        F.transform("_diffs", lambda d: d["column_name"]).alias("_diffs"))


def _stored(source: str, name: str, mode: str) -> Column:
    value = F.col(source)[name]
    return normalize_nulls(value, mode) if isinstance(schemas.STAGING_BY_NAME[name].dtype, T.StringType) else value


def apply_actions(decided: DataFrame, staging: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """The staging that the actions of ``decide_today`` leave; only rows with an action are written."""
    created, updated = (decided.schema[s].dataType.names for s in ("_create", "_person"))
    switched = _does("enable") | _does("disable")
    new = decided.where(_does("create")).select(
        F.col("account_ref").alias("ExtID"), "dtActivation", "dtExpiration",
        *[(F.when(switched, F.lit(3)).otherwise(F.col("_create")[n]) if n == "Action" else _stored("_create", n, "insert")).alias(n)
          for n in created if n not in ("dtActivation", "dtExpiration")])

    columns = list(dict.fromkeys((*updated, *VALIDITY)))
    values = {n: _stored("_person", n, "update") for n in updated} | {n: F.col(n) for n in VALIDITY[1:]}
    values["Action"] = F.when(switched, F.lit(3)).otherwise(values.get("Action", F.lit(3)))
    nothing = F.array().cast("array<string>")
    names = F.array_union(F.when(_does("update"), F.col("_diffs")).otherwise(nothing),
                          F.when(switched, F.array(*map(F.lit, VALIDITY))).otherwise(nothing))
    changed = decided.where((F.size("actions") > 0) & ~_does("create")).select(
        "_key", names.alias("_set"), *[values[n].alias(n) for n in columns])
    return patch_rows(staging, changed, columns).unionByName(insert_rows(new, as_of))
