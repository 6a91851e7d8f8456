"""Account lifecycle planning: create, update, enable, disable and delete.

Each planner takes the request rows of its operation and plans every request
alone against staging as read: the staging row is found by one join, and the
branches of the decision are one ``CASE`` column. A plan row carries the
decision, its reason and whether it is an error; bad data never stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.text import as_text, comparable, normalize_nulls
from accessflow.operators import correlate as C
from accessflow.operators import mapping as M
from accessflow.operators.requests import distinct_requests, with_validation
from accessflow.operators.staging import insert_rows, lookup_staging, patch_rows
from accessflow import schemas

def _empty() -> Column:
    return F.array().cast("array<string>")


def requests_of(requests: DataFrame, op: str, kind: str | None = None) -> DataFrame:
    """Distinct requests of one operation (ignoring case), validated."""
    r = with_validation(distinct_requests(requests)).where(F.col("op_l") == op)
    if kind is not None:
        r = r.where(F.col("permission_kind") == kind)
    return r


def _differs(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def _changed(checks: dict[str, Column]) -> Column:
    """Sorted names of the columns whose check is true."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks.items()])))


def _outcome(decision: Column, reason: Column, is_error: Column) -> list[Column]:
    return [decision.alias("decision"), reason.alias("reason"), is_error.alias("is_error")]


def plan_enable(requests: DataFrame, staging: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Enable: activation today at midnight, no expiry, Action 3.

    Invalid: Error with its reason. No staging row: Error NotFound. Already
    holding all three: NoChange (no write). Otherwise Enable.
    """
    r = lookup_staging(requests_of(requests, "enable"), staging)
    today = D.midnight(D.ts_ntz(as_of))
    row = F.col("_row")
    changed = _changed({
        "Action": _differs(row["Action"], F.lit(3)),
        "dtActivation": _differs(row["dtActivation"], today),
        "dtExpiration": row["dtExpiration"].isNotNull(),
    })
    n = F.col("staging_matches")
    invalid = F.col("invalid")
    decision = (F.when(invalid.isNotNull(), "Error").when(n == 0, "Error").when(n > 1, "Error")
                .when(F.size(changed) == 0, "NoChange").otherwise("Enable"))
    reason = (F.when(invalid.isNotNull(), invalid).when(n == 0, "NotFound").when(n > 1, "MultipleFound"))
    ok = decision.isin("Enable", "NoChange")
    return r.select(
        "request_id", "account_ref", *_outcome(decision, reason, decision == "Error"),
        F.when(decision == "Enable", changed).when(decision == "NoChange", _empty()).otherwise(_empty()).alias("changed_columns"),
        F.when(decision == "Enable", today).when(ok, row["dtActivation"]).alias("new_dtActivation"),
        F.when(decision == "Enable", D.null_ts()).when(ok, row["dtExpiration"]).alias("new_dtExpiration"),
    )


def disable_values(activation: Column, as_of: Column) -> tuple[Column, Column]:
    """(new activation, new expiration) of a disable at ``as_of``: expire at the
    start of yesterday and keep the activation's day before that."""
    expiration = D.days_before(as_of, 1)
    new_act = F.when(F.to_date(activation) >= F.to_date(expiration), D.days_before(expiration, 1)).otherwise(activation)
    return new_act, expiration


def plan_disable(requests: DataFrame, staging: DataFrame, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Disable: expire at the start of yesterday, activation kept before it.

    Invalid: Error. No staging row: Skip NotFound. No difference: NoChange.
    Otherwise Disable.
    """
    r = lookup_staging(requests_of(requests, "disable"), staging)
    row = F.col("_row")
    new_act, new_exp = disable_values(row["dtActivation"], D.ts_ntz(as_of))
    changed = _changed({
        "Action": _differs(row["Action"], F.lit(3)),
        "dtActivation": _differs(row["dtActivation"], new_act),
        "dtExpiration": _differs(row["dtExpiration"], new_exp),
    })
    n = F.col("staging_matches")
    invalid = F.col("invalid")
    decision = (F.when(invalid.isNotNull(), "Error").when(n == 0, "Skip").when(n > 1, "Error")
                .when(F.size(changed) == 0, "NoChange").otherwise("Disable"))
    reason = (F.when(invalid.isNotNull(), invalid).when(n == 0, "NotFound").when(n > 1, "MultipleFound"))
    ok = decision.isin("Disable", "NoChange")
    return r.select(
        "request_id", "account_ref", *_outcome(decision, reason, decision == "Error"),
        F.when(decision == "Disable", changed).otherwise(_empty()).alias("changed_columns"),
        F.when(decision == "Disable", new_act).when(ok, row["dtActivation"]).alias("new_dtActivation"),
        F.when(decision == "Disable", new_exp).when(ok, row["dtExpiration"]).alias("new_dtExpiration"),
    )


def plan_delete(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """Delete: a soft delete, Action 4 and pending; the row and its lists stay.

    Invalid: Error. No staging row: Skip NotFound. Otherwise Delete, even when
    the row is already marked.
    """
    r = lookup_staging(requests_of(requests, "delete"), staging)
    n = F.col("staging_matches")
    invalid = F.col("invalid")
    decision = (F.when(invalid.isNotNull(), "Error").when(n == 0, "Skip").when(n > 1, "Error").otherwise("Delete"))
    reason = (F.when(invalid.isNotNull(), invalid).when(n == 0, "NotFound").when(n > 1, "MultipleFound"))
    return r.select("request_id", "account_ref", *_outcome(decision, reason, decision == "Error"))


def validity_patches(written: DataFrame) -> DataFrame:
    """One staging patch per account from enable or disable rows that write.

    All requests of a job have one "now", so those of an account agree.
    """
    return written.groupBy(match_key("account_ref").alias("_key")).agg(
        F.lit(3).alias("Action"), F.max("new_dtActivation").alias("dtActivation"), F.max("new_dtExpiration").alias("dtExpiration"))


def deletion_patches(written: DataFrame) -> DataFrame:
    """One staging patch per account from delete rows that write."""
    return written.select(match_key("account_ref").alias("_key"), F.lit(4).alias("Action")).distinct()


def with_person(requests: DataFrame, persons: DataFrame, spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """Attach the update-mapped values of the person whose ExternalId equals
    ``person_id`` exactly, as struct ``_person`` (NULL when unknown)."""
    p = M.mapped_persons(persons, _person=M.update_columns(spec)).withColumnRenamed("ExternalId", "_pid")
    return requests.join(p, requests["person_id"] == p["_pid"], "left").drop("_pid")


def with_differences(found: DataFrame, spec: M.MappingSpec = M.MappingSpec(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Compare the staging row that ``lookup_staging`` found with the mapped values in ``_person``.

    Replaces ``_row`` by ``_before`` (its mapped columns and ``keep``) and adds ``_pairs``, both
    texts of each mapped column, and ``_diffs``, those of them that differ.
    """
    mapped = M.update_columns(spec)

    def text(source: str, name: str) -> Column:
        return as_text(F.col(source)[name], schemas.STAGING_BY_NAME[name].dtype)

    pairs = F.array(*[
        F.struct(F.lit(n).alias("column_name"), text("_before", n).alias("previous"), text("_person", n).alias("desired"),
                 M.too_long(n, F.col("_person")[n]).alias("too_long"))
        for n in mapped])
    before = F.struct(*[F.col("_row")[n].alias(n) for n in dict.fromkeys((*mapped, *keep))])
    return found.withColumn("_before", before).drop("_row").withColumn("_pairs", pairs).withColumn(
        "_diffs", F.filter("_pairs", lambda p: comparable(p["previous"]) != comparable(p["desired"])))


def compare_updates(requests: DataFrame, staging: DataFrame, accounts: DataFrame,
                    spec: M.MappingSpec = M.MappingSpec(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Decide update requests (from ``with_person``), each alone against ``staging``.

    Adds decision, reason, ``_before`` (mapped columns of the staging row, and ``keep``),
    ``_diffs`` (columns whose text differs, with both texts) and the target
    accounts under the reference, which a missing row is filled from.

    Texts compare ignoring case, NULL, '' and 'NULL' equal. Errors, the first
    that applies: the request's own, an unknown person, several staging rows, or
    for a missing row several target accounts, a value too long for its column.
    """
    found = with_differences(lookup_staging(requests, staging).join(target_by_ext_id(accounts), "_key", "left"), spec, keep)
    n = F.col("staging_matches")
    ambiguous = (n > 1) | ((n == 0) & (F.coalesce("_target_n", F.lit(0)) > 1))
    written = F.when(n == 0, F.exists("_pairs", lambda p: p["too_long"]) | M.too_long("ExtID", F.col("account_ref"))) \
        .otherwise(F.exists("_diffs", lambda p: p["too_long"]))
    reason = (F.when(F.col("invalid").isNotNull(), F.col("invalid")).when(F.col("_person").isNull(), "PersonNotFound")
              .when(ambiguous, "MultipleFound").when(written, "ValueTooLong"))
    decision = (F.when(F.col("reason").isNotNull(), "Error").when(n == 0, "Backfill")
                .when(F.size("_diffs") == 0, "Skip").otherwise("Update"))
    return (found.withColumn("reason", reason)
            .withColumn("decision", decision).drop("_pairs"))


def update_plan(compared: DataFrame, *more: Column | str) -> DataFrame:
    """The plan rows of ``compare_updates``, with further columns of theirs."""
    names = F.array_sort(F.transform("_diffs", lambda p: p["column_name"]))
    return compared.select(
        "request_id", "account_ref", "decision", "reason", (F.col("decision") == "Error").alias("is_error"),
        F.when(F.col("decision") == "Update", names).otherwise(_empty()).alias("changed_columns"), *more,
    )


def plan_update(requests: DataFrame, persons: DataFrame, staging: DataFrame, accounts: DataFrame,
                spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """Update: patch only the columns in which staging differs from the person.

    Error with a reason, Backfill without a staging row, Skip without a
    difference, otherwise Update.
    """
    return update_plan(compare_updates(with_person(requests_of(requests, "update"), persons, spec), staging, accounts, spec))


def attribute_changes(requests: DataFrame, persons: DataFrame, staging: DataFrame, accounts: DataFrame,
                      spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """One row per column an Update would change, with previous and desired text."""
    f = compare_updates(with_person(requests_of(requests, "update"), persons, spec), staging, accounts, spec)
    return f.where(F.col("decision") == "Update").select("request_id", "account_ref", F.inline("_diffs")).select(
        "request_id", "account_ref", "column_name", "previous", "desired"
    )


def apply_updates(compared: DataFrame, staging: DataFrame, as_of: str, spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """The staging that the valid, live requests of ``compare_updates`` leave in ``seq`` order.

    A request writes a column only if its text differs from what the one before
    left. So of each column the last such value stays, found by comparing
    neighbours and one aggregation, without replaying the requests.
    """
    mapped = list(M.update_columns(spec))
    live = compared.where(~F.col("dry_run") & (F.col("decision") != "Error"))
    in_order = Window.partitionBy("_key").orderBy("seq", "request_id")
    position = F.struct("seq", "request_id")
    first = live.withColumn("_inserts", (F.col("staging_matches") == 0) & (F.row_number().over(in_order) == 1))

    def written(name: str) -> Column:
        dtype = schemas.STAGING_BY_NAME[name].dtype
        value = F.col("_person")[name]
        text = comparable(as_text(value, dtype))
        before = F.coalesce(F.lag(text).over(in_order), comparable(as_text(F.col("_before")[name], dtype)))
        if isinstance(dtype, T.StringType):
            value = F.when(F.col("_inserts"), normalize_nulls(value, "insert")).otherwise(normalize_nulls(value, "update"))
        return F.when(F.col("_inserts") | (text != before), F.struct(position.alias("at"), value.alias("value")))

    steps = first.select("_key", "_inserts", "account_ref", "_target_n", "_target_act", position.alias("_at"),
                         *[written(n).alias(n) for n in mapped])
    last = steps.groupBy("_key").agg(
        F.bool_or("_inserts").alias("_inserts"), F.min_by("account_ref", "_at").alias("ExtID"),
        F.max("_target_n").alias("_target_n"), F.max("_target_act").alias("_target_act"), *[F.max(n).alias(n) for n in mapped])
    changes = last.select("_key", "_inserts", "ExtID", "_target_n", "_target_act",
                          F.array_compact(F.array(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in mapped])).alias("_set"),
                          *[F.col(n)["value"].alias(n) for n in mapped])
    activation, _ = backfill_activation(F.coalesce("_target_n", F.lit(0)), F.col("_target_act"))
    inserts = changes.where("_inserts").select(
        "ExtID", *mapped, *[v.alias(n) for n, v in (("dtActivation", activation), ("dtExpiration", D.null_ts())) if n not in mapped])
    return patch_rows(staging, changes.where(~F.col("_inserts") & (F.size("_set") > 0)), mapped).unionByName(
        insert_rows(inserts, as_of))


def target_by_ext_id(accounts: DataFrame) -> DataFrame:
    """Target accounts per lower-cased ExtID: count and the activation of a single one."""
    return (
        accounts.select(match_key("ExtID").alias("_key"), "dtActivation")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_target_n"), F.min("dtActivation").alias("_target_act"))
    )


def backfill_activation(target_n: Column, target_act: Column) -> tuple[Column, Column]:
    """(activation, source) of a backfilled row from its target accounts."""
    source = (F.when(target_n >= 2, F.lit("MultipleFound"))
              .when((target_n == 1) & target_act.isNotNull(), F.lit("target")).otherwise(F.lit("default")))
    act = (F.when(target_n >= 2, D.null_ts())
           .when((target_n == 1) & target_act.isNotNull(), target_act).otherwise(D.ts_ntz(D.NOT_YET_ACTIVE)))
    return act, source


def backfill_rows(compared: DataFrame, spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """The rows that updates (from ``compare_updates``) need for accounts staging lacks.

    One per account, with the target's activation (or the not-yet-active date),
    no expiry, and the update-mapped columns of the latest request's person.
    """
    missing = compared.where(F.col("invalid").isNull() & F.col("_person").isNotNull() & (F.col("staging_matches") == 0))
    latest = missing.groupBy("_key").agg(
        F.max_by(F.struct("account_ref", "_person", "_target_n", "_target_act"), "seq").alias("_last"))
    act, source = backfill_activation(F.coalesce("_last._target_n", F.lit(0)), F.col("_last._target_act"))
    own = {"ExtID": F.col("_last.account_ref"), "dtActivation": act, "dtExpiration": D.null_ts()}
    return latest.select(
        *[value.alias(name) for name, value in own.items()], source.alias("source"),
        *[F.col("_last._person")[n].alias(n) for n in M.update_columns(spec) if n not in own])


def plan_create(persons: DataFrame, accounts: DataFrame, staging: DataFrame,
                spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """Create for every person: look in the target, then in staging.

    Two or more target matches: MultipleFound (an error). One match and a
    staging row under its reference: Correlate. No match and a staging row
    under the employee id: Create-Update. Otherwise Create. ``_values`` holds
    what the last two write; ``with_write_errors`` checks it.
    """
    values = {n: c for n, c in M.create_columns(spec).items() if n != "ExtID"}
    mapped = M.mapped_persons(persons, _values=values)
    m = C.match_accounts(mapped, accounts).select("ExternalId", "match_count", C.create_reference().alias("account_ref"), "_values")
    r = lookup_staging(m, staging)
    n = F.col("match_count")
    found = F.col("staging_matches") >= 1
    decision = (F.when(n >= 2, "MultipleFound").when((n == 1) & found, "Correlate")
                .when((n == 0) & found, "Create-Update").otherwise("Create"))
    return r.select("ExternalId", "account_ref", "match_count", decision.alias("decision"), "_values")


def with_write_errors(plan: DataFrame) -> DataFrame:
    """Add violations and is_error to ``plan_create`` rows.

    A row to write that breaks a staging rule is an error like an ambiguous
    person; the rule for keys is checked over all rows written together.
    """
    writes = F.col("decision").isin("Create", "Create-Update")
    checked = M.conform(plan.where(writes).select(
        "*", "_values.*", F.col("account_ref").alias("ExtID"))).select(*plan.columns, "violations")
    others = plan.where(~writes).withColumn("violations", _empty())
    return checked.unionByName(others).withColumn(
        "is_error", (F.col("decision") == "MultipleFound") | (F.size("violations") > 0))


def audit_entries(plan: DataFrame, op: Column | str) -> DataFrame:
    """One audit entry per planned request: a message naming the JSON-quoted
    reference, the decision and its reason, and the error flag. It also names the
    changed columns and says when nothing was written, if ``plan`` tells."""
    op = F.lit(op) if isinstance(op, str) else op
    ref = F.to_json(F.struct(F.col("account_ref").alias("ref")))
    reason = F.coalesce(F.concat(F.lit(" ("), F.col("reason"), F.lit(")")), F.lit(""))
    message = F.format_string("%s %s: %s%s", op, ref, F.col("decision"), reason)
    if "changed_columns" in plan.columns:
        names = F.concat(F.lit(" ["), F.array_join("changed_columns", ", "), F.lit("]"))
        message = F.concat(message, F.when(F.size("changed_columns") > 0, names).otherwise(""))
    if "wrote" in plan.columns:
        message = F.concat(message, F.when(~F.col("wrote") & ~F.col("is_error"), "; nothing written").otherwise(""))
    return plan.select("request_id", message.alias("message"), F.col("is_error"))


def request_success(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Per distinct request: it succeeds unless one of its audit entries is an
    error; a request without entries succeeded."""
    errors = audit.groupBy("request_id").agg(F.bool_or("is_error").alias("_err"))
    return distinct_requests(requests).select("request_id").join(errors, "request_id", "left").select(
        "request_id", (~F.coalesce(F.col("_err"), F.lit(False))).alias("succeeded"))
