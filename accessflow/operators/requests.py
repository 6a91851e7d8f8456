"""The provisioning request log: deduplication, validation and ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.keys import is_blank, match_key

OPS: tuple[str, ...] = ("create", "update", "enable", "disable", "delete", "grant", "revoke")
PERMISSION_KINDS: tuple[str, ...] = ("group", "zone")
RECONCILIATION = "reconciliation"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Repeated deliveries are identical copies, so a plain ``distinct`` removes
    them: a hash aggregate on the row itself, with map-side partial
    aggregation, and filters on any column are pushed below it.
    """
    return requests.distinct()


def op_name() -> Column:
    return F.lower(F.col("op"))


def invalid_reason() -> Column:
    """The first rule a request breaks, in order, else NULL."""
    op = op_name()
    return (
        F.when(~op.isin(*OPS) | op.isNull(), F.lit("UnknownOperation"))
        .when(op.isin("disable", "delete", "revoke") & (F.lower(F.col("origin")) == RECONCILIATION),
              F.lit("ReconciliationNotAllowed"))
        .when((op != "create") & is_blank("account_ref"), F.lit("NoAccountReference"))
        .when((op == "create") & is_blank("person_id"), F.lit("NoCorrelationValue"))
        .when(op.isin("grant", "revoke")
              & (~F.coalesce(F.col("permission_kind").isin(*PERMISSION_KINDS), F.lit(False)) | is_blank("permission_id")),
              F.lit("NoPermission"))
    )


def with_validation(requests: DataFrame) -> DataFrame:
    """Add ``op_l`` (lower-cased op) and ``invalid`` (reason or NULL)."""
    return requests.withColumn("op_l", op_name()).withColumn("invalid", invalid_reason())


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every distinct request with its first failed rule; valid when none."""
    v = with_validation(distinct_requests(requests))
    return v.select("request_id", F.col("op_l").alias("op"), F.col("invalid").isNull().alias("valid"),
                    F.col("invalid").alias("reason"))


def quarantine(requests: DataFrame) -> DataFrame:
    """Invalid requests with their reason: request_id, op, reason."""
    return validate_requests(requests).where(~F.col("valid")).select("request_id", "op", "reason")


def lifecycle_dates(requests: DataFrame) -> DataFrame:
    """Activation and expiration the mapping sets for create, enable and disable,
    from the request's own day."""
    r = distinct_requests(requests).withColumn("op_l", op_name()).where(F.col("op_l").isin("create", "enable", "disable"))
    op = F.col("op_l")
    act = (F.when(op == "create", D.ts_ntz(D.NOT_YET_ACTIVE))
           .when(op == "enable", D.midnight(F.col("ts"))))
    exp = F.when(op == "disable", D.days_before(F.col("ts"), 1))
    return r.select("request_id", F.col("op_l").alias("op"), act.cast("timestamp_ntz").alias("dtActivation"),
                    exp.cast("timestamp_ntz").alias("dtExpiration"), (op == "disable").alias("sets_expiration"))


# Width, in seq numbers, of the arrival ranges one window task handles.
ARRIVAL_BUCKET = 1 << 20


def out_of_order_requests(requests: DataFrame, bucket: int = ARRIVAL_BUCKET) -> DataFrame:
    """Requests arriving after a request of the same person with a later event time.

    The latest event time among a person's earlier arrivals is assembled in
    two levels so that a person with a large share of the log is not one
    window task: the maximum per (person, arrival range) is aggregated with
    map-side combine, a running maximum over those few rows per person gives
    everything before the range, and a window per (person, range) gives the
    earlier arrivals inside it.
    """
    r = distinct_requests(requests).withColumn("_b", F.floor(F.col("seq") / bucket))
    per_range = r.groupBy("person_id", "_b").agg(F.max("ts").alias("_range_max"))
    before_range = per_range.withColumn(
        "_before", F.max("_range_max").over(
            Window.partitionBy("person_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("person_id", "_b", "_before")
    inside = Window.partitionBy("person_id", "_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        r.withColumn("_inside", F.max("ts").over(inside))
        .join(before_range, ["person_id", "_b"], "left")
        .withColumn("_max_prior", F.greatest("_inside", "_before"))
    )
    late = prior.where(F.col("_max_prior") > F.col("ts"))
    # Wall-clock difference of two zone-less timestamps, independent of the session time zone.
    seconds = F.floor(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_max_prior")) / 1_000_000)
    return late.select("request_id", "person_id", "seq", "ts", seconds.cast("long").alias("lateness_seconds"))


def daily_counts(requests: DataFrame) -> DataFrame:
    """Requests per day of event time and lower-cased op."""
    return (
        requests.groupBy(F.to_date("ts").alias("day"), op_name().alias("op"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("dry_run"), 1)).alias("dry_runs"),
            F.count(F.when(F.lower("origin") == RECONCILIATION, 1)).alias("reconciliations"),
        )
    )


# HLL sketch size: 2^14 buckets, about 0.8% standard error on busy days.
SKETCH_LG_K = 14


def approx_requesters_per_day(requests: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct people per day of event time, from mergeable HLL sketches."""
    return requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)).cast("double").alias("people")
    )


def latest_request_per_account(requests: DataFrame) -> DataFrame:
    """Per lower-cased account reference: its request with the highest seq and
    its number of distinct requests."""
    r = distinct_requests(requests).withColumn("account", match_key("account_ref")).where(F.col("account").isNotNull())
    return r.groupBy("account").agg(
        F.max_by(F.struct("request_id", "op", "ts"), "seq").alias("_last"),
        F.count(F.lit(1)).alias("request_count"),
    ).select("account", "_last.request_id", "_last.op", "_last.ts", "request_count")
