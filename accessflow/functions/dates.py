"""Validity intervals: activation and expiration of an account.

An account is enabled from its activation to its expiration. A staging row
with activation on the not-yet-active date was created but never enabled; the
target may store "never expires" as a sentinel expiration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activation date of an account that is created but not enabled yet.
NOT_YET_ACTIVE = "2099-12-01 00:00:00"
# Expiration the target stores for "never expires".
NEVER_EXPIRES = "2000-01-01 00:00:00"
# Default point in time of the jobs that depend on "today".
DEFAULT_AS_OF = "2025-01-15 12:00:00"


def ts_ntz(value: str) -> Column:
    """A literal wall-clock timestamp without zone."""
    return F.lit(value).cast("timestamp_ntz")


def null_ts() -> Column:
    return F.lit(None).cast("timestamp_ntz")


def midnight(ts: Column) -> Column:
    """The start of the day of ``ts``."""
    return F.to_date(ts).cast("timestamp_ntz")


def days_before(ts: Column, days: int) -> Column:
    """Midnight ``days`` days before the day of ``ts``."""
    return F.date_sub(F.to_date(ts), days).cast("timestamp_ntz")


def enabled_at(activation: Column, expiration: Column, as_of: Column) -> Column:
    """The import's enabled rule.

    Started when activation is NULL or at most ``as_of``. Not expired when the
    stored expiration is the never-expires sentinel, or is not NULL and at least
    ``as_of``; a stored NULL expiration therefore reads as not enabled.
    """
    started = activation.isNull() | (activation <= as_of)
    open_ended = F.coalesce(expiration == ts_ntz(NEVER_EXPIRES), F.lit(False))
    not_expired = open_ended | (expiration.isNotNull() & (expiration >= as_of))
    return F.coalesce(started & not_expired, F.lit(False))


def stored_expiration(expiration: Column) -> Column:
    """Expiration with the never-expires sentinel turned into NULL."""
    return F.when(expiration == ts_ntz(NEVER_EXPIRES), null_ts()).otherwise(expiration)


def repaired_activation(activation: Column, expiration: Column) -> Column:
    """Activation kept before expiration.

    When the expiration's date is on or before the activation's date, the
    activation becomes the day before the expiration, at midnight.
    """
    broken = expiration.isNotNull() & (F.to_date(expiration) <= F.to_date(activation))
    return F.when(broken, days_before(expiration, 1)).otherwise(activation)
