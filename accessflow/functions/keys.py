"""Key expressions shared by every join between people, accounts and staging.

Keys compare ignoring case and without trimming; a NULL or empty value is no
key at all and never matches anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column | str) -> Column:
    """Lower-cased key, NULL when the value is NULL or empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.nullif(c, F.lit("")))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))
