"""Comma-separated permission lists held in one staging cell.

Inside a job a list is an ``array<string>``; it is text only at the staging
boundary. Ids compare as whole ids ignoring case, so ``AL1`` is never taken for
``AL10``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Capacity of a permission list cell, in characters.
LIST_LIMIT = 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_items(value: Column | str) -> Column:
    """Items as written, split on ',' (empty array for NULL)."""
    return F.coalesce(F.split(_col(value), ","), F.array().cast("array<string>"))


def clean_items(value: Column | str) -> Column:
    """Items trimmed of spaces, with empty items dropped."""
    return F.array_remove(F.transform(raw_items(value), lambda x: F.trim(x)), "")


def distinct_ignoring_case(items: Column) -> Column:
    """Keep the first of items that are equal ignoring case, in order."""
    return F.filter(
        items,
        lambda x, i: ~F.exists(F.slice(items, F.lit(1), i), lambda y: F.lower(y) == F.lower(x)),
    )


def parse_list(value: Column | str) -> Column:
    """The list a grant or revoke works on: cleaned, later repeats dropped."""
    return distinct_ignoring_case(clean_items(value))


def with_parsed_list(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name`` (the cleaned list, later repeats ignoring case dropped) and
    ``name + '_lower'`` (its items lower-cased).

    The lower-cased items are computed once per row, so dropping repeats is a
    single pass with a native position lookup per item.
    """
    raw, lower = f"{name}_raw", f"{name}_rawlower"
    return (
        df.withColumn(raw, clean_items(value))
        .withColumn(lower, F.transform(raw, lambda x: F.lower(x)))
        .withColumn(name, F.filter(raw, lambda x, i: F.array_position(F.col(lower), F.lower(x)) == i + 1))
        .withColumn(f"{name}_lower", F.array_distinct(F.col(lower)))
        .drop(raw, lower)
    )


def holds(items: Column, permission_id: Column | str) -> Column:
    """Whether ``items`` holds ``permission_id`` as a whole id, ignoring case."""
    pid = F.lower(_col(permission_id))
    return F.coalesce(F.exists(items, lambda x: F.lower(x) == pid), F.lit(False))


def without(items: Column, permission_id: Column | str) -> Column:
    """``items`` minus every item equal to ``permission_id`` ignoring case."""
    pid = F.lower(_col(permission_id))
    return F.filter(items, lambda x: F.lower(x) != pid)


def to_text(items: Column) -> Column:
    """Join items with ',' and turn an empty list into NULL."""
    return F.nullif(F.array_join(items, ","), F.lit(""))


def names_where(conditions: dict[str, Column]) -> Column:
    """The names whose condition holds, in order; NULL when there are none.

    The list is slow to make, so rows without any name skip it.
    """
    names = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conditions.items()]))
    return F.when(reduce(or_, conditions.values()), names)
