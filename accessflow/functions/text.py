"""Text forms of staging values: how current state is exported and compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "MM/dd/yyyy HH:mm:ss"


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: booleans '1'/'0', integers in decimal, timestamps
    month-first without fractions, strings unchanged; NULL stays NULL."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "MM/dd/yyyy")
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def flatten_to_text(df: DataFrame) -> DataFrame:
    """Every top-level column as text, same names and order.

    Nested structs become ``parent.child`` columns, walked in schema order.
    """
    cols: list[Column] = []

    def walk(prefix: str, path: Column | None, dtype: T.DataType, name: str) -> None:
        here = F.col(f"`{name}`") if path is None else path[name]
        full = name if not prefix else f"{prefix}.{name}"
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(full, here, f.dataType, f.name)
        else:
            cols.append(as_text(here, dtype).alias(full))

    for f in df.schema.fields:
        walk("", None, f.dataType, f.name)
    return df.select(cols)


def comparable(c: Column, case_sensitive: bool = False) -> Column:
    """Text for change detection: NULL, '' and 'NULL' all read as ''."""
    v = F.coalesce(F.when(c == F.lit("NULL"), F.lit("")).otherwise(c), F.lit(""))
    return v if case_sensitive else F.lower(v)


def normalize_nulls(c: Column, mode: str) -> Column:
    """The null token rules of writes.

    ``insert``: the text 'NULL' becomes NULL and '' stays. ``update``: both
    'NULL' and '' become NULL. ``compare``: NULL and 'NULL' become ''. Only the
    exact upper-case token counts, so a surname 'Null' is kept.
    """
    if mode == "insert":
        return F.when(c == F.lit("NULL"), F.lit(None).cast("string")).otherwise(c)
    if mode == "update":
        return F.when((c == F.lit("NULL")) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)
    if mode == "compare":
        return F.coalesce(F.when(c == F.lit("NULL"), F.lit("")).otherwise(c), F.lit(""))
    raise ValueError(f"unknown mode {mode!r}")


def plain_text(*values: Column) -> Column:
    """The joined ``values`` lower-cased, without accents and spaces, for matching names as people write them.

    NULL values count as empty; a result without text is NULL. Spark has no
    canonical decomposition, so this runs on Arrow batches.
    """

    # A local function reaches Python workers by value, where this package may be missing.
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: "".join(
            c for c in unicodedata.normalize("NFD", text.lower()) if c != " " and unicodedata.category(c) != "Mn"))

    joined = F.concat(*[F.coalesce(v, F.lit("")) for v in values])
    return F.nullif(F.pandas_udf(plain, "string")(joined), F.lit(""))
