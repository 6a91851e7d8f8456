"""Name rules of the field mapping and the account import."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SURNAME_MAX = 64


def _part(prefix: Column, name: Column) -> Column:
    """Prefix and name joined by a space, NULL or empty parts left out."""
    return F.concat_ws(" ", F.nullif(prefix, F.lit("")), F.nullif(name, F.lit("")))


def compose_surname(name: Column | str = "Name", max_len: int = SURNAME_MAX) -> Column:
    """Staging last name from the birth and partner names by naming convention.

    ``P`` gives the partner name, ``BP`` birth and partner, ``PB`` partner and
    birth, each pair joined by ``" - "``; any other convention (NULL, empty,
    lower-case) gives the birth name. Without a partner name the birth name is
    used alone. The result is trimmed, cut to ``max_len`` characters, and
    NULL when empty. The convention compares case-sensitively.
    """
    n = F.col(name) if isinstance(name, str) else name
    birth = _part(n["FamilyNamePrefix"], n["FamilyName"])
    partner = _part(n["FamilyNamePartnerPrefix"], n["FamilyNamePartner"])
    conv = n["Convention"]
    has_partner = partner != F.lit("")
    composed = (
        F.when(has_partner & (conv == F.lit("P")), partner)
        .when(has_partner & (conv == F.lit("BP")), F.concat(birth, F.lit(" - "), partner))
        .when(has_partner & (conv == F.lit("PB")), F.concat(partner, F.lit(" - "), birth))
        .otherwise(birth)
    )
    cut = F.substring(F.trim(composed), 1, max_len)
    return F.nullif(cut, F.lit(""))


def display_name(first: Column | str, last: Column | str, fallback: Column | str) -> Column:
    """``first last`` trimmed (NULL parts as empty); ``fallback`` when that is empty."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    fallback = F.col(fallback) if isinstance(fallback, str) else fallback
    joined = F.trim(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))
    return F.coalesce(F.nullif(joined, F.lit("")), fallback)
