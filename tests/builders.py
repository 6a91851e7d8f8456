"""Small hand-built inputs for tests. All names, ids and values are made up."""

from __future__ import annotations

import datetime as dt

from accessflow import schemas


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def staging_row(ext_id: str, **values) -> dict:
    row = {}
    for c in schemas.STAGING_COLUMNS:
        if c.name in values:
            row[c.name] = values[c.name]
        elif c.default == "AS_OF":
            row[c.name] = ts("2024-01-01 00:00:00")
        elif c.name == "pending":
            row[c.name] = 0
        else:
            row[c.name] = c.default
    row["ExtID"] = ext_id
    row.setdefault("dtActivation", ts("2023-01-01 00:00:00"))
    if row["dtActivation"] is None and "dtActivation" not in values:
        row["dtActivation"] = ts("2023-01-01 00:00:00")
    return row


def staging_df(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[n] for n in schemas.STAGING_NAMES) for r in rows], schemas.STAGING)


_seq = [0]


def request(op: str, account_ref: str | None = None, person_id: str = "P1", kind: str | None = None,
            permission_id: str | None = None, origin: str | None = None, dry_run: bool = False,
            when: str = "2024-01-15 12:00:00", request_id: int | None = None, seq: int | None = None) -> tuple:
    _seq[0] += 1
    n = _seq[0] if seq is None else seq
    return (request_id if request_id is not None else n, n, ts(when), op, person_id, account_ref, kind,
            permission_id, origin, dry_run)


def requests_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def person(ext_id: str, display: str | None = "Ann Example", nick: str | None = "Ann", prefix: str | None = None,
           family: str | None = "Example", partner_prefix: str | None = None, partner: str | None = None,
           convention: str | None = "B", phone: str | None = "+00 00 000 0000", contracts: int = 1) -> tuple:
    items = [(f"{ext_id}-{i}", ts("2020-01-01 00:00:00"), None, ("Dept", "D1"), (f"Role {i}", "J1", "001"))
             for i in range(1, contracts + 1)]
    return (ext_id, display, ("HR",), (nick, prefix, family, partner_prefix, partner, convention),
            (((phone,),),), items[0] if items else None, items)


def persons_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.PERSONS)


def user(id_user: int, dummy2: str | None, last: str | None = "Example", act: str | None = "2020-01-01 00:00:00",
         exp: str | None = "2000-01-01 00:00:00") -> tuple:
    return (id_user, f"T Ann {last}", "T", "Ann", last, dummy2, ts(act), ts(exp), 1)


def no_target(spark):
    """Target accounts among which nobody of the tests is."""
    return accounts_df(spark, [(user(1, "nobody"), "X1")])


def accounts_df(spark, rows: list[tuple]):
    """Target accounts from pairs of a ``user`` and its external id."""
    from accessflow.operators.correlate import target_accounts

    return target_accounts(spark.createDataFrame([u for u, _ in rows], schemas.USERS),
                           spark.createDataFrame([(u[0], ext) for u, ext in rows], schemas.USERS_EXT))
