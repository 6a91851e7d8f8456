"""The daily run: what it writes, and that a second run finds nothing to do."""

import os

from accessflow.operators.correlate import target_accounts
from accessflow.plans.daily_run import run_day
from accessflow.schemas import FEEDBACK_COLUMNS
from accessflow.sources.tables import Tables
from builders import accounts_df, no_target, person, persons_df, staging_df, staging_row, ts, user

NOON = "2025-01-15 12:00:00"


def ended(row: tuple, day: str) -> tuple:
    """The person with all contracts ended on ``day``."""
    return (*row[:-1], [(*c[:2], ts(day), *c[3:]) for c in row[-1]])


def by_key(rows, key="ExtID"):
    return {r[key]: r for r in rows.collect()}


def test_a_second_run_has_no_actions(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "odd"))
    accounts = target_accounts(t.users, t.users_ext)
    decided, staging = run_day(t.persons, accounts, t.staging, f"{scratch}/first")
    actions = {a for r in decided.collect() for a in r["actions"]}
    assert actions == {"create", "update", "enable", "disable"}
    again, unchanged = run_day(t.persons, accounts, staging, f"{scratch}/second")
    assert again.where("size(actions) > 0").count() == 0
    assert staging.exceptAll(unchanged).count() == 0


def test_access_follows_the_contracts(spark, scratch):
    persons = persons_df(spark, [
        person("NEW"), person("STALE", nick="Anna"), ended(person("LAST"), "2025-01-15 00:00:00"),
        ended(person("GONE"), "2025-01-14 00:00:00"), person("LONG", nick="a" * 41), person("Twin"), person("TWIN"),
        ended(person("NOBODY"), "2020-01-01 00:00:00")])
    held = {"ExtAccessLevelIDList": "G1", "ErrorCode": 7, "dtExpiration": None}
    before = staging_df(spark, [staging_row(k, **held) for k in ("stale", "last", "gone")])
    decided, after = run_day(persons, no_target(spark), before, scratch, NOON)

    found = {r["ExternalId"]: (r["actions"], r["reason"]) for r in decided.collect()}
    assert found == {
        "NEW": (["create", "enable"], None), "STALE": (["update"], None), "LAST": (["update"], None), "GONE": (["disable"], None),
        "LONG": ([], "ValueTooLong"), "Twin": ([], "SharedReference"), "TWIN": ([], "SharedReference"), "NOBODY": ([], None)}
    old, rows = by_key(before), by_key(after)
    assert set(rows) == {"stale", "last", "gone", "NEW"}
    assert all(r["pending"] == 1 for r in rows.values())
    assert (rows["NEW"]["dtActivation"], rows["NEW"]["dtExpiration"], rows["NEW"]["Title"]) == (ts("2025-01-15"), None, "NEW")
    assert rows["gone"]["dtExpiration"] == ts("2025-01-14") and rows["stale"]["FirstName"] == "Anna"
    for key in old:
        assert all(rows[key][c] == old[key][c] for c in ("ExtAccessLevelIDList", *FEEDBACK_COLUMNS))
    audit = spark.read.parquet(f"{scratch}/audit").collect()
    assert sorted((r["ExternalId"], r["action"]) for r in audit) == sorted(
        (p, a) for p, (actions, _) in found.items() for a in actions)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_a_person_with_several_accounts_is_left_alone(spark, scratch):
    accounts = accounts_df(spark, [(user(1, "P1"), "X1"), (user(2, "p1"), "X2")])
    decided, after = run_day(persons_df(spark, [person("P1")]), accounts, staging_df(spark, [staging_row("X1")]), scratch, NOON)
    (row,) = decided.collect()
    assert (row["actions"], row["reason"], row["dtActivation"]) == ([], "MultipleFound", None)
    assert after.where("pending = 1").count() == 0
