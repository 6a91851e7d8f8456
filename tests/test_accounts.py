"""What the jobs for unstaged and duplicate accounts, and the mapping sync, leave in staging."""

import os

import pytest

from accessflow.operators.correlate import target_accounts
from accessflow.operators.correlation_settings import CorrelationSetting, compare_settings
from accessflow.operators.mapping import MappingSpec, create_columns, update_columns
from accessflow.plans.adoption import adoption_job, merge_job
from accessflow.sources.tables import Tables
from builders import accounts_df, person, persons_df, staging_df, staging_row, user


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def by_key(staging):
    return {r["ExtID"].lower(): r for r in staging.collect()}


def test_adopted_accounts_are_staged_once_with_their_access(spark, root):
    rows, staging = adoption_job(spark, root)
    before, after = by_key(Tables(spark, root).staging), by_key(staging)
    valid = [r for r in rows.collect() if r["valid"]]
    assert valid and set(after) - set(before) == {r["ExtID"].lower() for r in valid}
    for r in valid:
        row = after[r["ExtID"].lower()]
        assert (row["pending"], row["ExtAccessLevelIDList"], row["ExtZoneIDList"], row["dtExpiration"]) == (
            1, r["ExtAccessLevelIDList"], r["ExtZoneIDList"], r["dtExpiration"])


def test_merged_accounts_keep_one_and_delete_the_others(spark, root):
    decided, staging = merge_job(spark, root)
    before, after = by_key(Tables(spark, root).staging), by_key(staging)
    decisions = decided.collect()
    written = {r["ExtID"].lower(): r for r in decisions if r["decision"] != "Manual"}
    assert {r["decision"] for r in decisions} == {"Keep", "Delete", "Manual"}
    for key, r in written.items():
        assert (after[key]["Action"], after[key]["pending"]) == (3 if r["decision"] == "Keep" else 4, 1)
        if r["decision"] == "Keep":
            assert after[key]["ExtAccessLevelIDList"] == r["ExtAccessLevelIDList"]
    assert all(after[key] == before[key] for key in before if key not in written)


def test_a_mapping_changes_one_action_at_a_time():
    spec = MappingSpec(create={"Dummy4": "ExternalId"}, update={"PhoneNumber": None})
    assert "Dummy4" not in update_columns(spec) and "PhoneNumber" not in update_columns(spec)
    assert "PhoneNumber" in create_columns(spec)
    with pytest.raises(ValueError, match="ExtID"):
        create_columns(MappingSpec(create={"ExtID": "ExternalId"}))


def test_settings_are_compared_in_one_join(spark):
    persons = persons_df(spark, [person("E1", family="Dam"), person("E2", family="Dam"), person("E3", family=None), person("E4", family="Berg")])
    accounts = accounts_df(spark, [(user(1, "e1", last="DAM"), "X1"), (user(2, None, last="Berg"), "X2"), (user(3, "E9", last="Berg"), "X3")])
    staging = staging_df(spark, [staging_row("x1"), staging_row("E2")])
    settings = (CorrelationSetting("id", "ExternalId", "Dummy2"), CorrelationSetting("name", "Name.FamilyName", "LastName"),
                CorrelationSetting("off"))
    found = {r[0]: tuple(r)[1:] for r in compare_settings(persons, accounts, staging, settings).collect()}
    # persons, no_value, multiple_found, correlate, create_update, create, unowned_accounts
    assert found == {"id": (4, 0, 0, 1, 1, 2, 2), "name": (4, 1, 1, 2, 0, 0, 0), "off": (4, 0, 0, 0, 1, 3, 3)}
    empty = compare_settings(persons.limit(0), target_accounts(*_no_accounts(spark)), staging, settings).collect()
    assert [tuple(r)[1:] for r in empty] == [(0,) * 7] * 3


def _no_accounts(spark):
    from accessflow import schemas

    return spark.createDataFrame([], schemas.USERS), spark.createDataFrame([], schemas.USERS_EXT)
