"""Decisions of the lifecycle and permission planners, one case per branch."""

import datetime as dt

from accessflow.operators import lifecycle as L
from accessflow.operators import permissions as P
from accessflow.operators import requests as Rq
from builders import accounts_df, no_target, person, persons_df, request, requests_df, staging_df, staging_row, ts, user

AS_OF = "2024-01-15 12:00:00"


def _by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_validation_reasons_in_order(spark):
    rows = [
        request("resync", "A1", request_id=1),
        request("Disable", "A1", origin="Reconciliation", request_id=2),
        request("enable", None, request_id=3),
        request("create", None, person_id="", request_id=4),
        request("grant", "A1", kind="role", permission_id="G1", request_id=5),
        request("revoke", "A1", kind="group", permission_id="", request_id=6),
        request("UPDATE", "A1", request_id=7),
        request("UPDATE", "A1", request_id=7),
    ]
    got = {r["request_id"]: (r["op"], r["reason"]) for r in Rq.validate_requests(requests_df(spark, rows)).collect()}
    assert got == {1: ("resync", "UnknownOperation"), 2: ("disable", "ReconciliationNotAllowed"),
                   3: ("enable", "NoAccountReference"), 4: ("create", "NoCorrelationValue"),
                   5: ("grant", "NoPermission"), 6: ("revoke", "NoPermission"), 7: ("update", None)}


def test_enable_opens_interval_from_today(spark):
    staging = staging_df(spark, [staging_row("A1", dtActivation=ts("2099-12-01 00:00:00"), Action=3),
                                 staging_row("A2", dtActivation=ts("2024-01-15 00:00:00"), Action=3)])
    reqs = requests_df(spark, [request("enable", "a1", request_id=1), request("enable", "A2", request_id=2),
                               request("enable", "A3", request_id=3)])
    got = _by_id(L.plan_enable(reqs, staging, AS_OF))
    assert got[1]["decision"] == "Enable" and got[1]["changed_columns"] == ["dtActivation"]
    assert got[1]["new_dtActivation"] == dt.datetime(2024, 1, 15) and got[1]["new_dtExpiration"] is None
    assert got[2]["decision"] == "NoChange" and not got[2]["is_error"]
    assert (got[3]["decision"], got[3]["reason"], got[3]["is_error"]) == ("Error", "NotFound", True)


def test_disable_keeps_activation_before_expiration(spark):
    staging = staging_df(spark, [
        staging_row("A1", dtActivation=ts("2024-01-14 09:00:00")),
        staging_row("A2", dtActivation=ts("2099-12-01 00:00:00")),
        staging_row("A3", dtActivation=ts("2024-01-13 23:00:00")),
    ])
    reqs = requests_df(spark, [request("disable", a, request_id=i) for i, a in enumerate(["A1", "A2", "A3", "A4"], 1)])
    got = _by_id(L.plan_disable(reqs, staging, AS_OF))
    for i in (1, 2):
        assert got[i]["decision"] == "Disable"
        assert got[i]["new_dtExpiration"] == dt.datetime(2024, 1, 14)
        assert got[i]["new_dtActivation"] == dt.datetime(2024, 1, 13)
    assert got[3]["new_dtActivation"] == dt.datetime(2024, 1, 13, 23)
    assert got[3]["changed_columns"] == ["dtExpiration"]
    assert (got[4]["decision"], got[4]["reason"], got[4]["is_error"]) == ("Skip", "NotFound", False)


def test_delete_marks_even_when_already_deleted(spark):
    staging = staging_df(spark, [staging_row("A1", Action=4)])
    reqs = requests_df(spark, [request("delete", "A1", request_id=1), request("delete", "A2", request_id=2),
                               request("delete", "A1", origin="reconciliation", request_id=3)])
    got = _by_id(L.plan_delete(reqs, staging))
    assert got[1]["decision"] == "Delete"
    assert (got[2]["decision"], got[2]["reason"]) == ("Skip", "NotFound")
    assert (got[3]["decision"], got[3]["reason"]) == ("Error", "ReconciliationNotAllowed")


def test_update_compares_text_ignoring_case_and_null_tokens(spark):
    persons = persons_df(spark, [person("P1", nick="Jan", family="Dam", phone=None),
                                 person("P2", nick="", family="Dam", phone=None),
                                 person("P3", nick=None, family="Dam", phone=None)])
    base = dict(Action=3, AntipassbackEnabled=False, Dummy1="IAM-SYNC", LastName="Dam", PhoneNumber=None)
    staging = staging_df(spark, [
        staging_row("A1", FirstName="jan", Dummy2="P1", Title="P1", **base),
        staging_row("A2", FirstName=None, Dummy2="P2", Title="P2", **base),
        staging_row("A3", FirstName="Jan", Dummy2="P3", Title="P3", **base),
    ])
    reqs = requests_df(spark, [request("update", "A1", person_id="P1", request_id=1),
                               request("update", "A2", person_id="P2", request_id=2),
                               request("update", "A3", person_id="P3", request_id=3),
                               request("update", "A4", person_id="P1", request_id=4),
                               request("update", "A1", person_id="P9", request_id=5)])
    got = _by_id(L.plan_update(reqs, persons, staging, no_target(spark)))
    assert got[1]["decision"] == "Skip"
    assert got[2]["decision"] == "Skip"
    assert got[3]["decision"] == "Update" and got[3]["changed_columns"] == ["FirstName"]
    assert got[4]["decision"] == "Backfill" and not got[4]["is_error"]
    assert (got[5]["decision"], got[5]["reason"]) == ("Error", "PersonNotFound")
    changes = L.attribute_changes(reqs, persons, staging, no_target(spark)).collect()
    assert [(c["column_name"], c["previous"], c["desired"]) for c in changes] == [("FirstName", "Jan", None)]


def test_grant_whole_ids_and_capacity(spark):
    staging = staging_df(spark, [
        staging_row("A1", ExtAccessLevelIDList=None), staging_row("A2", ExtAccessLevelIDList="G10"),
        staging_row("A3", ExtAccessLevelIDList="G1"), staging_row("A4", ExtAccessLevelIDList=",".join(["G99999"] * 1) + "," + "X" * 1020),
    ])
    reqs = requests_df(spark, [request("grant", a, kind="group", permission_id="G1", request_id=i)
                               for i, a in enumerate(["A1", "A2", "A3", "A4", "A5"], 1)])
    got = _by_id(P.plan_grant(reqs, staging, "group"))
    assert (got[1]["decision"], got[1]["new_list"]) == ("Grant", "G1")
    assert (got[2]["decision"], got[2]["new_list"]) == ("Grant", "G10,G1")
    assert (got[3]["decision"], got[3]["reason"], got[3]["new_list"]) == ("Skip", "AlreadyHeld", None)
    assert (got[4]["decision"], got[4]["reason"]) == ("Error", "ListTooLong")
    assert (got[5]["decision"], got[5]["reason"]) == ("Error", "NotFound")


def test_revoke_whole_ids(spark):
    staging = staging_df(spark, [staging_row("A1", ExtAccessLevelIDList="11,2"),
                                 staging_row("A2", ExtAccessLevelIDList="1,11,2"),
                                 staging_row("A3", ExtAccessLevelIDList="1")])
    reqs = requests_df(spark, [request("revoke", a, kind="group", permission_id="1", request_id=i)
                               for i, a in enumerate(["A1", "A2", "A3", "A4"], 1)])
    got = _by_id(P.plan_revoke(reqs, staging, "group"))
    assert (got[1]["decision"], got[1]["reason"]) == ("Skip", "NotHeld")
    assert (got[2]["decision"], got[2]["new_list"]) == ("Revoke", "11,2")
    assert (got[3]["decision"], got[3]["new_list"]) == ("Revoke", None)
    assert (got[4]["decision"], got[4]["reason"], got[4]["is_error"]) == ("Skip", "NotFound", False)


def test_zone_grant_is_idempotent(spark):
    staging = staging_df(spark, [staging_row("A1", ExtZoneIDList="Z1", ExtAccessLevelIDList="G5")])
    reqs = requests_df(spark, [request("grant", "A1", kind="zone", permission_id="Z1", request_id=1)])
    assert P.plan_grant(reqs, staging, "zone").collect()[0]["decision"] == "Skip"


def test_create_decisions(spark):
    persons = persons_df(spark, [person("E1"), person("E2"), person("E3"), person("E4"), person("E5", nick="x" * 41),
                                 person("E6-LONGER-ID"), person("E7"), person("e7")])
    accounts = accounts_df(spark, [(user(1, "e1"), "X1"), (user(2, "E3"), "X2"), (user(3, "E3"), "X3"), (user(4, "E4"), "X4")])
    staging = staging_df(spark, [staging_row("x1"), staging_row("E2")])
    got = {r["ExternalId"]: (r["account_ref"], r["decision"], r["is_error"])
           for r in L.with_write_errors(L.plan_create(persons, accounts, staging)).collect()}
    assert got == {"E1": ("X1", "Correlate", False), "E2": ("E2", "Create-Update", False),
                   "E3": (None, "MultipleFound", True), "E4": ("X4", "Create", False),
                   "E5": ("E5", "Create", True), "E6-LONGER-ID": ("E6-LONGER-ID", "Create", True),
                   "E7": ("E7", "Create", True), "e7": ("e7", "Create", True)}


def test_request_success_from_audit_entries(spark):
    reqs = requests_df(spark, [request("enable", "A1", request_id=1), request("enable", "A2", request_id=2),
                               request("enable", "A3", request_id=3)])
    audit = spark.createDataFrame([(1, "ok", False), (2, "ok", False), (2, "bad", True)],
                                  "request_id long, message string, is_error boolean")
    got = {r["request_id"]: r["succeeded"] for r in L.request_success(reqs, audit).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_backfill_takes_target_activation_and_no_expiry(spark):
    persons = persons_df(spark, [person("P1"), person("P2"), person("P3")])
    accounts = accounts_df(spark, [
        (user(1, "x", act="2020-01-01 00:00:00", exp="2021-01-01 00:00:00"), "T1"), (user(2, "y", act=None), "T2"),
        (user(3, "z"), "T3"), (user(4, "z2"), "t3")])
    staging = staging_df(spark, [staging_row("OTHER")])
    reqs = requests_df(spark, [request("update", "t1", person_id="P1", seq=1, request_id=1),
                               request("update", "T1", person_id="P2", seq=2, request_id=2),
                               request("update", "T2", person_id="P2", seq=3, request_id=3),
                               request("update", "T3", person_id="P3", seq=4, request_id=4),
                               request("update", "NEW", person_id="P3", seq=5, request_id=5)])
    compared = L.compare_updates(L.with_person(L.requests_of(reqs, "update"), persons), staging, accounts)
    rows = {r["ExtID"]: r for r in L.backfill_rows(compared).collect()}
    assert set(rows) == {"T1", "T2", "T3", "NEW"}
    assert (rows["T1"]["dtActivation"], rows["T1"]["dtExpiration"], rows["T1"]["source"]) == (
        dt.datetime(2020, 1, 1), None, "target")
    assert (rows["T2"]["dtActivation"], rows["T2"]["source"]) == (dt.datetime(2099, 12, 1), "default")
    assert (rows["T3"]["dtActivation"], rows["T3"]["source"]) == (None, "MultipleFound")
    assert (rows["NEW"]["dtActivation"], rows["NEW"]["source"]) == (dt.datetime(2099, 12, 1), "default")


def test_update_errors_in_order(spark):
    persons = persons_df(spark, [person("P1", family="Dam"), person("P2", nick="x" * 41), person("P3-LONGER-ID")])
    staging = staging_df(spark, [staging_row("A1"), staging_row("A2", FirstName="X" * 41), staging_row("B"), staging_row("b")])
    accounts = accounts_df(spark, [(user(1, "x"), "T1"), (user(2, "y"), "t1"), (user(3, "z"), "T3")])
    cases = [("A1", "P9", "PersonNotFound"), ("B", "P2", "MultipleFound"), ("T1", "P2", "MultipleFound"), ("T3", "P2", "ValueTooLong"),
             ("T3", "P1", None), ("A1", "P2", "ValueTooLong"), ("A1", "P3-LONGER-ID", "ValueTooLong"), ("A1", "P1", None),
             ("N" * 33, "P1", "ValueTooLong"), ("N" * 32, "P1", None), ("A2", "P2", None)]
    reqs = requests_df(spark, [request("update", ref, person_id=pid, request_id=i) for i, (ref, pid, _) in enumerate(cases)])
    got = _by_id(L.plan_update(reqs, persons, staging, accounts))
    assert [(got[i]["reason"], got[i]["is_error"]) for i in range(len(cases))] == [(r, r is not None) for _, _, r in cases]
    assert all(got[i]["changed_columns"] == [] for i, (_, _, r) in enumerate(cases) if r)
