"""Ordered application of the request log, in batch and as a stream."""

import json
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import Window
from accessflow.operators import correlate as C
from accessflow.operators import lifecycle as L
from accessflow.operators import permissions as P
from accessflow.plans import lifecycle as PL
from accessflow.sources.tables import Tables
from builders import  request


def _one_request_per_account(t):
    r = t.requests.distinct().where(F.lower("op") != "create").withColumn("_k", F.lower("account_ref"))
    w = Window.partitionBy("_k").orderBy("seq")
    return r.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_k", "_n")


def test_preview_plans_each_dry_run_as_its_job(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    t = Tables(spark, root)
    accounts = C.target_accounts(t.users, t.users_ext)
    got = {r["request_id"]: (r["op"], r["decision"], r["is_error"])
           for r in PL.preview(t.requests, t.persons, accounts, t.staging).collect()}
    dry = t.requests.where("dry_run")
    expected = {}
    plans = [("update", L.plan_update(dry, t.persons, t.staging, accounts)), ("enable", L.plan_enable(dry, t.staging)),
             ("disable", L.plan_disable(dry, t.staging)), ("delete", L.plan_delete(dry, t.staging))]
    for kind in ("group", "zone"):
        plans += [("grant", P.plan_grant(dry, t.staging, kind)), ("revoke", P.plan_revoke(dry, t.staging, kind))]
    for op, p in plans:
        expected.update({r["request_id"]: (op, r["decision"], r["is_error"]) for r in p.collect()})
    creates = {r["ExternalId"]: r for r in L.with_write_errors(L.plan_create(t.persons, accounts, t.staging)).collect()}
    for r in dry.distinct().where("lower(op) = 'create'").collect():
        c = creates.get(r["person_id"])
        expected[r["request_id"]] = ("create", c["decision"], c["is_error"]) if c else ("create", "Error", True)
    assert expected and {k: got[k] for k in expected} == expected
    assert all(v[1] == "Error" for k, v in got.items() if k not in expected)
