"""Properties that hold for whole tables, not single cases."""

import os
import random

from pyspark.sql import functions as F
from accessflow.operators import correlate as C
from accessflow.sources.tables import Tables


def test_correlation_reports_partition_people_with_a_contract(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    accounts = C.target_accounts(t.users, t.users_ext)
    grants = C.evaluation_grants(t.evaluation)
    one = {r[0] for r in C.correlated_persons(t.persons, accounts, grants).select("PersonExternalId").collect()}
    none = {r[0] for r in C.uncorrelated_persons(t.persons, accounts, grants).select("PersonExternalId").collect()}
    many = {r[0] for r in C.ambiguous_matches(t.persons, accounts).join(
        t.persons.where("PrimaryContract IS NOT NULL").select(F.col("ExternalId").alias("PersonExternalId")),
        "PersonExternalId", "left_semi").select("PersonExternalId").collect()}
    with_contract = {r[0] for r in t.persons.where("PrimaryContract IS NOT NULL").select("ExternalId").collect()}
    assert not (one & none) and not (one & many) and not (none & many)
    assert one | none | many == with_contract


def test_late_requests_do_not_depend_on_arrival_ranges(spark, data_root):
    from accessflow.operators import requests as Rq

    t = Tables(spark, os.path.join(data_root, "odd"))
    whole = sorted(tuple(r) for r in Rq.out_of_order_requests(t.requests).collect())
    split = sorted(tuple(r) for r in Rq.out_of_order_requests(t.requests, bucket=5).collect())
    assert whole and whole == split
