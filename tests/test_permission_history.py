"""Periods in which accounts held permissions, against the staging that the same requests leave."""

import os

from accessflow.operators.correlate import target_accounts
from accessflow.operators.permission_history import permission_periods
from builders import staging_df, staging_row, ts


def test_periods_follow_the_order_of_arrival(spark):
    staging = staging_df(spark, [staging_row("Acc", ExtAccessLevelIDList=" G1,g1,,G2"), staging_row("other")])
    day = {i: ts(f"2024-01-0{i}") for i in range(1, 6)}
    written = spark.createDataFrame([
        (11, 1, day[5], "revoke", "ACC", "group", "g1"), (12, 2, day[2], "grant", "acc", "group", "G1"),
        (13, 3, day[3], "revoke", "acc", "group", "G1"), (14, 4, day[4], "grant", "acc", "zone", "G1"),
    ], "request_id long, seq long, ts timestamp_ntz, op string, account_ref string, permission_kind string, permission_id string")
    assert sorted(tuple(r) for r in permission_periods(staging, written).collect()) == [
        ("acc", "group", "g1", 1, None, None, 11, day[5]), ("acc", "group", "g1", 2, 12, day[2], 13, day[3]),
        ("acc", "group", "g2", 1, None, None, None, None), ("acc", "zone", "g1", 1, 14, day[4], None, None)]
    assert permission_periods(staging.limit(0), written.limit(0)).count() == 0
