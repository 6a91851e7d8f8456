"""The request log may be one file, a folder of parts, or empty."""

import os

import pytest

from accessflow.plans import lifecycle
from accessflow.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_backfill_writes_for_live_requests_only(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    requests = Tables(spark, root).requests
    named = {r[0].lower() for r in requests.where("not dry_run and account_ref is not null").select("account_ref").collect()}
    before = {r[0] for r in Tables(spark, root).staging.select("ExtID").collect()}
    written = {r[0] for r in lifecycle.backfill_job(spark, root).staging.select("ExtID").collect()} - before
    assert written and all(key.lower() in named for key in written)
