"""Column rules: names, nulls, dates and lists."""

import datetime as dt

from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions import lists as Lst
from accessflow.functions.names import compose_surname, display_name
from accessflow.functions.text import comparable, normalize_nulls
from accessflow.operators import mapping as M
from builders import person, persons_df


def _surnames(spark, rows):
    df = persons_df(spark, rows)
    return {r["ExternalId"]: r["LastName"] for r in df.select("ExternalId", compose_surname("Name").alias("LastName")).collect()}


def test_surname_by_convention(spark):
    rows = [person(f"P{i}", prefix="van", family="Dam", partner_prefix="de", partner="Wit", convention=c)
            for i, c in enumerate(["B", "P", "BP", "PB", None, "bp", ""])]
    got = _surnames(spark, rows)
    assert [got[f"P{i}"] for i in range(7)] == [
        "van Dam", "de Wit", "van Dam - de Wit", "de Wit - van Dam", "van Dam", "van Dam", "van Dam"]


def test_surname_without_partner_falls_back_to_birth_name(spark):
    got = _surnames(spark, [person("P1", prefix="van", family="Dam", convention="BP"),
                            person("P2", prefix="van", family="Dam", convention="P")])
    assert got == {"P1": "van Dam", "P2": "van Dam"}


def test_long_surname_is_cut_then_rejected_by_staging_rules(spark):
    long_name = "X" * 70
    got = _surnames(spark, [person("P1", family=long_name)])
    assert got["P1"] == "X" * 64
    checked = M.conform_create_accounts(persons_df(spark, [person("P1", family=long_name)])).collect()[0]
    assert not checked["valid"] and checked["violations"] == ["LastName:length"]


def test_surname_empty_is_null(spark):
    assert _surnames(spark, [person("P1", family=None)])["P1"] is None


def test_display_name_falls_back_to_reference(spark):
    df = spark.createDataFrame([(None, None, "X1"), ("Ann", None, "X2"), (" ", " ", "X3")], "f string, l string, e string")
    got = [r[0] for r in df.select(display_name("f", "l", "e")).collect()]
    assert got == ["X1", "Ann", "X3"]


def test_null_tokens(spark):
    df = spark.createDataFrame([("",), ("NULL",), ("Null",), (None,)], "v string")
    rows = df.select(normalize_nulls(F.col("v"), "insert").alias("i"), normalize_nulls(F.col("v"), "update").alias("u"),
                     comparable(F.col("v")).alias("c")).collect()
    assert [tuple(r) for r in rows] == [("", None, ""), (None, None, ""), ("Null", "Null", "null"), (None, None, "")]


def test_enabled_rule(spark):
    as_of = "2024-01-15 12:00:00"
    cases = [
        ("2020-01-01 00:00:00", "2000-01-01 00:00:00", True),
        ("2020-01-01 00:00:00", "2024-01-15 12:00:00", True),
        ("2020-01-01 00:00:00", "2024-01-15 00:00:00", False),
        ("2020-01-01 00:00:00", None, False),
        (None, "2030-01-01 00:00:00", True),
        ("2030-01-01 00:00:00", "2000-01-01 00:00:00", False),
    ]
    df = spark.createDataFrame([(a, e) for a, e, _ in cases], "a string, e string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("e").cast("timestamp_ntz").alias("e"))
    got = [r[0] for r in df.select(D.enabled_at(F.col("a"), F.col("e"), D.ts_ntz(as_of))).collect()]
    assert got == [c[2] for c in cases]


def test_repaired_activation(spark):
    df = spark.createDataFrame([("2024-01-14 09:00:00", "2024-01-14 00:00:00"), ("2024-01-10 00:00:00", "2024-01-14 00:00:00")],
                               "a string, e string").select(F.col("a").cast("timestamp_ntz").alias("a"),
                                                            F.col("e").cast("timestamp_ntz").alias("e"))
    got = [r[0] for r in df.select(D.repaired_activation(F.col("a"), F.col("e"))).collect()]
    assert got == [dt.datetime(2024, 1, 13), dt.datetime(2024, 1, 10)]


def test_list_parsing_and_membership(spark):
    df = spark.createDataFrame([("G10, g1 ,,G1,G2,",), (None,), ("",)], "v string")
    items = [r[0] for r in df.select(Lst.parse_list("v")).collect()]
    assert items == [["G10", "g1", "G2"], [], []]
    held = [r[0] for r in df.select(Lst.holds(Lst.parse_list("v"), F.lit("G1"))).collect()]
    assert held == [True, False, False]
    assert df.select(Lst.to_text(Lst.without(Lst.parse_list("v"), F.lit("g10")))).collect()[0][0] == "g1,G2"


def test_mapping_overrides_and_missing_fields(spark):
    people = persons_df(spark, [person("E1", nick="Ann")])
    mapped = M.map_create_accounts(people, overrides={"Dummy3": F.upper(F.col("Name.NickName")),
                                                      "office": F.lit(True)}).collect()[0]
    assert (mapped["Dummy3"], mapped["office"], mapped["FirstName"]) == ("ANN", True, "Ann")
    picked = M.select_fields(people, ["ExternalId", "NoSuchField"]).collect()[0]
    assert tuple(picked) == ("E1", None)
