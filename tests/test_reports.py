"""Correlation and inventory reports on hand-built rows."""

from accessflow.operators import correlate as C
from accessflow.operators import inventory as I
from accessflow.operators.ordering import with_position
from builders import person, persons_df, user
from pyspark.sql import functions as F

USERS_SCHEMA = ("id_user long, name string, Title string, FirstName string, LastName string, Dummy2 string, "
                "dtActivation timestamp_ntz, dtExpiration timestamp_ntz, MobileAppType int")


def test_person_with_two_accounts_is_only_ambiguous(spark):
    persons = persons_df(spark, [person("E1"), person("E2"), person("E2")])
    users = spark.createDataFrame([user(1, "e1"), user(2, "E1 "), user(3, "E2"), user(4, "E2"), user(5, None),
                                   user(6, "")], USERS_SCHEMA)
    users_ext = spark.createDataFrame([(1, "X1"), (2, "X2"), (3, "X3"), (4, "X4"), (5, "X5"), (6, "X6")],
                                      "id_user long, ExtID string")
    accounts = C.target_accounts(users, users_ext)
    grants = spark.createDataFrame([], "Person string, System string, Operation string, Type string, EntitlementName string")
    correlated = [r["PersonExternalId"] for r in C.correlated_persons(persons, accounts, grants).collect()]
    assert correlated == ["E1"]
    ambiguous = C.ambiguous_matches(persons, accounts).collect()
    assert [(r["PersonExternalId"], r["match_count"], r["id_users"]) for r in ambiguous] == [("E2", 2, [3, 4])]
    orphans = sorted(r["id_user"] for r in C.uncorrelated_accounts(accounts, persons).collect())
    assert orphans == [2, 5, 6]


def test_all_contracts_give_one_row_each(spark):
    persons = persons_df(spark, [person("E1", contracts=2), person("E2", contracts=0)])
    rows = C.person_contracts_all(persons).collect()
    assert sorted(r["ContractExternalId"] for r in rows) == ["E1-1", "E1-2"]
    assert {r["ContractTitleName"] for r in rows} == {"Role 1", "Role 2"}


def test_group_label_is_cut_with_prefix(spark):
    groups = spark.createDataFrame([(1, "N" * 120, 0, 0, None), (2, None, 0, 0, None)],
                                   "id_group long, name string, type int, status int, Description string")
    ext = spark.createDataFrame([(1, "AL1"), (2, None)], "id_group long, ExtID string")
    got = {r["id_group"]: r["DisplayName"] for r in I.list_groups(groups, ext).collect()}
    assert got == {1: "Group - " + "N" * 92, 2: "Group - "}


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    rows = with_position(df.repartition(7), [F.col("k"), F.col("id")]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 1001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_evaluation_filter_narrows_people_and_adds_orphans(spark):
    persons = persons_df(spark, [person("E1", display="Ann Example"), person("E2", display="Bo Other")])
    users = spark.createDataFrame([user(1, "E1"), user(2, "E2")], USERS_SCHEMA)
    users_ext = spark.createDataFrame([(1, "X1"), (2, "X2")], "id_user long, ExtID string")
    accounts = C.target_accounts(users, users_ext)
    grants = spark.createDataFrame([("ann example", "DoorAccess", "Grant", "Account", "Account")],
                                   "Person string, System string, Operation string, Type string, EntitlementName string")
    full = C.correlation_report(persons, accounts, grants)
    narrow = C.correlation_report(persons, accounts, grants, evaluation_only=True)
    assert sorted(r["PersonExternalId"] for r in full["correlated"].collect()) == ["E1", "E2"]
    assert [r["PersonExternalId"] for r in narrow["correlated"].collect()] == ["E1"]
    assert [r["PersonInEvaluation"] for r in narrow["correlated"].collect()] == [True]
    assert full["uncorrelated_account"].count() == 0
    assert [r["id_user"] for r in narrow["uncorrelated_account"].collect()] == [2]


def test_contractless_people_kept_on_request(spark):
    persons = persons_df(spark, [person("E1", contracts=0), person("E2", contracts=1)])
    kept = C.expand_contracts(persons, keep_contractless=True).select("ExternalId", "_contract").collect()
    dropped = C.expand_contracts(persons).select("ExternalId").collect()
    assert sorted(r["ExternalId"] for r in kept) == ["E1", "E2"]
    assert [r["ExternalId"] for r in dropped] == ["E2"]


def test_flatten_nested_records_to_dotted_text(spark):
    from accessflow.functions.text import flatten_to_text

    persons = persons_df(spark, [person("E1", nick="Ann", phone=None)])
    flat = flatten_to_text(persons.select("ExternalId", "Name", "Contact", F.lit(True).alias("flag")))
    row = flat.collect()[0]
    assert "Name.NickName" in flat.columns and "Contact.Business.Phone.Fixed" in flat.columns
    assert (row["Name.NickName"], row["Contact.Business.Phone.Fixed"], row["flag"]) == ("Ann", None, "1")


def test_reports_read_kept_matches_instead_of_matching_again(spark):
    persons = persons_df(spark, [person("E1"), person("E2"), person("E1")])
    accounts = C.target_accounts(spark.createDataFrame([user(1, "E1"), user(2, "E9")], USERS_SCHEMA),
                                 spark.createDataFrame([(1, "X1"), (2, "X2")], "id_user long, ExtID string"))
    grants = spark.createDataFrame([], "Person string, System string, Operation string, Type string, EntitlementName string")
    matches = C.report_matches(persons, accounts).persist()
    kept = C.correlation_report(persons, accounts, grants, matches=matches)
    for name, rows in C.correlation_report(persons, accounts, grants).items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, kept[name].collect())) and rows.count() == 1
        assert "InMemoryTableScan" in kept[name]._jdf.queryExecution().executedPlan().toString()
    matches.unpersist()
