"""Round trips of the file and database sources."""

import os

from accessflow import schemas
from accessflow.sources.database import merge_statement, publish_staging, scan_sql
from accessflow.sources.files import (latest_report_version, read_evaluation, read_person_snapshot, read_report,
                                     write_report)
from builders import person, persons_df, staging_df, staging_row


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_snapshot_document_and_lines_give_the_same_rows(spark, scratch):
    people = persons_df(spark, [person("E1", contracts=2), person("E2", display=None, contracts=0),
                                person("E1", contracts=2)])
    lines = [r[0] for r in people.selectExpr("to_json(struct(*))").collect()]
    local = scratch.replace("file:", "")
    _write_text(f"{local}/doc/people.json", '{"Persons": [\n' + ",\n".join(lines) + "\n]}")
    _write_text(f"{local}/lines/people.jsonl", "\n".join(lines) + "\n")
    doc = read_person_snapshot(spark, f"{local}/doc", "document")
    jsonl = read_person_snapshot(spark, f"{local}/lines", "lines")
    assert doc.schema == schemas.PERSONS
    assert sorted(map(str, doc.collect())) == sorted(map(str, people.collect())) == sorted(map(str, jsonl.collect()))


def test_snapshot_missing_fields_are_null(spark, scratch):
    local = scratch.replace("file:", "")
    _write_text(f"{local}/doc/p.json", '{"Persons": [{"ExternalId": "E1"}]}')
    row = read_person_snapshot(spark, f"{local}/doc").collect()[0]
    assert row["ExternalId"] == "E1" and row["Name"] is None and row["Contracts"] is None


def test_evaluation_csv_and_report(spark, scratch):
    local = scratch.replace("file:", "")
    # A made-up evaluation extract with a quoted comma.
    _write_text(f"{local}/eval/e.csv", 'Person,System,Operation,Type,EntitlementName\n"Dam, Ann",DoorAccess,Grant,Account,Account\n')
    ev = read_evaluation(spark, f"{local}/eval")
    assert ev.collect()[0]["Person"] == "Dam, Ann"
    assert read_evaluation(spark, None).count() == 0
    first = write_report(ev.selectExpr("Person", "'old' AS Empty"), f"{local}/report")
    newest = write_report(ev.selectExpr("Person", "CAST(NULL AS STRING) AS Empty"), f"{local}/report")
    assert latest_report_version(spark, f"{local}/report").endswith(os.path.basename(newest))
    folder = newest.replace("file:", "")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert text.splitlines() == ['"Person";"Empty"', '"Dam, Ann";""']
    assert os.path.isdir(first.replace("file:", ""))
    assert read_report(spark, f"{local}/report").collect()[0]["Empty"] is None


def test_staging_round_trip_through_embedded_database(spark):
    url = "jdbc:derby:memory:accessflow_test;create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = staging_df(spark, [staging_row("A1", FirstName="Ann", ExtZoneIDList="Z1"), staging_row("A2")])
    publish_staging(rows, url, "STAGING_LOAD", opts, mode="overwrite")
    back = scan_sql(spark, url, "STAGING_LOAD", opts, partition_column="MobileAppType", lower_bound=0,
                    upper_bound=4, num_partitions=2)
    assert back.columns == list(schemas.STAGING_NAMES)
    assert sorted((r["ExtID"], r["FirstName"], r["ExtZoneIDList"]) for r in back.collect()) == [
        ("A1", "Ann", "Z1"), ("A2", None, None)]
    sql = merge_statement("STAGING", "STAGING_LOAD", {"pending": "Is.Pending"})
    assert "ProcessedDateTime" not in sql and "ErrorCode" not in sql and sql.startswith("MERGE INTO STAGING")
    assert 'SET t."Is.Pending" = 1, ' in sql and 's."pending"' in sql and sql.endswith(";")


def test_merge_applies_only_changed_columns():
    import duckdb

    # DuckDB takes no alias in front of a column that an update sets.
    sql = merge_statement("staging", "staging_load", {"LastName": "Name.Last"}).replace("SET t.", "SET ").replace(", t.", ", ")
    names = [c for c in schemas.STAGING_NAMES if c not in schemas.FEEDBACK_COLUMNS]
    db = duckdb.connect()
    db.execute("CREATE TABLE staging (" + ", ".join(f'"{n}" TEXT' for n in names).replace("LastName", "Name.Last") + ")")
    db.execute("CREATE TABLE staging_load (" + ", ".join(f'"{n}" TEXT' for n in [*names, "changed_columns"]) + ")")
    db.execute("""INSERT INTO staging (pending, "ExtID", "FirstName", "Name.Last") VALUES (0, 'A1', 'Ann', 'Old')""")
    db.execute("""INSERT INTO staging_load (pending, "ExtID", "FirstName", "LastName", changed_columns) VALUES
               (1, 'A1', 'Stale', 'New', ',LastName,'), (1, 'A2', 'Bo', 'Berg', ',,')""")
    db.execute(sql)
    assert db.execute("""SELECT pending, "ExtID", "FirstName", "Name.Last" FROM staging ORDER BY 2""").fetchall() == [
        ("1", "A1", "Ann", "New"), ("1", "A2", "Bo", "Berg")]


def test_only_new_and_changed_rows_are_delivered(spark):
    from accessflow.operators.staging import staging_changes

    before = staging_df(spark, [staging_row("A1", FirstName="Ann"), staging_row("A2", LastName="NULL"), staging_row("A4", Title="")])
    after = staging_df(spark, [staging_row("A1", FirstName="Ann", ErrorCode=5), staging_row("A2", LastName="Berg", Action=4),
                               staging_row("A3", Title="x" * 11), staging_row("A4", Title=None, pending=1)])
    found = {r["ExtID"]: (r["change"], r["changed_columns"], r["violations"]) for r in staging_changes(before, after).collect()}
    assert found == {"A2": ("update", ["Action", "LastName"], []), "A3": ("insert", [], ["Title:length"]),
                     "A4": ("update", ["pending"], [])}


def test_columns_that_no_request_writes_come_from_staging_or_its_defaults(spark):
    from accessflow.operators.staging import staging_changes

    before = staging_df(spark, [staging_row("A1", FirstName="Ann", CalendarID=7, WiegandCode="NULL")])
    written = staging_df(spark, [staging_row("A1", FirstName="Bo"), staging_row("A2")]).select("ExtID", "pending", "FirstName")
    found = {r["ExtID"]: (r["change"], r["changed_columns"], r["CalendarID"], r["WiegandCode"], r["STKE_Period"],
                          r["NewKeyIsCancellableThroughBL"]) for r in staging_changes(before, written).collect()}
    assert found == {"A1": ("update", ["FirstName"], 7, None, 30, True), "A2": ("insert", [], 0, None, 30, True)}


def test_a_delivery_is_sent_once(spark, scratch):
    from accessflow.plans.delivery import prepare_delivery, send_delivery

    url = "jdbc:derby:memory:accessflow_delivery;create=true"
    opts = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    before = staging_df(spark, [staging_row("A1", FirstName="Ann"), staging_row("A2")])
    written = staging_df(spark, [staging_row("A1", FirstName="Bo", pending=1), staging_row("A3", Title="x" * 11, pending=1)])
    delivery = prepare_delivery(before, written, scratch, "STAGING", "LOAD", {"ExtID": 'Ext"ID'})
    assert delivery.merge == spark.read.text(f"{scratch}/merge", wholetext=True).first()[0].rstrip("\n")
    assert 't."Ext""ID" = s."ExtID"' in delivery.merge
    assert [r["ExtID"] for r in delivery.quarantine.collect()] == ["A3"]
    assert send_delivery(delivery, url, opts)
    assert not send_delivery(delivery, url, opts)
    sent = scan_sql(spark, url, "LOAD", opts).collect()
    assert [(r["ExtID"], r["FirstName"], r["changed_columns"]) for r in sent] == [("A1", "Bo", ",FirstName,pending,")]
