"""The target and staging databases over JDBC.

Reads are split into parallel range scans on a numeric key, so a large table is
pulled by many tasks instead of one connection. Staging changes are delivered
set-based: the changed rows go to a load table in parallel, and one ``MERGE``
in the database (run by the caller's own tooling) moves them into the staging
table, leaving the consumer's feedback columns of existing rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import schemas


def scan_sql(spark: SparkSession, url: str, table_or_query: str, options: dict[str, str] | None = None,
             partition_column: str | None = None, lower_bound: int | None = None,
             upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table, or a ``(SELECT ...) alias`` subquery, from a database.

    With ``partition_column`` and its bounds the read runs as
    ``num_partitions`` parallel range queries. Credentials and TLS settings go
    in ``options`` (``user``, ``password``, driver-specific keys).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 8))
    return reader.load()


def publish_staging(changed: DataFrame, url: str, load_table: str, options: dict[str, str] | None = None,
                    mode: str = "append", batch_size: int = 10000) -> None:
    """Deliver changed staging rows to ``load_table`` in parallel batches.

    Columns are written in staging order with staging types; each task uses
    its own connection and batched inserts. Names of changed columns go along
    as text between commas, for the merge.
    """
    columns = [F.col(c.name).cast(c.dtype) for c in schemas.STAGING_COLUMNS if c.name in changed.columns]
    if "changed_columns" in changed.columns:
        columns.append(F.concat(F.lit(","), F.array_join("changed_columns", ","), F.lit(",")).alias("changed_columns"))
    rows = changed.select(*columns)
    writer = (rows.write.format("jdbc").option("url", url).option("dbtable", load_table)
              .option("batchsize", batch_size).mode(mode))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def merge_statement(staging_table: str, load_table: str, names: dict[str, str] | None = None) -> str:
    """The statement that applies a load table of ``staging_changes`` to the staging table.

    ``names`` maps column names to those of the database's own table. Existing
    rows get only their changed columns and the pending flag. The columns that
    the consumer writes back are never set; new rows take the table's defaults.
    """
    def quoted(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    columns = [c.name for c in schemas.STAGING_COLUMNS if c.name not in schemas.FEEDBACK_COLUMNS]
    own = {c: quoted((names or {}).get(c, c)) for c in columns}
    sets = [f"t.{own['pending']} = 1"] + [
        f"t.{own[c]} = CASE WHEN s.{quoted('changed_columns')} LIKE '%,{c},%' THEN s.{quoted(c)} ELSE t.{own[c]} END"
        for c in columns if c not in ("pending", "ExtID")]
    return (f"MERGE INTO {staging_table} t USING {load_table} s ON t.{own['ExtID']} = s.{quoted('ExtID')} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(sets)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(own.values())}) VALUES ({', '.join('s.' + quoted(c) for c in columns)});")
