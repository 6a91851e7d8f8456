"""File sources and sinks of the correlation job.

* The HR person snapshot: one UTF-8 JSON document ``{"Persons": [...]}``, or
  JSON Lines with one person per line. A single document can only be read by
  one task, so large snapshots should be delivered as JSON Lines, which Spark
  splits across tasks.
* The evaluation extract: comma-separated UTF-8 text with a header.
* Reports: ';'-separated UTF-8 text with a header and every value quoted.
  A new report replaces the earlier one by being written as a newer version
  below the report's path; readers take the newest version, and nothing an
  earlier run wrote is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessflow import schemas

SNAPSHOT_DOCUMENT = T.StructType([T.StructField("Persons", T.ArrayType(schemas.PERSONS, True), True)])


def read_person_snapshot(spark: SparkSession, path: str, layout: str = "document") -> DataFrame:
    """People of a snapshot, one row per record, with the declared nested schema.

    ``layout`` is ``document`` for ``{"Persons": [...]}`` files or ``lines`` for
    JSON Lines. Fields a record lacks are NULL; no schema is inferred. A damaged
    file raises an error, so that it is not taken for an empty company.
    """
    reader = spark.read.option("encoding", "UTF-8").option("mode", "FAILFAST")
    if layout == "document":
        doc = reader.schema(SNAPSHOT_DOCUMENT).option("multiLine", True).json(path)
        return doc.select(F.inline("Persons")).select(*schemas.PERSONS.fieldNames())
    if layout == "lines":
        return reader.schema(schemas.PERSONS).json(path)
    raise ValueError(f"unknown snapshot layout {layout!r}")


def read_evaluation(spark: SparkSession, path: str | None) -> DataFrame:
    """The evaluation extract; no path means no rows."""
    if not path:
        return spark.createDataFrame([], schemas.EVALUATION)
    return (spark.read.schema(schemas.EVALUATION).option("header", True).option("escape", '"')
            .option("encoding", "UTF-8").csv(path))


def write_report(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the report at ``path``, as
    ';'-separated quoted text, and return the version's folder."""
    version = f"{path.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (df.write.mode("errorifexists").option("header", True).option("sep", ";").option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("encoding", "UTF-8").csv(version))
    return version


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def latest_report_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the report at ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = sorted(s.getPath().toString() for s in fs.listStatus(root)
                  if s.getPath().getName().startswith("version=") and fs.exists(s.getPath().suffix("/_SUCCESS")))
    return done[-1] if done else None


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the report at ``path``, all columns as text."""
    version = latest_report_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no report at {path}")
    return spark.read.option("header", True).option("sep", ";").option("escape", '"').csv(version)
