"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessflow.session import new_run_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of folder ``root``: one ``<name>.parquet`` file or folder per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage on storage that outlives executors, keeps the rows'
    partitioning fixed for later passes, and tells the optimizer their size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
