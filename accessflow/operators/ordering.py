"""Report order with a dense position column, without a single-partition sort.

A global ``row_number()`` window pulls every row into one task. Instead the rows
are range-partitioned and sorted by Spark, each partition numbers its own rows,
and a table with one row per partition (its size is the partition count, not
the data) turns those local numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.session import shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column that follows ``order`` without gaps.

    ``order`` must be a total order (end it with a unique key) for the
    positions to be deterministic.
    """
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # Freeze partition numbering before counting: a reliable checkpoint in the
    # shared folder, so both uses see the same partitions and lineage is cut.
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_pid", "_local", "_offset")
    )
