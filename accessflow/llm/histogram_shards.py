"""Balanced shards by histogram sort.

Documents are ordered by a key that puts equal texts together. The splitters
between shards are found without sorting: each round counts the exact bytes
below candidate key boundaries across all partitions, and only the candidates
around a splitter that is not yet good enough are refined in the next round.
Once every splitter meets the tolerance, the rows are exchanged once.
"""

from __future__ import annotations

import os.path
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow.llm.tables import read_corpus, stored

# Key digits (hexadecimal) that one round looks at, so 4,096 candidates for each splitter.
DIGITS = 3
KEY_LENGTH = 32


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


@dataclass
class _Splitter:
    target: float
    prefix: str = ""      # the key range that holds the splitter
    below: int = 0        # bytes before that range
    boundary: str | None = None


def find_splitters(sized: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys that cut the rows (``key``, ``size``) into shards of nearly equal bytes.

    A splitter is accepted when the bytes below it differ from its target by at
    most ``tolerance`` of a shard, or when no key lies nearer to the target.
    """
    total = sized.agg(F.sum("size")).first()[0]
    if not total:
        return []
    splitters = [_Splitter(total * i / shards) for i in range(1, shards)]
    while open_ranges := {s.prefix for s in splitters if s.boundary is None}:
        cell = F.coalesce(*(
            F.when(F.col("key").startswith(p), F.substring("key", 1, len(p) + DIGITS)) for p in sorted(open_ranges)))
        counted = (
            sized.select(cell.alias("cell"), "key", "size").filter(F.col("cell").isNotNull())
            .groupBy("cell").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
        ).collect()  # 4,096 rows for each open range at most, whatever the input
        for s in splitters:
            if s.boundary is not None:
                continue
            below, cells = s.below, sorted(r for r in counted if r.cell.startswith(s.prefix))
            for r in cells:
                if below + r.bytes >= s.target or r is cells[-1]:
                    break
                below += r.bytes
            before, after = s.target - below, below + r.bytes - s.target
            if min(before, after) <= tolerance * total / shards or r.low == r.high:
                s.boundary = r.low if before <= after else r.high + "~"
            else:
                s.below, s.prefix = below, os.path.commonprefix([r.low, r.high])
    return [s.boundary for s in splitters]


def balanced_shards(docs: DataFrame, shards: int = 24, tolerance: float = 0.005) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    ``docs`` has doc_id, ``size`` (its weight in bytes) and ``text_key`` (a
    64-bit hash of its text); further columns are carried. Equal texts are
    neighbours, so a group of copies is cut only where a shard is full. Rows
    that agree in doc_id and text stay in one shard, in any order. An empty
    table gives an empty result.
    """
    keyed = stored(docs.withColumn("key", F.concat(_hex(F.col("text_key")), _hex(F.xxhash64("doc_id")))), "shards")
    splitters = find_splitters(keyed.select("key", "size"), shards, tolerance)
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    # Slots: number the rows of small slices of a shard, behind the slices before them.
    # The last digits of the key differ between equal texts, so a large group is spread.
    slice_ = F.concat(F.substring("key", 1, 3), F.substring("key", 17, 2))
    placed = keyed.withColumn("shard", shard).withColumn("_slice", slice_)
    sizes = placed.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("key"))
    return (
        placed.join(offsets, ["shard", "_slice"])
        .withColumn("slot", (F.col("_before") + inside - 1).cast("long"))
        .drop("_slice", "_before", "key", "text_key")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 24 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = read_corpus(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    return balanced_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
