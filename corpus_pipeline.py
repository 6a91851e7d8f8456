"""From raw documents to packed training sequences, as stages that each keep their result.

``run`` applies the stages in order. Each stage's result is written to the
shared folder before the next one reads it, so a failed run loses one stage.
All stages but the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm.benchmark_leaks import find_leaks
from accessflow.llm.line_chunks import remove_repeated_passages
from accessflow.llm.quality_ranking import accept_documents
from accessflow.llm.sequence_packing import pack_documents
from accessflow.llm.shingle_join import near_duplicate_groups
from accessflow.llm.tables import read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts; NULL and empty texts are none."""
    return accept_documents(docs, read_corpus(spark, sf_dir, "labels")).filter(F.col("text").rlike(r"\S"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those that held nothing else go.

    ``n_chars``, if there is one, follows the text.
    """
    # Other columns travel as one, so that none of their names can clash.
    held = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(
        F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text"))).alias("_row"))
    cleaned = remove_repeated_passages(held).filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))

    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        value = F.col("_row")[name]
        if name == "n_chars":
            value = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema[name].dataType)).otherwise(value)
        return value.alias(name)

    return cleaned.select(*map(column, docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of every group of near duplicates.

    A doc_id names one document: rows that share it stay or go together.
    """
    others = near_duplicate_groups(docs).filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    leaked = find_leaks(docs, read_corpus(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents with their place in the training sequences.

    ``pack_documents(docs, with_ids=True)`` gives the token ids too, at the cost of moving them.
    """
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
