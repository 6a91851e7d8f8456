"""Removes passages that the corpus already has, down to the line.

From every line on, a text has a chunk: the fewest whole lines that make a
passage. Up to every line there is one too. A chunk depends on its own lines
only, so a passage is cut alike wherever it stands and whatever surrounds it,
and the chunks inside a repeated passage cover it from its first line to its
last. Chunks that occur more than once are found by hash, compared byte for byte
with their first occurrence, and their lines are removed everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm.tables import read_corpus, stored

# At each line's start: a line of 200 characters or of over 50 words, or else two
# lines or more with 100 characters. Over 50 words never have fewer characters.
CHUNK = (r"(?dm)^(?=([^\n]{200,}+|[^\S\n]*+(?:\S++[^\S\n]++){50}\S[^\n]*+"
         r"|[^\n]{100,}+\n[^\n]*+|(?s:.{100})[^\n]*+))")


def _chunks(keyed: DataFrame) -> DataFrame:
    """Every chunk with its place; those up to a line are spelt backwards and counted from the end, -1 first."""
    def found(text: Column, at: Column) -> DataFrame:
        return keyed.select("doc_id", "_key", F.posexplode(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(1))).alias("_n", "chunk")).select(
            F.struct(F.col("doc_id").alias("_doc"), "_key", at.alias("_at")).alias("place"), "chunk")

    onward = found(F.col("text"), F.col("_n")).withColumn("hash", F.xxhash64("chunk"))
    # A chunk of one line is the same from both sides.
    backward = found(F.reverse("text"), -F.col("_n") - 1).filter(F.col("chunk").contains("\n"))
    return onward.unionByName(backward.withColumn("hash", F.xxhash64("chunk", F.lit(1))))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, and ``n_removed``, the stretches of lines each text lost.

    A passage is a run of lines with over 50 words, two lines or more with 100
    characters, or a line of 200. Its first occurrence, by doc_id and place,
    stays. A text that held nothing else becomes empty; a NULL text stays NULL.
    Rows that repeat both doc_id and text count as one document and stay alike.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    chunks = _chunks(keyed)
    spot = F.xxhash64("place")
    repeated = stored(
        chunks.groupBy("hash").agg(F.min(spot).alias("one"), F.max(spot).alias("other"))
        .filter("one != other").select("hash"), "repeated-passages")
    found = stored(chunks.join(repeated, "hash"), "passage-places")
    originals = found.groupBy("hash").agg(F.min("place").alias("first"), F.min_by("chunk", "place").alias("original"))
    at, n = F.col("place._at"), F.size(F.split("chunk", "\n", -1))
    # A copy that overlaps the first occurrence is part of it.
    apart = ~F.col("place._doc").eqNullSafe(F.col("first._doc")) | (F.col("place._key") != F.col("first._key")) | (
        at - F.col("first._at") >= n)
    removed = (
        found.join(originals, "hash").filter("place != first").filter(apart)
        .filter(F.col("chunk").cast("binary") == F.col("original").cast("binary"))
        .select("place._doc", "place._key", F.explode(F.when(at < 0, F.sequence(at - n + 1, at)).otherwise(
            F.sequence(at, at + n - 1))).alias("line"))
        .groupBy("_doc", "_key").agg(F.collect_set("line").alias("_removed"))
    )
    joined = keyed.alias("d").join(
        removed.alias("r"), F.col("d._key").eqNullSafe(F.col("r._key")) & F.col("d.doc_id").eqNullSafe(F.col("r._doc")), "left")

    def rest(lines: Column) -> Column:
        gone = F.transform("_removed", lambda i: F.pmod(i, F.size(lines)))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(
            F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n").alias("text"),
            F.size(F.array_except(gone, F.transform(gone, lambda i: i + 1))).alias("n"))

    # A lambda's argument is computed once, however often the formula names it.
    left = F.when(F.col("_removed").isNotNull(), F.transform(F.array(F.split("text", "\n", -1)), rest)[0])
    return joined.withColumn("_left", left).select(
        *(F.coalesce("_left.text", "d.text").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns),
        F.coalesce("_left.n", F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the passages that an earlier document has."""
    return remove_repeated_passages(read_corpus(spark, root, "documents"))
