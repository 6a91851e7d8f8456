"""Document quality learnt from preferences: a Bradley-Terry ranking of texts.

Labelled documents give preference pairs (a good one is preferred to a bad
one). The model is a weight per text feature, fitted by logistic loss on the
feature differences of the pairs, so that the preferred text scores higher. The
accepting score lies between a high quantile of the bad documents' scores and a
low quantile of the good ones'.

Texts are read once, in full. Features are shares between 0 and 1, so very long
and very short texts compare; a NULL or empty text has all features 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow.llm import arrays
from accessflow.llm.tables import read_corpus, stored

FEATURES = ("symbols", "capitals", "digits", "repeats", "breaks", "long_words")
# Scores of at least this are accepted.
ACCEPTED = 0.7

_SYMBOLS = arrays.byte_table("#$%&*|<>!{}[]\\^~=+@")
_CAPITALS = arrays.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = arrays.byte_table("0123456789")


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        data, starts = arrays.text_bytes(part["text"])
        words = arrays.split_words(data, starts)
        n_words = np.maximum(1, np.diff(words.bounds))
        n_bytes = np.maximum(1, np.diff(starts))
        repeated = np.zeros(len(words.ids), bool)
        repeated[1:] = (words.ids[1:] == words.ids[:-1]) & (words.row[1:] == words.row[:-1])
        gap = np.diff(np.append(words.position, len(data)))
        shares = (
            arrays.sums(_SYMBOLS[data], starts) / n_words,
            2 * arrays.sums(_CAPITALS[data], starts) / n_bytes,
            arrays.sums(_DIGITS[data], starts) / n_bytes,
            2 * arrays.sums(repeated, words.bounds) / n_words,
            arrays.sums(data == 10, starts) / n_words,
            arrays.sums(gap > 25, words.bounds) / n_words,
        )
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], *(pa.array(np.minimum(1.0, s)) for s in shares)], ["doc_id", *FEATURES])


def text_features(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its features."""
    schema = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_features, schema)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the accepting ranking score."""

    weights: tuple[float, ...]
    threshold: float
    spread: float
    constant: float | None = None

    def ranking(self) -> Column:
        return sum((F.col(f) * w for f, w in zip(FEATURES, self.weights, strict=True)), F.lit(0.0))

    def score(self) -> Column:
        """0 to 1, rising with the ranking score, ``ACCEPTED`` at the threshold."""
        if self.constant is not None:
            return F.lit(self.constant)
        at = math.log(ACCEPTED / (1 - ACCEPTED))
        return F.lit(1.0) / (1 + F.exp(-(F.lit(at) + (self.ranking() - self.threshold) / self.spread)))


def preference_pairs(labelled: DataFrame, pairs_per_document: int = 4) -> DataFrame:
    """Pairs of a preferred (quality 1) and a rejected (quality 0) document's features.

    Both classes are dealt into parts by a hash, with about a thousand documents
    of the smaller class each, so that no task sees all of them. In its part,
    every document of the larger class meets the next ``pairs_per_document`` of
    the smaller one, round and round, so that all documents of both take part.
    """
    good, bad = (labelled.filter(F.col("quality") == q) for q in (1, 0))
    n_good, n_bad = good.count(), bad.count()
    if not n_good or not n_bad:
        return labelled.select(F.array(*FEATURES).alias("better"), F.array(*FEATURES).alias("worse")).limit(0)
    many, few, n = (good, bad, n_bad) if n_good >= n_bad else (bad, good, n_good)
    parts = max(1, n // 1000)

    def numbered(docs: DataFrame, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("_part")
        in_part = Window.partitionBy("_part").orderBy("doc_id", *FEATURES)
        return docs.select("doc_id", part, *FEATURES).select(
            "_part", (F.row_number().over(in_part) - 1).alias("_at"), F.array(*FEATURES).alias(name))

    few = numbered(few, "_few")
    sizes = few.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    turns = F.explode(F.array(*map(F.lit, range(pairs_per_document))))
    dealt = numbered(many, "_many").join(F.broadcast(sizes), "_part").select("_part", "_size", "_at", "_many", turns.alias("_turn"))
    pairs = dealt.withColumn("_at", ((F.col("_at") * pairs_per_document + F.col("_turn")) % F.col("_size")).cast("int")).join(
        few, ["_part", "_at"])
    better, worse = ("_many", "_few") if n_good >= n_bad else ("_few", "_many")
    return pairs.select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def exact_quantiles(ranked: DataFrame, shares: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Quantiles of ``r`` over all rows of ``ranked``: by name, those of a quality at a share.

    Estimates enclose each quantile first; only the few rows between them are put in order.
    """
    rows = {r.quality: r["count"] for r in ranked.groupBy("quality").count().collect()}  # a row for each quality

    def of(quality: int, value: Column) -> Column:
        return F.when(F.col("quality") == quality, value)

    def around(quality: int, share: float) -> list[float]:
        near = 1e-4 + 2 / rows[quality]
        return [max(0.0, share - near), min(1.0, share + near)]

    ends = ranked.agg(*(F.percentile_approx(of(q, F.col("r")), around(q, s), 100_000).alias(name)
                        for name, (q, s) in shares.items())).first()
    counts = ranked.agg(*(
        F.struct(F.count(of(q, F.when(F.col("r") < ends[name][0], 1))).alias("below"),
                 F.count(of(q, F.when(F.col("r").between(*ends[name]), 1))).alias("between")).alias(name)
        for name, (q, _) in shares.items())).first()

    def at(name: str) -> Column:
        quality, share = shares[name]
        place = (share * (rows[quality] - 1) - counts[name].below) / max(1, counts[name].between - 1)
        return F.percentile(of(quality, F.when(F.col("r").between(*ends[name]), F.col("r"))), min(1.0, max(0.0, place)))

    return ranked.agg(*(at(name).alias(name) for name in shares)).first().asDict()


def fit_ranking(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored).
    Without labels every document gets the accepting score; with labels of one
    kind only, every document gets that label.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long"), "quality")
    labelled = stored(features.join(labels, "doc_id"), "quality-training")
    # Fitting reads the pairs several times.
    pairs = stored(preference_pairs(labelled), "quality-pairs")
    difference = F.zip_with("better", "worse", lambda a, b: a - b)
    mirrored = F.zip_with("worse", "better", lambda a, b: a - b)
    rows = pairs.select(F.explode(F.array(
        F.struct(difference.alias("d"), F.lit(1.0).alias("label")),
        F.struct(mirrored.alias("d"), F.lit(0.0).alias("label")))).alias("row")).select("row.*")
    if rows.isEmpty():
        kind = labelled.agg(F.avg("quality")).first()[0]
        return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0, constant=ACCEPTED if kind is None else float(kind))
    model = LogisticRegression(featuresCol="x", fitIntercept=False, regParam=0.001, maxIter=50).fit(
        rows.select(array_to_vector("d").alias("x"), "label"))
    fitted = QualityModel(tuple(float(w) for w in model.coefficients), 0.0, 1.0)
    ranked = labelled.select("quality", fitted.ranking().alias("r"))
    cut = exact_quantiles(ranked, {"bad": (0, 0.97), "good": (1, 0.003), "usual": (1, 0.5)})
    threshold = (cut["bad"] + cut["good"]) / 2
    return QualityModel(fitted.weights, threshold, max(cut["usual"] - threshold, 1e-6) / 3)


def in_holdout(doc_id: Column) -> Column:
    """A quarter of the documents, by id, whose labels are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if accepted) of every document.

    Repeated rows get a row each; a NULL doc_id is scored like any other.
    """
    features = stored(text_features(docs), "quality-features")
    model = fit_ranking(features, labels.filter(~in_holdout(F.col("doc_id"))))
    scored = features.select(
        "doc_id", F.coalesce(in_holdout(F.col("doc_id")), F.lit(False)).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))


def accept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is accepted, with their columns as they are.

    One score per doc_id decides: with several rows of a doc_id, the best text's.
    """
    accepted = score_quality(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("_accepted")).distinct()
    return docs.join(accepted, F.col("doc_id").cast("long").eqNullSafe(F.col("_accepted")), "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    return score_quality(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"))
