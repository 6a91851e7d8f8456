"""Finds benchmark passages in documents, paraphrased ones too, by latent semantic retrieval.

Passages are TF-IDF vectors over hashed words. A randomised singular value
decomposition, whose products with the passage matrix are computed by Spark
tasks, gives the latent space of the benchmark, so that whatever a text has
beyond it lowers its cosine; the word weights come from all documents. Every
window of every text is then compared with all benchmark items, and close ones are confirmed by their longest common subsequence of words and by
the item's most telling words, which stand for its answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import arrays
from accessflow.llm.tables import read_corpus

FEATURES = 1 << 14
RANK = 128
# Windows are made of steps of 8 words; a window has 2, 4 or 6 of them, as the item's length asks.
STEP = 8
WINDOWS = (2, 4, 6)
PASSAGES_PER_PASS = 250
# An item of more words than a window's surroundings hold is searched for in passages of up to 48 words.
WHOLE, PASSAGE = 64, 48
# Words in more than about a third of the documents carry no weight, unless a passage needs them.
COMMON = 1.0
LEAKS = "doc_id long, item_id long, cosine double, common_share double, answer_share double"

_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**32, 256, dtype=np.uint32) | np.uint32(1)
_PLACE = _rng.integers(1, 2**32, 64, dtype=np.uint32) | np.uint32(1)
# Punctuation is no part of a word here.
_LETTER = np.ones(256, bool)
_LETTER[:0x80] = False
for _c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789":
    _LETTER[_c] = True


def hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every word (letters and digits, lower case), and where each text's words start."""
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = starts[:-1][starts[:-1] < len(data)]
    first[cuts] = inside[cuts]
    begin = np.flatnonzero(first)
    if not len(begin):
        return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
    place = np.arange(len(data), dtype=np.int32)
    place -= np.repeat(np.append(begin[0] * 0, begin).astype(np.int32), np.diff(np.concatenate(([0], begin, [len(data)]))))
    values = np.where(inside, _BYTE[arrays.LOWER[data]] * _PLACE[place & 63], np.uint32(0))
    return np.add.reduceat(values, begin, dtype=np.uint32), np.searchsorted(begin, starts)


def _features(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each word in ``known`` (sorted); any other word shares one of FEATURES numbers after those."""
    spread = words * np.uint32(2654435761)
    feature = (spread >> np.uint32(18)).astype(np.int64) + len(known)
    # Most other words are told apart by a small table.
    listed = np.zeros(1 << 20, bool)
    listed[(known * np.uint32(2654435761)) >> np.uint32(12)] = True
    maybe = np.flatnonzero(listed[spread >> np.uint32(12)])
    if len(maybe):
        at = np.minimum(np.searchsorted(known, words[maybe]), len(known) - 1)
        same = known[at] == words[maybe]
        feature[maybe[same]] = at[same]
    return feature


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.unique(hashed_words(*arrays.text_bytes(part["text"]))[0]).astype(np.int64))], ["word"])


def _counter(known: np.ndarray) -> Callable:
    size = len(known) + FEATURES

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(size, np.int64), 0
        for part in arrays.slices(batches, "text"):
            words, bounds = hashed_words(*arrays.text_bytes(part["text"]))
            row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            seen = np.sort(row * size + _features(words, known))
            total += np.bincount(seen[np.diff(seen, prepend=-1) > 0] % size, minlength=size)
            rows += part.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, size)), pa.array(np.concatenate(([rows], total)))], ["feature", "n"])

    return count


def inverse_frequencies(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """Weight of every feature from the number of documents that have it, over all documents; last, that of a word in none."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_counter(known), "feature long, n long").groupBy(
        "feature").agg(F.sum("n").alias("n")).collect()  # one row for each feature
    n = np.zeros(len(known) + FEATURES + 1)
    for r in counted:
        n[r.feature + 1] = r.n
    return np.log((1 + n[0]) / (1 + np.append(n[1:], 0))).astype(np.float32)


def search_weights(rarity: np.ndarray, passages: list[np.ndarray]) -> np.ndarray:
    """``rarity`` without common words, but at least half of the different words of every passage weigh something.

    Where a passage has too few rare words, its rarest ones weigh half as much as
    a word that no document has, so the text around a copy cannot outweigh them.
    """
    weights = np.where(rarity[:-1] < COMMON, np.float32(0), rarity[:-1])
    for features in passages:
        own = np.unique(features)
        own = own[np.argsort(-rarity[own], kind="stable")][:-(-len(own) // 2)]
        if rarity[own[-1]] < COMMON:
            weights[own] = np.maximum(rarity[own], rarity[-1] / 2)
    return weights


def _gram(known: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> Callable:
    """Per task: its share of A'A times ``basis``, where A has a row for each passage."""
    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for part in arrays.slices(batches, "text"):
            words, bounds = hashed_words(*arrays.text_bytes(part["text"]))
            # All words of the passages are known.
            feature = _features(words, known)
            for low, high in zip(bounds[:-1], bounds[1:]):
                for at in range(low, high, PASSAGE):
                    f, n = np.unique(feature[at:min(at + PASSAGE, high)], return_counts=True)
                    a = weights[f] * n
                    a /= np.linalg.norm(a) + 1e-9
                    total[f] += np.outer(a, a @ basis[f])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    return multiply


def latent_space(passages: DataFrame, known: np.ndarray, weights: np.ndarray, rank: int = RANK, iterations: int = 2) -> np.ndarray:
    """An orthonormal basis (known words x ``rank``) of the leading singular vectors.

    ``passages`` is dealt over four tasks, each of which returns one matrix.
    """
    dealt = passages.select(F.col("text").cast("string")).repartition(4)
    basis = np.random.default_rng(3).standard_normal((max(len(known), rank), rank)).astype(np.float32)
    for _ in range(iterations):
        parts = dealt.mapInArrow(_gram(known, weights, basis), "part binary").toLocalIterator()
        total = sum((np.frombuffer(r.part, np.float32).reshape(basis.shape) for r in parts), np.zeros_like(basis))
        basis = np.linalg.qr(total + 1e-6 * basis)[0].astype(np.float32)
    return basis


def common_subsequence(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    row = full
    for word in other:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(one) - row.bit_count()


def item_passages(words: list[int]) -> list[list[int]]:
    """The words of an item in passages of nearly equal length; a short item is one."""
    n = 1 if len(words) <= WHOLE else -(-len(words) // PASSAGE)
    return [words[len(words) * k // n:len(words) * (k + 1) // n] for k in range(n)]


def _searcher(items: list[tuple[int, list[int]]], known: np.ndarray, rarity: np.ndarray, weights: np.ndarray,
              basis: np.ndarray, min_cosine: float, min_common: float) -> Callable:
    spread = basis[:len(known)] * weights[:len(known), None]
    passages = [(i, p) for i, (_, w) in enumerate(items) for p in item_passages(w)]
    n_passages = np.bincount([i for i, _ in passages])
    vectors = np.stack([spread[np.searchsorted(known, w)].sum(axis=0) for _, w in passages])
    asked = weights > 0
    asked[len(known):] = False
    # An exact copy has a cosine of 1, also where the latent space holds little of the passage.
    whole = np.array([np.linalg.norm(weights[f] * n) for f, n in (
        np.unique(np.searchsorted(known, p), return_counts=True) for _, p in passages)], np.float32)
    vectors *= (whole / (np.square(vectors).sum(axis=1) + 1e-9))[:, None]
    kind = np.array([min(range(len(WINDOWS)), key=lambda k: abs(WINDOWS[k] * STEP - len(w))) for _, w in passages])
    telling = [set(sorted(set(w), key=lambda x: (-rarity[np.searchsorted(known, x)], x))[:5]) for _, w in passages]
    n_telling = np.bincount([i for i, _ in passages], [len(t) for t in telling])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            words, bounds = hashed_words(*arrays.text_bytes(part["text"]))
            if not len(words):
                continue
            feature = _features(words, known)
            # Steps start anew in every text, so none crosses into the next one.
            n_steps = -(-np.diff(bounds) // STEP)
            row = np.repeat(np.arange(part.num_rows), n_steps)
            begin = bounds[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(n_steps) - n_steps, n_steps))
            best: dict[tuple[int, int], tuple] = {}
            for low in range(0, len(row), 4000):
                high = min(low + 4000 + max(WINDOWS), len(row))
                end = begin[high] if high < len(row) else len(words)
                # Only words that the benchmark has reach into its latent space.
                held = np.flatnonzero(asked[feature[begin[low]:end]])
                step = np.searchsorted(begin[low:high], held + begin[low], side="right") - 1
                first = np.flatnonzero(np.diff(step, prepend=-1))
                steps = np.zeros((high - low, basis.shape[1]), np.float32)
                if len(first):
                    steps[step[first]] = np.add.reduceat(spread[feature[held + begin[low]]], first, axis=0)
                total = np.concatenate((np.zeros((1, basis.shape[1]), np.float32), np.cumsum(steps, axis=0)))
                energy = np.add.reduceat(weights[feature[begin[low]:end]] ** 2, begin[low:high] - begin[low])
                energy = np.concatenate(([0], np.cumsum(energy, dtype=np.float64)))
                for k, size in enumerate(WINDOWS):
                    of_kind = np.flatnonzero(kind == k)
                    at = np.arange(0, high - low, 1 if size == 2 else 2)
                    last = np.minimum(at + size, np.searchsorted(row[low:high], row[low + at], side="right"))
                    window = total[last] - total[at]
                    length = np.sqrt(energy[last] - energy[at] + 1e-9).astype(np.float32)
                    cosine = (window @ vectors[of_kind].T) / length[:, None]
                    for w, i in zip(*np.nonzero(cosine >= min_cosine)):
                        passage, text = int(of_kind[i]), int(row[low + at[w]])
                        start = begin[low + at[w]]
                        near = words[max(bounds[text], start - 2 * STEP):min(bounds[text + 1], start + (size + 3) * STEP)].tolist()
                        told = len(telling[passage].intersection(near))
                        # A passage of a longer item may lack them when the others make up for it.
                        if n_passages[passages[passage][0]] == 1 and told / len(telling[passage]) < 0.6:
                            continue
                        common = common_subsequence(passages[passage][1], near)
                        if common > best.get((text, passage), (0,))[0]:
                            best[text, passage] = (common, told, float(cosine[w, i]))
            shares: dict[tuple[int, int], tuple] = {}
            for (text, passage), (common, told, close) in best.items():
                key = text, passages[passage][0]
                before = shares.get(key, (0, 0, 0.0))
                shares[key] = (before[0] + common, before[1] + told, max(before[2], close))
            found = {(t, i): (close, common / len(items[i][1]), float(told / n_telling[i]))
                     for (t, i), (common, told, close) in shares.items()
                     if common / len(items[i][1]) >= min_common and told / n_telling[i] >= 0.6}
            if found:
                ids = part["doc_id"].to_pylist()
                rows = [(ids[t], items[i][0], *f) for (t, i), f in found.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if k < 2 else pa.float64()) for k, c in enumerate(zip(*rows))],
                    ["doc_id", "item_id", "cosine", "common_share", "answer_share"])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_cosine: float = 0.35, min_common: float = 0.6) -> DataFrame:
    """One row per document and benchmark item that it contains, exactly or reworded.

    A long item is searched for passage by passage, and counts by the share of
    all its words that was found. The benchmark is searched for in passes of about
    ``PASSAGES_PER_PASS`` passages, each with a latent space of its own. Items and texts without words match
    nothing; an empty benchmark gives no rows.
    """
    # Letters beyond ASCII have a lower case too.
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    questions = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).filter("length(text) > 0")
    n_words = F.size(F.split("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    n_passages = questions.agg(F.sum(F.when(n_words <= WHOLE, 1).otherwise(F.ceil(n_words / PASSAGE)))).first()[0] or 0
    passes = -(-n_passages // PASSAGES_PER_PASS)
    leaks = texts.sparkSession.createDataFrame([], LEAKS)
    if passes:
        every = np.sort(np.array([r.word for r in questions.select("text").mapInArrow(
            _distinct_words, "word long").distinct().collect()], np.uint32))
        rarity = inverse_frequencies(texts, every)
    for k in range(passes):
        asked = questions.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        rows = asked.collect()
        words, bounds = hashed_words(*arrays.text_bytes(pa.array([r.text for r in rows], pa.string())))
        listed = [(r.item_id, words[a:b].tolist()) for r, a, b in zip(rows, bounds[:-1], bounds[1:]) if b > a]
        if listed:
            known = np.unique(words)
            own = np.concatenate((rarity[np.searchsorted(every, known)], rarity[len(every):]))
            parts = [np.searchsorted(known, p) for _, w in listed for p in item_passages(w)]
            weights = search_weights(own, parts)
            # An item stays in one pass, so a very long one needs more dimensions.
            basis = latent_space(asked, known, weights, max(RANK, len(parts) // 3))
            leaks = leaks.unionByName(texts.mapInArrow(
                _searcher(listed, known, own, weights, basis, min_cosine, min_common), LEAKS))
    return leaks


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
