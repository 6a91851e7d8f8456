"""Stretches of words that repeat with a fixed period, and texts with them collapsed.

Word by word, every useful earlier occurrence of the word sets or continues a
diagonal: a lag at which the words have matched so far. A diagonal that a word
does not continue has ended, and gives a run at once if it was long enough.

An occurrence is useful only if the words before it match too, since a run's
second and third periods repeat what stands a period earlier. So occurrences
are looked up for windows of 16, 32, 64 ... words: the nearest earlier copy of a
window that is at least a period long lies exactly one period back. Few words
of ordinary text have any, and a word has at most one for each window length,
also in texts of one repeated word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm import arrays

RUNS = "array<struct<start:long,length:long,period:long>>"


def _repeats(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows that end at the words ``at``: a number shared by equal ones (0: no
    other is equal), and how far back the nearest earlier equal one ends (0: none)."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    numbers, lags = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    numbers[order] = np.cumsum(~same[:-1]) * (same[:-1] | same[1:])
    lags[order] = np.diff(at[order], prepend=0) * same[:-1]
    return numbers, lags


def _occurrences(words: arrays.Words, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Words, the lags of their useful earlier occurrences, and the words known to match there."""
    place = np.arange(len(words.ids)) - words.bounds[words.row]
    at = np.arange(len(words.ids))
    keys = words.row * (len(words.spellings) + 1) + words.ids
    window = 1
    while len(at):
        numbers, lags = _repeats(keys, at)
        if window >= shortest:
            # Shorter periods have been found with shorter windows.
            useful = (lags > (window // 2 if window > shortest else 0)) & (lags <= window)
            yield at[useful], lags[useful], window
        named = np.zeros(len(words.ids), np.int64)
        named[at] = numbers
        at = at[(numbers > 0) & (place[at] >= 2 * window - 1)]
        at = at[named[at - window] > 0]
        keys = named[at - window] * (len(words.ids) + 1) + named[at]
        window *= 2


def word_runs(words: arrays.Words, min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """First word, length and smallest period of every run in a slice of texts, in the order they end."""
    # A run matches itself one period back over at least this many words.
    overlap = -(-min_length * (min_periods - 1) // min_periods)
    found = list(_occurrences(words, 1 << (overlap.bit_length() - 1)))
    if not found:
        return []
    at, lags = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    known = np.repeat([f[2] for f in found], [len(f[0]) for f in found])
    order = np.argsort(at, kind="stable")

    runs = []

    def end(diagonals: dict[int, int], last: int) -> None:
        for lag, matched in diagonals.items():
            if matched + lag >= max(min_length, min_periods * lag):
                runs.append((last - matched - lag + 1, matched + lag, lag))

    active: dict[int, int] = {}      # lag: words matched up to the last one
    following: dict[int, int] = {}   # the same with the present word
    word = -1
    for i, lag, window in zip(at[order].tolist(), lags[order].tolist(), known[order].tolist()):
        if i != word:
            end(active, word - 1)
            active, following = following, {}
            if i != word + 1:
                end(active, word)
                active = {}
            word = i
        following[lag] = active.pop(lag, window - 1) + 1
    end(active, word - 1)
    end(following, word)
    return runs


def _collapse(data: np.ndarray, words: arrays.Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the slice, and which of them give the kept words joined by one space."""
    begins = np.zeros(len(data), np.int64)
    begins[words.position] = 1
    stays = ~arrays.IS_SPACE[data]
    stays[stays] = kept[np.cumsum(begins)[stays] - 1]
    before = np.concatenate(([0], np.cumsum(kept)))
    joined = kept & (before[:-1] > before[words.bounds[words.row]])
    data = data.copy()
    data[words.position[joined] - 1] = 0x20
    stays[words.position[joined] - 1] = True
    return data, stays


def _collapser(min_length: int, min_periods: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            data, starts = arrays.text_bytes(part["text"])
            words = arrays.split_words(data, starts)
            runs: list[list[dict[str, int]]] = [[] for _ in range(part.num_rows)]
            cover = np.zeros(len(words.ids) + 1, np.int64)
            for first, length, period in sorted(word_runs(words, min_length, min_periods)):
                row = int(words.row[first])
                runs[row].append({"start": first - int(words.bounds[row]), "length": length, "period": period})
                cover[first + period] += 1
                cover[first + length] -= 1
            data, stays = _collapse(data, words, np.cumsum(cover)[:-1] == 0)
            left = np.concatenate(([0], np.cumsum(stays, dtype=np.int64)))[starts]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], arrays.binary_array(data[stays], left).cast(pa.large_string()).cast(pa.string()),
                pa.array(runs, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
            ], ["doc_id", "text", "runs"])

    return collapse


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """Every text with each run cut to its first period, and the runs it had.

    A run is a stretch of at least ``min_length`` words and ``min_periods``
    (3 or more) of its smallest period that no neighbouring word continues.
    ``runs`` lists first word (from 0), length and period by start, then period;
    overlapping runs all count. ``text`` has the remaining words with one space
    between them. A NULL or empty text gives an empty one without runs. Each
    row is judged on its own, repeated ones too; other columns are not carried.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_collapser(min_length, min_periods), f"doc_id long, text string, runs {RUNS}")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse_runs``: number of runs, the strongest one, and digests.

    The strongest run has the most periods; of equal ones the first, then that
    with the shorter period. ``runs_sha256`` is over a line ``start,length,period``
    for each run, ``collapsed_sha256`` over the remaining text.
    """
    strongest = F.expr("""
        aggregate(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))""")
    lines = F.expr(r"array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return collapsed.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
