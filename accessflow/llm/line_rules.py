"""Line-first cleaning: remove failing lines, then reject texts that lose too much.

Each line is judged on its own by rules on punctuation, navigation and
boilerplate. A text keeps its passing lines; it is rejected when the failing
ones hold more than ``max_removed`` of its word characters, or when the whole
text fails the base rules (too short, or mostly repeated phrases).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import arrays
from accessflow.llm.tables import read_corpus

# Phrases that mark a line as page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under",
    "log in", "privacy policy", "released under", "sign up", "subscribe to", "terms of service", "terms of use",
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT = ("doc_id long, text string, " + ", ".join(f"{c} long" for c in COUNTS)
          + ", removed_chars long, base_failed boolean, kept boolean")

_SYMBOLS = arrays.byte_table("#*$%&|<>")
_MARKS = arrays.byte_table("#*$%&<>!{}[]\\^~=")
_CAPITALS = arrays.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = arrays.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_BAR = arrays.byte_table("|>")


def _repeated_words(words: arrays.Words) -> np.ndarray:
    """Per word: whether it lies in a 3-word window that its text has twice or more."""
    covered = np.zeros(len(words.ids), bool)
    keys, at = arrays.shingles(arrays.mix(words.ids + 1), words.row, 3)
    if len(at):
        number, _ = arrays.codes(pa.array(arrays.mix(keys + words.row[at].astype(np.uint64))))
        at = at[np.bincount(number)[number] > 1]
        for k in range(3):
            covered[at + k] = True
    return covered


def _cleaner(max_removed: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text"):
            data, starts = arrays.text_bytes(part["text"])
            words = arrays.split_words(data, starts)
            n_words = np.diff(words.bounds)
            chars = ~arrays.IS_SPACE[data] & ((data & 0xC0) != 0x80)
            repeats = arrays.sums(_repeated_words(words), words.bounds)

            # Lines: from a text's start or behind a line feed, up to and with the next one.
            begin = np.unique(np.concatenate((starts[:-1], np.flatnonzero(data == 10) + 1)))
            begin = begin[begin < len(data)]
            line = np.append(begin, len(data))
            text_of = np.searchsorted(starts, begin, side="right") - 1
            first_word = np.searchsorted(words.position, line)
            in_line = np.maximum(1, np.diff(first_word))
            filled = np.diff(first_word) > 0
            ends = line[1:] - (data[line[1:] - 1] == 10) if len(begin) else line[1:]
            number, spelling = _line_numbers(data, begin, ends)
            _, once = np.unique(text_of * (len(begin) + 1) + number, return_index=True)
            repeated = filled.copy()
            repeated[once] = False

            same = np.zeros(len(words.ids), bool)
            same[1:] = words.ids[1:] == words.ids[:-1]
            punctuation = arrays.sums(_MARKS[data], line) >= 0.3 * in_line
            navigation = (arrays.sums(_BAR[data], line) >= 0.25 * in_line)
            shouting = arrays.sums(_CAPITALS[data], line) > 0.6 * np.maximum(8, arrays.sums(_LETTERS[data], line))
            stuttering = (arrays.sums(same, first_word) > 0.5 * in_line) & (in_line > 3)
            furniture = pc.match_substring_regex(
                spelling, "(?i)" + "|".join(BOILERPLATE)).to_numpy(zero_copy_only=False)[number] & (in_line < 15)
            fails = filled & (punctuation | navigation | shouting | stuttering | furniture | (repeated & (in_line > 3)))

            line_chars = arrays.sums(chars, line)
            lines_of = np.searchsorted(begin, starts)
            word_chars = arrays.sums(chars, starts)
            removed = arrays.sums(np.where(fails, line_chars, 0), lines_of)
            stays = np.repeat(~fails, np.diff(line))
            left = np.concatenate(([0], np.cumsum(stays, dtype=np.int64)))[starts]
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], arrays.binary_array(data[stays], left).cast(pa.large_string()).cast(pa.string()),
                *(pa.array(np.asarray(c, np.int64)) for c in (
                    n_words, word_chars, arrays.sums(_SYMBOLS[data], starts),
                    arrays.sums(repeated, lines_of), repeats, removed)),
                pa.array(failed), pa.array(~failed & (removed <= max_removed * word_chars)),
            ], ["doc_id", "text", *COUNTS, "removed_chars", "base_failed", "kept"])

    return clean


def _line_numbers(data: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Equal lines get equal numbers; their line feeds do not count."""
    inside = np.ones(len(data), bool)
    inside[np.flatnonzero(data == 10)] = False
    lengths = ends - begin
    number, spelling = arrays.codes(arrays.binary_array(data[inside], np.concatenate(([0], np.cumsum(lengths)))))
    return number, spelling.cast(pa.large_string())


def clean_lines(docs: DataFrame, max_removed: float = 0.3) -> DataFrame:
    """One row per document: its cleaned text, counts over the whole text, and the verdict.

    A NULL or empty text has no words, so it fails the base rules. Repeated
    rows are judged alike; other columns are not carried.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_cleaner(max_removed), OUTPUT)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document of the corpus."""
    return clean_lines(read_corpus(spark, root, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept")
