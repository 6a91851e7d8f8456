"""Token counts of whole texts, for a SentencePiece vocabulary.

Tasks encode a few megabytes of text at a time and return lengths only. A text
is split before a single space that follows a word and that a word follows:
no piece of the vocabulary goes on behind such a space, and the encoder puts
the space's mark before every part by itself, so the parts have as many tokens
as the whole text. Most parts of a corpus repeat; each is encoded once a slice.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from accessflow.llm import arrays
from accessflow.llm.tables import read_corpus

# The last byte of U+2581, which stands for a space in the vocabulary.
_MARK_END = 0x81
# Ids are freed again after so many parts; only their number is kept.
_ENCODED_AT_ONCE = 1000


@functools.lru_cache(maxsize=1)
def _model(path: str) -> SentencePieceProcessor:
    model = SentencePieceProcessor(model_file=path)
    mark = "▁"
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(mark in piece.lstrip(mark) for piece in pieces):
        raise ValueError(f"{path}: pieces that span words can't be counted word by word")
    return model


def _safe_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per byte: whether it is a space at which its text may be split."""
    cut = np.zeros(len(data), bool)
    plain = ~arrays.IS_SPACE[data]
    cut[1:-1] = (data[1:-1] == 0x20) & plain[:-2] & (data[:-2] != _MARK_END) & plain[2:]
    # A text's first or last byte has no neighbour in its own text.
    edges = np.concatenate((starts[:-1], starts[1:] - 1))
    cut[edges[(edges >= 0) & (edges < len(data))]] = False
    return cut


def count_slice(model: SentencePieceProcessor, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Tokens of every text of a slice."""
    if not len(data):
        return np.zeros(len(starts) - 1, np.int64)
    cut = _safe_cuts(data, starts)
    removed = np.concatenate(([0], np.cumsum(cut, dtype=np.int64)))
    # Parts begin with their texts and behind every cut; the cut spaces themselves go.
    texts = starts - removed[starts]
    edges = np.sort(np.concatenate((texts, np.flatnonzero(cut) - removed[:-1][cut])))
    number, parts = arrays.codes(arrays.binary_array(data[~cut], edges))
    strings = parts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    sizes = np.fromiter(
        (len(ids) for first in range(0, len(strings), _ENCODED_AT_ONCE)
         for ids in model.encode(strings[first:first + _ENCODED_AT_ONCE], num_threads=1)), np.int64, len(strings))
    return arrays.sums(sizes[number], np.searchsorted(edges, texts))


def _counter(model_path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for part in arrays.slices(batches, "text"):
            data, starts = arrays.text_bytes(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(starts)), pa.array(count_slice(model, data, starts))],
                ["doc_id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    Begin, end and other added tokens don't count; their strings in a text are
    ordinary text. A NULL text is empty and has none. One row comes back for
    each row of ``docs``, repeated ones too; other columns are not carried.
    ``model_path`` must be the same file on every machine.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = texts.mapInArrow(_counter(model_path), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the folder of tokenizers defaults to TOKENIZER_DIR."""
    model_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_corpus(spark, root, "documents"), model_path)
