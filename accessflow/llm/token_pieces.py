"""Texts as token ids, cut into pieces that fit a training sequence.

Most words of a corpus repeat, so a task encodes every spelling of a slice of
texts once and copies its ids to all places. Texts may be cut before a single
space that a plain character follows: byte-level tokenizers start a new token
there in any case, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import json
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm import arrays

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
# How byte-level BPE vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that may follow a cut: printable ASCII but the space, and the first bytes of
# two-byte letters, none of which is white space.
_PLAIN = np.zeros(256, bool)
_PLAIN[0x21:0x7F] = True
_PLAIN[0xC3:0xE0] = True


def added_tokens(path: str) -> dict[str, int]:
    """Strings that a tokenizer's JSON file gives ids of their own wherever a text has them."""
    with open(path, encoding="utf-8") as source:
        return {token["content"]: token["id"] for token in json.load(source)["added_tokens"]}


class _Encoder:
    """A byte-level BPE vocabulary from a file of ranks, with added tokens (without spaces)."""

    def __init__(self, path: str, added: tuple[tuple[str, int], ...]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))
        self.sizes = np.zeros(max([*ranks.values(), *(number for _, number in added)]) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        for token, number in added:
            self.sizes[number] = len(token.encode())

    def spellings(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all values, and where in them each value's ids begin and how many there are."""
        data, starts = arrays.text_bytes(values)
        padded = np.append(data, [0, 0])
        joined = (padded[starts[:-1]] == 0x20) & _PLAIN[padded[starts[:-1] + 1]]
        # Values that start at a cut keep their ids when they stand behind one another.
        ids = self.encoding.encode_to_numpy(
            data[np.repeat(joined, np.diff(starts))].tobytes().decode("utf-8"), allowed_special="all")
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(np.diff(starts)[joined])) + 1
        single = [self.encoding.encode(v.decode("utf-8"), allowed_special="all") for v in values.filter(pa.array(~joined)).to_pylist()]
        begin, size = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
        size[joined] = np.diff(ends, prepend=0)
        begin[joined] = ends - size[joined]
        size[~joined] = [len(x) for x in single]
        begin[~joined] = len(ids) + np.cumsum(size[~joined]) - size[~joined]
        return np.concatenate([ids, *(np.array(x, np.uint32) for x in single)]), np.stack((begin, size))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by a 0, and where each text's ids start."""
        if not len(data):
            return np.zeros(len(starts) - 1, np.uint32), np.arange(len(starts))
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & _PLAIN[data[1:]]
        cut[starts] = True
        edges = np.flatnonzero(cut)
        number, values = arrays.codes(arrays.binary_array(data, edges))
        known, (begin, size) = self.spellings(values)
        sizes = size[number]
        before = np.concatenate(([0], np.cumsum(sizes)))
        # A text's closing 0 shifts everything behind it by one.
        text_starts = before[np.searchsorted(edges, starts)] + np.arange(len(starts))
        source = np.repeat(begin[number] - before[:-1], sizes) + np.arange(before[-1])
        out = np.zeros(int(before[-1]) + len(starts) - 1, np.uint32)
        filled = np.ones(len(out), bool)
        filled[text_starts[1:] - 1] = False
        out[filled] = known[source]
        return out, text_starts


@functools.lru_cache(maxsize=1)
def _encoder(path: str, added: tuple[tuple[str, int], ...]) -> _Encoder:
    return _Encoder(path, added)


def _cutter(ranks_path: str, added: dict[str, int], limit: int, with_ids: bool) -> Callable:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_path, tuple(added.items()))
        for part in arrays.slices(batches, "text", 2 * arrays.SLICE_BYTES):
            ids, starts = encoder.encode(*arrays.text_bytes(part["text"]))
            total = np.diff(starts)
            pieces = -(-total // limit)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = total[row] - limit * (pieces[row] - 1 - piece)
            start = np.maximum(0, end - limit)
            raw = memoryview(ids.astype("<u4").tobytes())
            cuts = [raw[4 * a:4 * b] for a, b in zip((starts[row] + start).tolist(), (starts[row] + end).tolist())]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(end - start), pa.array([zlib.crc32(c) for c in cuts], pa.int64()),
                pa.array([bytes(c) for c in cuts] if with_ids else [None] * len(cuts), pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return cut


def token_pieces(docs: DataFrame, ranks_path: str, limit: int = 2048, with_ids: bool = False,
                 added: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of at most ``limit`` tokens; the ids of a text end with a 0.

    Only longer texts are cut, so that all pieces but the first are full. A
    NULL or empty text is a piece of one token. ``ids`` holds the piece's ids
    (little-endian, 32 bits each) when asked for, else NULL. ``ranks_path``
    is a tiktoken file of ranks, at the same path on every machine. ``added``
    has the vocabulary's ``added_tokens``; without it their strings are ordinary text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_cutter(ranks_path, added or {}, limit, with_ids), PIECES)
