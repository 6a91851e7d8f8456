"""Removes every stretch of bytes that the corpus has twice: exact, by suffix arrays.

A string of ``length`` bytes (a window) is repeated when it starts at two
places, in one text or in two. To find repeated windows without sorting every
suffix of the corpus together, each window is filed under its anchor: the
128-byte string inside it with the smallest hash. Equal windows have equal
anchors. Neighbouring windows with one anchor make a segment.

* Segments that occur twice as a whole are repeated in full.
* Different segments with one anchor are dealt to shards by anchor. Each shard
  builds its suffix array by induced sorting, and the common prefixes of
  neighbouring suffixes tell which windows are repeated.
* Where one anchor has too many different segments for a shard, their windows are
  filed again under anchors of twice the length, up to the window itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import arrays
from accessflow.llm.suffix_order import repeated_starts
from accessflow.llm.tables import read_corpus, stored

ANCHOR = 128
SHARD_BYTES = 4 << 20
# An anchor with more bytes than this part of a shard is filed again.
ANCHORS_PER_SHARD = 4

_BYTE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)


def _anchor_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every place on, built from halves, which may overlap in the end."""
    value, size = _BYTE[data], 1
    while size < length:
        step = min(size, length - size)
        value = value[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (value[step:] ^ (value[step:] >> np.uint64(29)))
        size += step
    return arrays.mix(value)


def _segmenter(length: int, anchor_length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    places = length - anchor_length + 1

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrays.slices(batches, "text", 1 << 20):
            data, starts = arrays.text_bytes(part["text"])
            if len(data) < length:
                continue
            hashes = _anchor_hashes(data, anchor_length)
            # The smallest hash of every window, with its place in the lower half.
            low = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
            size = 1
            while 2 * size <= places:
                low = np.minimum(low[:-size], low[size:])
                size *= 2
            low = np.minimum(low[:len(low) - (places - size)], low[places - size:])
            anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
            row = np.repeat(np.arange(part.num_rows), np.diff(starts))[:len(anchor)]
            inside = np.arange(len(anchor)) + length <= starts[row + 1]
            change = np.ones(len(anchor), bool)
            change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            begin = np.flatnonzero(change & inside)
            stop = np.flatnonzero(np.append(change[1:], True) & inside | inside & ~np.append(inside[1:], False)) + length
            raw = memoryview(data)
            text = row[begin]
            shift = part["base"].to_numpy()[text] - starts[text]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[anchor[begin]].view(np.int64)),
                pa.array(np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begin.tolist(), stop.tolist())),
                                     np.uint64, len(begin)).view(np.int64)),
                part["key"].take(pa.array(text)), pa.array(begin + shift), pa.array(stop + shift),
            ], ["anchor", "segment", "key", "low", "high"])

    return cut


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every listed segment of a text."""
    for part in arrays.slices(batches, "text", 1 << 20):
        for key, text, found in zip(part["key"].to_pylist(), part["text"], part["found"].to_pylist()):
            raw = text.as_buffer()
            rows = [(f["anchor"], f["n"], key, f["low"], raw[f["low"]:f["high"]].to_pybytes()) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(c, pa.binary() if k == 4 else pa.int64()) for k, c in enumerate(zip(*rows))],
                ["anchor", "n", "key", "low", "bytes"])


def _sorter(length: int) -> Callable[[pa.Table], pa.Table]:
    def sort(table: pa.Table) -> pa.Table:
        pieces = table["bytes"].to_pylist()
        starts = np.flatnonzero(repeated_starts(pieces, length))
        begin = np.concatenate(([0], np.cumsum([len(p) + 1 for p in pieces])))
        piece = np.searchsorted(begin, starts, side="right") - 1
        # Neighbouring starts make one stretch.
        first = np.ones(len(starts), bool)
        first[1:] = (np.diff(starts) != 1) | (np.diff(piece) != 0)
        last = np.append(first[1:], True)[:len(starts)]
        at = piece[first]
        low = table["low"].to_numpy()[at] - begin[at]
        return pa.table({"key": table["key"].to_numpy()[at], "low": starts[first] + low, "high": starts[last] + low + length})

    return sort


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        kept, removed, spans = [], [], []
        for text, found in zip(part["text"], part["spans"].to_pylist()):
            raw, at, out, n = text.as_buffer(), 0, [], 0
            for span in sorted((s["low"], s["high"]) for s in found or ()):
                if span[0] > at or not n:
                    n += 1
                    out.append(raw[at:span[0]].to_pybytes())
                at = max(at, span[1])
            out.append(raw[at:].to_pybytes())
            kept.append(b"".join(out))
            spans.append(n)
            removed.append(len(raw) - len(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def _segment_bytes(texts: DataFrame, listed: DataFrame) -> DataFrame:
    found = listed.groupBy("key").agg(F.collect_list(F.struct("anchor", "n", "low", "high")).alias("found"))
    return texts.select("key", "text").join(found, "key").mapInArrow(
        _pieces, "anchor long, n long, key long, low long, bytes binary")


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, kept (the bytes left), n_removed and n_spans (removed stretches) of every row.

    All copies of a repeated stretch go, the first one too. Strings are judged
    on the texts as given. A NULL text is empty; rows that repeat a doc_id and
    text are copies of each other. ``length`` is at least 136.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    source = texts.filter(F.octet_length("text") >= length).select("key", F.lit(0).cast("long").alias("base"), "text")
    stretches, anchor_length = None, ANCHOR
    while source is not None:
        segments = stored(
            source.mapInArrow(_segmenter(length, anchor_length), "anchor long, segment long, key long, low long, high long"),
            "segments")
        kinds = stored(
            segments.groupBy("anchor", "segment").agg(
                F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "low", "high")).alias("at")), "segment-kinds")
        whole = segments.join(kinds.filter("n > 1").select("anchor", "segment"), ["anchor", "segment"]).select("key", "low", "high")
        # Anchors with different segments, one of which at least is not repeated as a whole.
        size = F.sum(F.col("at.high") - F.col("at.low"))
        mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"), size.alias("size")).filter(
            "kinds > 1 and least = 1").select(
            "anchor", ((F.col("size") > SHARD_BYTES // ANCHORS_PER_SHARD) & F.lit(anchor_length < length)).alias("heavy"))
        listed = stored(kinds.join(mixed, "anchor").select("anchor", "n", "heavy", "at.*"), "mixed-segments")
        sizes = {r.heavy: r.size for r in listed.groupBy("heavy").agg(F.sum(F.col("high") - F.col("low")).alias("size")).collect()}
        # Half full on average, so that the fullest shard has room.
        shards = max(1, 2 * sizes.get(False, 0) // SHARD_BYTES)
        partly = _segment_bytes(texts, listed.filter("not heavy")).groupBy(
            F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(_sorter(length), "key long, low long, high long")
        found = whole.unionByName(partly)
        stretches = found if stretches is None else stretches.unionByName(found)
        source = _segment_bytes(texts, listed.filter("heavy")).select(
            "key", F.col("low").alias("base"), F.col("bytes").alias("text")) if True in sizes else None
        anchor_length = min(2 * anchor_length, length)
    spans = stored(stretches, "repeated-stretches").groupBy("key").agg(
        F.collect_list(F.struct("low", "high")).alias("spans"))
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, kept binary, n_removed long, n_spans long")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings.

    ``text`` is the remaining text, in which a character that was cut apart is
    replaced; the digest is over the remaining bytes.
    """
    return remove_repeated_bytes(read_corpus(spark, root, "documents")).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
