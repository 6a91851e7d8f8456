"""Near-duplicate groups: all texts linked by a Jaccard similarity of 3/4 or more.

A text is the set of its distinct 5-word shingles, as 64-bit hashes. Links are
found exactly, by the pigeonhole principle over a partition of the universe:

1. Equal sets become one class. A set can have no link when more than a quarter
   of it, seen in one zone of the hash universe, occurs in no other set; most
   texts of a corpus leave here.
2. The rest are split by size bands. Each band cuts the universe into segments,
   so few that sets within the similarity must agree in one segment up to one
   shingle. Every segment's subset is indexed with its one-deletion
   neighbourhood. A set asks only for as many segments as the bound needs, those
   with the largest subsets first, because few other sets share those.
3. Sets that meet in an entry that one of them asks for may be linked. A short
   parity sketch of each set gives a lower bound of their difference, and most
   pairs end there. Every set is compared with a few that it meets first; only
   pairs that these links leave in different groups are looked at after that, so
   that a large group of near copies costs about as much as its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.llm import arrays
from accessflow.llm.components import connected_components
from accessflow.llm.tables import read_corpus, stored

# Share of the hash universe in which unshared shingles are counted; over a quarter.
ZONE = 0.34
# Segments per shingle of a band's smallest set, cheapest first.
SHARES = (0.26, 0.3, 0.34, 0.4, 0.5, 0.7, 1.0, 2.0, 5.0, 20.0, 1000.0)
# Pairs of one set that are compared in one task.
STAR = 4096
# Sets with which each set is compared first.
HEADS = 3
# Roles in an index entry, as bits. Two sets meet there if they share no bit: one of
# them asks for the segment, and one has the whole subset, not all but one of it.
SILENT, PARTIAL = 2, 1
# Words of 64 bits in the table that screens texts before a join; it bounds what is broadcast.
MARKS = 1 << 18


def _distinct_shingles(part: pa.RecordBatch, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts, one after the other, and where each text's start."""
    words = arrays.split_words(*arrays.text_bytes(part["text"]), lower=True)
    hashes = words.hashes()
    found, at = arrays.shingles(hashes, words.row, size)
    n_words = np.diff(words.bounds)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        longer = n_words[short] > k
        whole[longer] = arrays.mix(whole[longer] + hashes[words.bounds[short[longer]] + k] + np.uint64(1))
    row = np.concatenate((words.row[at], short))
    found = np.concatenate((found, whole))
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return found[fresh], np.searchsorted(row[fresh], np.arange(part.num_rows + 1))


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        found, starts = _distinct_shingles(part)
        total = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(arrays.mix(found + np.uint64(salt)))))
                 for salt in (1, 2)]
        keys = [arrays.mix(t[starts[1:]] - t[starts[:-1]]) for t in total]
        inside = found < np.uint64(int(ZONE * 2**64))
        zone = np.concatenate(([0], np.cumsum(inside)))[starts]
        yield pa.RecordBatch.from_arrays([
            part["doc_id"], pa.array(np.diff(starts)), *(pa.array(k.view(np.int64)) for k in keys),
            _lists(found[inside], zone)], ["doc_id", "n", "key", "key2", "zone"])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles that fall on each of two to four bits per shingle, 256 bits at least.

    Two sketches differ in at most as many bits as their sets do in shingles.
    """
    size = max(256, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(sketches: np.ndarray, words: int) -> np.ndarray:
    """Sketches, one a row, on fewer bits; each bit stays a parity."""
    while sketches.shape[1] > words:
        half = sketches.shape[1] // 2
        sketches = sketches[:, :half] ^ sketches[:, half:]
    return sketches


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in arrays.slices(batches, "text"):
        found, starts = _distinct_shingles(part)
        sketches = [_sketch(found[low:high]) for low, high in zip(starts[:-1], starts[1:])]
        ends = np.cumsum([0, *map(len, sketches)])
        brief = np.concatenate([_folded(s[None], 4)[0] for s in sketches])
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(np.diff(starts)), _lists(brief, np.arange(0, len(brief) + 1, 4)),
             _lists(np.concatenate(sketches), ends), _lists(found, starts)],
            ["doc_id", "n", "brief", "sketch", "shingles"])


def _band(size: Column) -> Column:
    """Bands of sizes, each a third wider than the last, as powers of 4/3."""
    return F.floor(F.log(size.cast("double")) / F.log(F.lit(4 / 3)) + 1e-9).cast("int")


def _smallest(band: int) -> int:
    return max(1, int(np.ceil((4 / 3) ** band * (1 - 1e-7))))


def _most_differences(band: int) -> int:
    """Shingles by which two linked sets may differ when the smaller one is in ``band``."""
    smaller = _smallest(band + 1)
    return (smaller + 4 * smaller // 3) // 7


def _segments(shingles: np.ndarray, count: int) -> np.ndarray:
    return (arrays.mix(shingles) % np.uint64(count)).astype(np.int64)


def _fitting(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per band: the first of SHARES that satisfies the pigeonhole bound for all its sets here."""
    need: dict[int, int] = {}
    for batch in batches:
        for band, shingles in zip(batch["band"].to_pylist(), batch["shingles"]):
            values, at = shingles.values.to_numpy().view(np.uint64), need.get(band, 0)
            while np.minimum(2, np.bincount(_segments(values, _count(band, at)))).sum() <= _most_differences(band):
                at += 1
            need[band] = at
    yield pa.RecordBatch.from_arrays([pa.array(list(need), pa.int32()), pa.array(list(need.values()), pa.int32())],
                                     ["band", "share"])


def _count(band: int, share: int) -> int:
    return max(1, int(SHARES[share] * _smallest(band)))


def _indexer(segments: dict[int, int]) -> Callable:
    """Index entries of every set, in its own band and as the larger set of the band below."""
    def entries(values: np.ndarray, band: int, asking: bool) -> tuple[np.ndarray, np.ndarray]:
        segment = _segments(values, segments[band])
        order = np.argsort(segment, kind="stable")
        segment, mixed = segment[order], arrays.mix(values[order] + np.uint64(band))
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sizes = np.diff(np.append(first, len(segment)))
        asked = np.zeros(len(first), bool)
        if asking:
            # Two differences need a segment of two or more, a segment of one covers one.
            costly_last = np.argsort(-sizes, kind="stable")
            covered = np.cumsum(np.minimum(2, sizes[costly_last]))
            most = (len(values) + 4 * len(values) // 3) // 7
            asked[costly_last[:np.searchsorted(covered, most + 1) + 1]] = True
        whole = np.add.reduceat(mixed, first)
        tag = arrays.mix(segment.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(band))
        # A subset without one of its shingles; nothing is left of subsets of one.
        more = np.repeat(sizes, sizes) > 1
        without = (np.repeat(whole, sizes) - mixed)[more]
        role = np.where(asked, 0, SILENT)
        return (np.concatenate((whole ^ tag[first], without ^ tag[more])),
                np.concatenate((role, np.repeat(role, sizes)[more] | PARTIAL)))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, docs, held = [], [], 0
            for doc, band, shingles in zip(batch["doc_id"].to_pylist(), batch["band"].to_pylist(), batch["shingles"]):
                values = shingles.values.to_numpy().view(np.uint64)
                own = [entries(values, b, b == band) for b in (band, band - 1) if b in segments]
                found += own
                docs.append((doc, sum(len(keys) for keys, _ in own)))
                held += docs[-1][1]
                if held > 500_000:
                    yield _entry_batch(found, docs)
                    found, docs, held = [], [], 0
            if found:
                yield _entry_batch(found, docs)

    return index


def _entry_batch(found: list[tuple[np.ndarray, np.ndarray]], docs: list[tuple[int, int]]) -> pa.RecordBatch:
    ids, sizes = np.array(docs, np.int64).T
    keys, role = (np.concatenate(x) for x in zip(*found))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.repeat(ids, sizes)), pa.array(role.astype(np.int8))],
        ["entry", "doc_id", "role"])


def _whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 500_000) -> Iterator[pa.Table]:
    """Batches sorted by ``key``, put together so that rows with equal keys are never apart."""
    held, n, limit = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= limit:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last:
                yield table.slice(0, last)
            held, n = table.slice(last).to_batches(), n - last
            limit = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def _starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by entry and role: all sets of entries where two may meet.

    ``head`` is the first of them. Entries of the same sets are one
    ``company``, given once for each run of rows.
    """
    for table in _whole_groups(batches, "entry"):
        entry, doc, role = (table[c].to_numpy() for c in ("entry", "doc_id", "role"))
        first = _starts(entry)
        lead = np.repeat(role[first], np.diff(np.append(first, len(doc))))
        meets = (lead == 0) | ((lead == PARTIAL) & (role < (SILENT | PARTIAL)))
        entry, doc, role = entry[meets], doc[meets], role[meets]
        if not len(doc):
            continue
        first = _starts(entry)
        sizes = np.diff(np.append(first, len(doc)))
        company = arrays.mix(np.add.reduceat(arrays.mix(4 * doc.astype(np.uint64) + role.astype(np.uint64)), first))
        met = np.flatnonzero((sizes > 1) & (role[first] & role[first + sizes - 1] == 0))
        met = met[np.unique(company[met], return_index=True)[1]]
        first, sizes = first[met], sizes[met]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(company[met], sizes).view(np.int64)), pa.array(doc[at]), pa.array(role[at]),
             pa.array(np.repeat(doc[first], sizes))], ["company", "doc_id", "role", "head"])


def _near(left: pa.ListArray, right: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Which pairs of sketches leave a similarity of 3/4 possible; ``sizes`` are the sums of their sets' sizes."""
    widths = np.stack([np.diff(x.offsets.to_numpy()) for x in (left, right)])
    near = np.zeros(len(sizes), bool)
    for wide in np.unique(widths, axis=1).T:
        at = np.flatnonzero((widths == wide[:, None]).all(axis=0))
        a, b = (_folded(x.take(pa.array(at)).flatten().to_numpy().view(np.uint64).reshape(len(at), -1), wide.min())
                for x in (left, right))
        # Linked sets differ in a seventh of their sizes' sum at most.
        near[at] = 7 * np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64) <= sizes[at]
    return near


def _apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by company: pairs of different groups that meet and whose sketches are close."""
    for table in _whole_groups(batches, "company", 100_000):
        company, doc, role, group, n = (table[c].to_numpy() for c in ("company", "doc_id", "role", "group", "n"))
        # The same company may come from several tasks.
        fresh = np.append(True, (company[1:] != company[:-1]) | (doc[1:] != doc[:-1]) | (role[1:] != role[:-1]))
        company, doc, role, group, n = (x[fresh] for x in (company, doc, role, group, n))
        sketch, brief = (table[c].combine_chunks().filter(pa.array(fresh)) for c in ("sketch", "brief"))
        brief = brief.flatten().to_numpy().reshape(-1, 4).view(np.uint64)
        first = _starts(company)
        sizes = np.diff(np.append(first, len(doc)))
        # One of every such pair is outside the first one's group, to which most belong.
        outside = group != np.repeat(group[first], sizes)
        n_outside = np.add.reduceat(outside.astype(np.int64), first)
        outside, begin = np.flatnonzero(outside), np.cumsum(n_outside) - n_outside
        found, held, turn = [], 0, 0
        left = n_outside > 0
        while left.any():
            first, sizes, n_outside, begin = first[left], sizes[left], n_outside[left], begin[left]
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            one = np.repeat(outside[begin + turn], sizes)
            pair = (group[at] != group[one]) & (role[at] & role[one] == 0)
            at, one = at[pair], one[pair]
            differ = np.bitwise_count(brief[at] ^ brief[one]).sum(axis=1, dtype=np.int64)
            pair = 7 * np.maximum(differ, np.abs(n[at] - n[one])) <= n[at] + n[one]
            found.append(np.stack((at[pair], one[pair])))
            held += found[-1].shape[1]
            turn += 1
            left = n_outside > turn
            if held > 10_000 or not left.any():
                yield _near_pairs(np.concatenate(found, axis=1), doc, n, sketch)
                found, held = [], 0


def _near_pairs(rows: np.ndarray, doc: np.ndarray, n: np.ndarray, sketch: pa.ListArray) -> pa.RecordBatch:
    """Documents of the pairs of ``rows`` whose sketches are close, each pair once."""
    pairs = np.sort(doc[rows], axis=0)[::-1]
    pairs, once = np.unique(pairs, axis=1, return_index=True)
    near = np.zeros(len(once), bool)
    for low in range(0, len(once), 10_000):
        a, b = rows[:, once[low:low + 10_000]]
        near[low:low + 10_000] = _near(sketch.take(pa.array(a)), sketch.take(pa.array(b)), n[a] + n[b])
    return pa.RecordBatch.from_arrays([pa.array(x[near]) for x in pairs], ["a", "b"])


def _close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches leave a similarity of 3/4 possible."""
    for batch in batches:
        near = pa.array(_near(batch["sketch_a"], batch["sketch_b"], batch["n_a"].to_numpy() + batch["n_b"].to_numpy()))
        yield pa.RecordBatch.from_arrays([batch[c].filter(near) for c in ("a", "b")], ["a", "b"])


def _possible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that may be linked, by their sizes and sketches."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
            for x in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").filter("7 * abs(n_a - n_b) <= n_a + n_b").select(
        "a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_close, "a long, b long")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sets sorted by star, its hub first: the links between a hub and the others."""
    star, hubs = None, []
    for batch in batches:
        a, b = [], []
        for hub, part, other, doc, shingles in zip(
                *(batch[c].to_pylist() for c in ("hub", "part", "other", "doc_id")), batch["shingles"]):
            if star != (hub, part):
                star, hubs = (hub, part), []
            values = shingles.values.to_numpy()
            if not other:
                hubs.append(values.copy())
                continue
            for held in hubs:
                common = len(np.intersect1d(values, held, assume_unique=True))
                # Similarity of 75 % or more: 100 * common >= 75 * (a + b - common).
                if 175 * common >= 75 * (len(values) + len(held)):
                    a.append(doc)
                    b.append(hub)
                    break
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that are linked, by an exact comparison; ``pairs`` is stored.

    All pairs with the same b are a star: its set moves once for up to ``STAR`` of them.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / STAR).alias("parts"))
    stars = pairs.join(parts, "b").select("a", F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), "parts").alias("part"))
    placed = stars.select(F.col("a").alias("doc_id"), "hub", "part", F.lit(True).alias("other")).unionByName(
        stars.select(F.col("hub").alias("doc_id"), "hub", "part", F.lit(False).alias("other")).distinct())
    shingles = sets.select("doc_id", "shingles")
    return _likely(shingles, placed).join(placed, "doc_id").repartition("hub", "part").sortWithinPartitions(
        "hub", "part", "other").mapInArrow(_compare, "a long, b long")


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets of similarity 3/4 or more; ``sets`` is stored."""
    banded = sets.select("doc_id", "shingles", _band(F.col("n")).alias("band"))
    needed = banded.select("band", "shingles").mapInArrow(_fitting, "band int, share int").groupBy("band").agg(
        F.max("share").alias("share")).collect()  # one row for each band: some dozens
    segments = {r.band: _count(r.band, r.share) for r in needed}
    entries = banded.mapInArrow(_indexer(segments), "entry long, doc_id long, role byte")
    met = stored(entries.repartition("entry").sortWithinPartitions("entry", "role", "doc_id").mapInArrow(
        _meetings, "company long, doc_id long, role byte, head long"), "shingle-meetings")
    # A few comparisons for each set join most of a group of near copies.
    heads = met.filter("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct()
    first = stored(_possible(heads, sets).groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("b")).select(
        "a", F.explode(F.slice("b", 1, HEADS)).alias("b")), "shingle-heads")
    links = stored(_linked(first, sets), "shingle-links")
    groups = connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("joined"))
    grouped = met.join(groups, "doc_id", "left").select(
        "company", "doc_id", "role", F.coalesce("joined", "doc_id").alias("group"))
    # Sketches move only to companies of several groups.
    mixed = grouped.groupBy("company").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter(
        "low < high").select("company")
    apart = grouped.join(mixed, "company").join(sets.select("doc_id", "n", "brief", "sketch"), "doc_id").repartition(
        "company").sortWithinPartitions("company", "role", "doc_id").mapInArrow(_apart, "a long, b long").distinct()
    return links.unionByName(_linked(stored(apart, "shingle-pairs"), sets))


def _likely(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those that ``ids`` lacks, so that a join need not move them.

    Every id sets one bit of a table of fixed size. Texts that share a bit with
    an id stay, so an exact join must follow; beyond some ten million ids the
    table fills up and that join moves more texts.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARKS))
    marks = ids.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("marks"))
    return texts.withColumn("bit", bit).withColumn("word", F.expr("bit div 64")).join(F.broadcast(marks), "word").filter(
        "shiftrightunsigned(marks, cast(bit % 64 as int)) % 2 != 0").select(*texts.columns)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every row.

    Texts without a word, NULL ones too, have no shingles and no links. Rows
    that repeat a doc_id are texts of their own that share its component id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(
        texts.mapInArrow(_describe, "doc_id long, n long, key long, key2 long, zone array<long>"), "shingle-zones")
    filled = described.filter("n > 0 and doc_id is not null")
    classes = stored(filled.groupBy("key", "key2").agg(F.min("doc_id").alias("first"), F.max("n").alias("n")), "shingle-sets")
    unshared = (
        filled.select("key", F.explode("zone").alias("shingle"))
        .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("last")).filter("key = last")
        .groupBy("key").agg(F.count(F.lit(1)).alias("alone"))
    )
    open_sets = stored(
        classes.join(unshared, "key", "left").filter("4 * coalesce(alone, 0) <= n").select(F.col("first").alias("doc_id")).distinct(),
        "shingle-candidates")
    sets = stored(
        # A semi-join would be pushed below the screen and move all texts.
        _likely(texts, open_sets).join(open_sets, "doc_id").dropDuplicates(["doc_id", "text"])
        .mapInArrow(_sets, "doc_id long, n long, brief array<long>, sketch array<long>, shingles array<long>").filter("n > 0"), "shingle-open-sets")
    groups = connected_components(_links(sets))
    named = stored(classes.join(groups, F.col("first") == F.col("id"), "left").select(
        "key", "key2", F.coalesce("component", "first").alias("component_id")), "shingle-groups")
    return described.drop("zone").join(named, ["key", "key2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, root, "documents"))
