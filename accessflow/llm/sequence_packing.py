"""Packs token pieces into as few training sequences as it can: a grouping genetic algorithm.

Pieces are dealt by hash into blocks of a few thousand, and each block is packed
on its own. A solution is a set of bins (sequences). It starts from best-fit
decreasing; crossover injects whole well-filled bins of one parent into the
other, removes the bins that hold duplicates, and best-fits the displaced
pieces. Several islands evolve the same block, and between epochs each sends
its best solution to the next island. A block is done as soon as its number of
bins equals the least possible one, its tokens divided by the capacity.
"""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow.llm.tables import read_corpus, stored
from accessflow.llm.token_pieces import added_tokens, token_pieces

Bins = list[list[int]]


def best_fit(bins: Bins, loose: Iterable[int], lengths: list[int], capacity: int) -> Bins:
    """Put each loose item, longest first, into the bin with the least room that fits it."""
    room: dict[int, list[int]] = {}
    mask = 0  # bit r is set when some bin has room r
    for number, items in enumerate(bins):
        left = capacity - sum(lengths[i] for i in items)
        room.setdefault(left, []).append(number)
        mask |= 1 << left
    for item in sorted(loose, key=lambda i: -lengths[i]):
        size = lengths[item]
        fitting = mask >> size
        if fitting:
            left = (fitting & -fitting).bit_length() - 1 + size
            number = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
            bins[number].append(item)
        else:
            left, number = capacity, len(bins)
            bins.append([item])
        room.setdefault(left - size, []).append(number)
        mask |= 1 << (left - size)
    return bins


def crossover(one: Bins, other: Bins, lengths: list[int], capacity: int, dice: random.Random) -> Bins:
    """Inject well-filled bins of ``one`` into ``other``; duplicates' bins are dissolved and best-fitted."""
    filled = sorted(one, key=lambda b: -sum(lengths[i] for i in b))
    injected = [b for b in filled[:max(1, 2 * len(filled) // 3)] if dice.random() < 0.5]
    placed = {i for b in injected for i in b}
    child, displaced = [list(b) for b in injected], []
    for b in other:
        if placed.isdisjoint(b):
            child.append(list(b))
        else:
            displaced += [i for i in b if i not in placed]
    return best_fit(child, displaced, lengths, capacity)


def _mutated(bins: Bins, lengths: list[int], capacity: int, dice: random.Random) -> Bins:
    """Dissolve the emptiest bins and a few others, and best-fit their items."""
    ranked = sorted(bins, key=lambda b: sum(lengths[i] for i in b))
    out = set(range(min(3, len(ranked)))) | {dice.randrange(len(ranked)) for _ in range(len(ranked) // 20 + 2)}
    return best_fit([list(b) for n, b in enumerate(ranked) if n not in out],
                    [i for n in out for i in ranked[n]], lengths, capacity)


def evolve(lengths: list[int], start: list[Bins], capacity: int, generations: int, seed: int) -> Bins:
    """The best solution found from ``start``; fewer bins first, then unevenly filled ones."""
    dice, least = random.Random(seed), -(-sum(lengths) // capacity)

    def worth(bins: Bins) -> tuple[int, int]:
        return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)

    population = [(worth(b), b) for b in start or [best_fit([], range(len(lengths)), lengths, capacity)]]
    while len(population) < 4 and len(max(population)[1]) > least:
        bins = _mutated(population[0][1], lengths, capacity, dice)
        population.append((worth(bins), bins))
    for _ in range(generations):
        population.sort(key=lambda p: p[0], reverse=True)
        if len(population[0][1]) <= least:
            break
        one, other = dice.sample(population[:3], 2)
        child = _mutated(crossover(one[1], other[1], lengths, capacity, dice), lengths, capacity, dice)
        population[-1] = (worth(child), child)
    return max(population, key=lambda p: p[0])[1]


def _to_bins(numbers: Iterable[int]) -> Bins:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(numbers):
        bins.setdefault(int(number), []).append(item)
    return list(bins.values())


def _islands(capacity: int, generations: int, epoch: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed = []
            for row in frame.itertuples(index=False):
                lengths = row.lengths.tolist()
                start = [_to_bins(s) for s in row.elites]
                bins = evolve(lengths, start, capacity, generations, seed=row.island * 1000 + epoch)
                numbers = [0] * len(lengths)
                for number, items in enumerate(bins):
                    for i in items:
                        numbers[i] = number
                packed.append((row.block, row.island, numbers, len(bins)))
            yield pd.DataFrame(packed, columns=["block", "island", "bins", "n_bins"])

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block_size: int = 4096, islands: int = 3,
                epochs: int = 2, generations: int = 30) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, gapless from 0).

    ``pieces`` has a length (1 to ``capacity``); further columns are carried.
    Repeated rows are packed each. An empty table gives an empty result.
    """
    # Stored with its row numbers, because a second scan may be split otherwise.
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "packing-pieces")
    full = numbered.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -F.col("_row") - 1, "offset": F.lit(0).cast("long")})
    loose = numbered.filter(F.col("length") < capacity)
    blocks = max(1, round(loose.count() / block_size))
    grouped = stored(
        loose.groupBy(F.pmod(F.xxhash64("_row"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("_row", F.col("length").cast("int").alias("length")))).alias("items")),
        "packing-blocks")
    held = grouped.select("block", F.col("items.length").alias("lengths"))
    solved = held.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
                         F.expr("cast(array() as array<array<int>>)").alias("elites"))
    for epoch in range(epochs):
        best = stored(
            solved.repartition("block", "island").mapInPandas(
                _islands(capacity, generations, epoch), "block long, island int, bins array<int>, n_bins int"),
            "packing-islands")
        moved = best.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "bins")
        elites = best.select("block", "island", "bins").unionByName(moved).groupBy("block", "island").agg(
            F.collect_list("bins").alias("elites"))
        solved = held.join(elites, "block").select("block", "island", "lengths", "elites")
    chosen = best.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    placed = grouped.join(chosen, "block").select(
        "block", F.explode(F.arrays_zip("items", "bins")).alias("x")).select(
        F.col("x.items._row").alias("_row"), F.col("x.items.length").cast("long").alias("_length"),
        (F.shiftleft(F.col("block"), 24) + F.col("x.bins")).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("_length").over(before), F.lit(0))).drop("_length")
    return loose.join(placed, "_row").unionByName(full).drop("_row")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack ``docs``; the folder of tokenizers defaults to TOKENIZER_DIR.

    ``with_ids`` keeps each piece's token ids, from which the sequences are put together.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = token_pieces(docs, f"{path}.tiktoken", with_ids=with_ids, added=added_tokens(f"{path}.json"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"))
