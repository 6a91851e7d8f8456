"""Repair of damaged conversations by the cheapest edits (see ``turn_edits``).

The first shuffle brings each conversation's turns together without their
texts: hashes and the last character tell which are blank, repeated or
truncated. Its turns stream from the last to the first, and the result is one
row of counts and edits for each conversation. The second sends those rows ahead
of the texts, which are edited as they pass. No conversation is held in memory,
only a few bytes for each of its turns; one task takes a conversation's turns,
because their order decides.

Order is by turn, NULL first; turns with equal numbers by role, then by the
first 32 characters of the text and by hashes of both. A missing role or text
is one space. A row with neither holds no turn: it makes its conversation appear
in the results, with zeros and an empty audit if it has no others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow.llm import turn_edits

SPACES = " \t\n\x0b\f\r"
PLACE = ("turn", "role", "head", "hash_a", "hash_b")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
PLAN = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", cost long, audit string"


def _with_place(turns: DataFrame) -> DataFrame:
    """The turns with columns that order them."""
    held = F.col("role").isNotNull() | F.col("text").isNotNull()
    cleaned = turns.select(
        F.col("conv_id").cast("long"), F.when(held, F.col("turn").cast("long")).alias("turn"),
        *(F.when(held, F.coalesce(F.col(c).cast("string"), F.lit(" "))).alias(c) for c in ("role", "text")))
    return cleaned.withColumns({
        "head": F.substring("text", 1, 32), "hash_a": F.xxhash64("role", "text"), "hash_b": F.xxhash64("text", "role")})


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def _facts(turns: DataFrame) -> DataFrame:
    """Kind of every turn, and counts over the turns up to it, each conversation's last turn first."""
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    placed = _with_place(turns).select(
        "conv_id", *PLACE, F.left("role", F.lit(1)).alias("initial"), last.alias("last"))
    in_order = Window.partitionBy("conv_id").orderBy(*PLACE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = placed.select(
        "*", F.row_number().over(in_order).alias("number"), F.lag("turn").over(in_order).alias("turn_before"),
        F.lag("initial").over(in_order).alias("initial_before"))
    copies = Window.partitionBy("conv_id", "hash_a", "hash_b").orderBy("number")
    fault = (F.when(F.col("role").isNull(), "absent").when(F.col("last") == "", "blank")
             .when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("none"))
    judged = numbered.withColumn("fault", fault)
    sound, deleted, truncated = (F.lit(x) for x in (turn_edits.SOUND, turn_edits.DELETED, turn_edits.TRUNCATED))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, turn_edits.INITIALS[:3])), F.col("initial")), F.lit(0))
    kind = F.when(F.col("fault") == "absent", turn_edits.ABSENT).otherwise(
        3 * F.pmod(initial - 1, F.lit(4)) + F.when(F.col("fault") == "none", sound)
        .when(F.col("fault") == "truncated", truncated).otherwise(deleted))
    pair = F.concat("initial_before", "initial")
    distinct = _count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before")))
    gaps = F.max("turn").over(so_far) - F.min("turn").over(so_far) + 1 - distinct.over(so_far)
    return judged.select(
        "conv_id", "number", kind.cast("int").alias("kind"), F.coalesce(gaps, F.lit(0)).alias("gaps"),
        *(_count(F.col("fault") == name).over(so_far).alias(name) for name in COUNTS[1:4]),
        _count(~pair.isin("su", "ua", "au")).over(so_far).alias("illegal"),
    ).sortWithinPartitions("conv_id", F.desc("number"))


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *COUNTS]
    held = None             # the counts of a conversation whose first turns are still to come
    rest = turn_edits.Remainder()
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.flatnonzero(batch["number"].to_numpy() == 1) + 1
        cuts = np.unique(np.concatenate(([0], ends, [batch.num_rows])))
        remainders = turn_edits.go_back(batch["kind"].to_pylist(), np.diff(cuts).tolist(), rest)
        # A conversation's last turn, the first one here, has the counts over all.
        summary = pa.table(batch.select(names)).take(pa.array(cuts[:-1]))
        if held is not None:
            summary = pa.concat_tables([held, summary.slice(1)])
        held, rest = None, turn_edits.Remainder()
        if len(remainders) > len(ends):
            held, rest = summary.slice(len(ends)), remainders[-1]
        plans = [r.plan() for r in remainders[:len(ends)]]
        done = summary.slice(0, len(ends)).combine_chunks()
        columns = [done[n].combine_chunks() for n in names] if len(ends) else [pa.array([], pa.int64())] * len(names)
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([p[0] for p in plans], pa.int64()), pa.array([p[1] for p in plans], pa.string())],
            [*names, "cost", "audit"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles may not follow one another. A turn's first fault counts: blank,
    duplicate (its role and text came earlier) or truncated (no end mark).
    ``audit`` has a letter for each edit and ``cost`` is their price.
    """
    return _facts(turns).mapInArrow(_plans, PLAN)


def _planned_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan with its audit as text, then its turns in order. Only plans have no role."""
    # NULL comes first in every column of the order.
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.struct("conv_id", *COUNTS, "cost").alias("plan"))
    return (heads.unionByName(_with_place(turns).filter(F.col("role").isNotNull()), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", *PLACE).select("role", "text", "plan"))


class _Editor:
    """Applies an audit to the turns of one conversation as they pass."""

    def __init__(self, audit: str):
        self.audit, self.at, self.spoken = audit, 0, 0

    def _say(self, role: str | None, text: str) -> tuple[str, str]:
        if role is None:
            role = "assistant" if self.spoken % 2 else "user"
        # A system turn comes before all pairs.
        self.spoken += self.spoken > 0 or role[:1] != "s"
        return role, text

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at:self.at + 1] == "I":
            self.at += 1
            yield self._say(None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._say(role if edit == "K" else None, text)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str]]:
    """Plan, role and text of every repaired turn; a row with the audit and no role closes each conversation."""
    editor = plan = None

    def rest() -> Iterator[tuple[dict, str | None, str]]:
        if editor:
            yield from ((plan, *turn) for turn in editor.inserted())
            yield plan, None, editor.audit

    for batch in batches:
        plans = iter(batch["plan"].drop_null().to_pylist())
        for role, text in zip(*(batch[c].to_numpy(zero_copy_only=False) for c in ("role", "text"))):
            if role is None:
                yield from rest()
                editor, plan = _Editor(text), next(plans)
            else:
                yield from ((plan, *turn) for turn in editor.edited(role, text))
    yield from rest()


def _batches(rows: Iterable[tuple[dict, int]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with about their sizes as batches of a few megabytes."""
    held, size = [], 0
    for row, weight in rows:
        held.append(row)
        size += weight + 100
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _turn_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[dict, int]]:
        number = 0
        for plan, role, text in _edited(batches):
            if role is None:
                number = 0
                continue
            yield {"conv_id": plan["conv_id"], "turn": number, "role": role, "text": text}, len(text)
            number += 1

    return _batches(rows(), pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


def _digest_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[dict, int]]:
        digest, separator = hashlib.sha256(), ""
        for plan, role, text in _edited(batches):
            if role is not None:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
                continue
            yield {**plan, "audit": text, "repaired_sha256": digest.hexdigest()}, len(text)
            digest, separator = hashlib.sha256(), ""

    return _batches(rows(), pa.schema([
        *((name, pa.int64()) for name in ("conv_id", *COUNTS, "cost")), ("audit", pa.string()),
        ("repaired_sha256", pa.string())]))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the edits of ``plan_repairs`` leave, numbered from 0 in each conversation."""
    return _planned_turns(turns, plans).mapInArrow(_turn_rows, "conv_id long, turn long, role string, text string")


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The rows of ``plan_repairs`` with the SHA-256 of every repaired conversation.

    It is taken over a line ``role:text`` for each turn, without a last line feed.
    """
    return _planned_turns(turns, plans).mapInArrow(_digest_rows, f"{PLAN}, repaired_sha256 string")
