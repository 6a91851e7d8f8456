import hashlib
import heapq
import random

import pytest

from accessflow.llm.conversation_repair import plan_repairs, repair_digests, repaired_turns

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SPOKEN = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """Cost, audit and repaired turns by a shortest path search that compares whole audits."""
    queue, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(queue)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        spoken = [(o, r) for o, r in SPOKEN.items() if (last, o) in NEXT]
        for o, role in spoken:
            heapq.heappush(queue, (cost + 5, audit + "I", at, o, [*out, (role, "")]))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                if (last, role[:1]) in NEXT:
                    heapq.heappush(queue, (cost, audit + "K", at + 1, role[:1], [*out, (role, text)]))
                for o, other in spoken:
                    heapq.heappush(queue, (cost + 1, audit + "R", at + 1, o, [*out, (other, text)]))


def expected(rows):
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows if (r, x) != (None, None)]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    judged, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [f for _, _, f in judged]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, out = cheapest(judged)
    lines = "\n".join(f"{r}:{t}" for r, t in out)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(lines.encode()).hexdigest()), out


def conversations():
    """Made-up chat turns with all kinds of damage."""
    dice = random.Random(3)
    for _ in range(150):
        yield [(dice.choice((None, dice.randrange(9), dice.randrange(9))),
                dice.choice(("user", "user", "assistant", "assistant", "system", "tool", "", None)),
                dice.choice(("Yes.", "No!", "What?", f"Part {dice.random()}.", "cut off", " \n", "", None, "Ends. \t")))
               for _ in range(dice.choice((1, 2, 3, 5, 8, 15)))]


# Small batches cut conversations into portions.
@pytest.mark.parametrize("batch", [10_000, 4])
def test_repairs_match_a_shortest_path_search(spark, batch):
    made = dict(enumerate(conversations()))
    rows = [(key, *turn, "x") for key, turns in made.items() for turn in turns]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        plans = plan_repairs(turns)
        found = {r.conv_id: tuple(r)[1:] for r in repair_digests(turns, plans).collect()}
        said = {}
        for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: (r.conv_id, r.turn)):
            said.setdefault(r.conv_id, []).append((r.role, r.text))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {key: expected(turns)[0] for key, turns in made.items()}
    assert said == {key: out for key, turns in made.items() if (out := expected(turns)[1])}


def test_a_long_conversation_is_planned_in_portions(spark):
    turns = spark.range(60_000).selectExpr(
        "1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Part ', id, '.') text").filter("turn % 1000 != 7")
    plan = plan_repairs(turns).first()
    assert (plan.gaps, plan.illegal, plan.cost) == (60, 60, 120)
    assert len(plan.audit) == 59_940 and set(plan.audit) == {"D", "K"}


def test_no_turns_at_all(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair_digests(turns, plan_repairs(turns)).count() == 0
    turns = spark.createDataFrame([(4, 1, None, None, None)], SCHEMA)
    found = repair_digests(turns, plan_repairs(turns)).collect()
    assert [tuple(r) for r in found] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
