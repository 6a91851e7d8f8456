"""Cheapest edits that turn a conversation's roles into ``(s?(ua)+)?``.

Every turn is kept (K, free), given the role user or assistant (R, 1) or deleted
(D, 2); an empty user or assistant turn may be inserted anywhere (I, 5). Blank
and repeated turns must go; a truncated one that stays costs 5 more. The audit
is the edits' letters in order, and of equally cheap ones the first in ASCII
order is taken.

Costs are settled from the last turn to the first, for each state that the
remaining turns may be entered in. The edits that are cheapest from a state form
a graph in which the least audit is a path. Its nodes are ranked by audits over
1, 2, 4, 8 ... turns: two neighbouring ranks give the rank over twice the length,
and two pointers the pointer. The ranks of the first turn choose between starts
that cost the same, and the pointers give all states on the way.

Turns arrive last first, so that a long conversation can be planned in
portions: what follows a portion is known by its costs, ranks and letters.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, field

import numpy as np

# States by what the pattern allows next: nothing at all; a system turn; a user turn
# that must come; an assistant turn; a user turn or the end.
NOTHING, SYSTEM, USER, ASSISTANT, MORE = STATES = range(5)
STARTS = (NOTHING, SYSTEM, USER)
WANTED = {SYSTEM: "s", USER: "u", ASSISTANT: "a", MORE: "u"}
AFTER = {SYSTEM: USER, USER: ASSISTANT, ASSISTANT: MORE, MORE: ASSISTANT}

# Kinds of turns: an initial and a fault each. ABSENT is none, and needs no edit.
INITIALS = ("s", "u", "a", "")
SOUND, DELETED, TRUNCATED = range(3)
ABSENT = 3 * len(INITIALS)

LETTERS = sorted(["", *("I" * inserts + edit for inserts in range(3) for edit in "DKR")])
Costs = tuple[float, ...]

# Behind the last turn: what each state still costs, inserts, and its rank by that.
END_COSTS: Costs = (0, math.inf, 10, 5, 0)
END_LETTERS = ["", "", "II", "I", ""]
END_RANKS = [0, 0, 4, 3, 0]


@functools.lru_cache(maxsize=None)
def cheapest_edits(costs: Costs, kind: int) -> tuple[Costs, float, tuple[int, ...], tuple[int, ...]]:
    """Go back over one turn. Gives the costs before it less their minimum, that minimum,
    and for each state the number of its least letters and the state they lead to.

    Few different costs occur: a start that costs more than USER can't become the
    cheapest again, because deleting costs the same in every state, so it is given up.
    """
    if kind == ABSENT:
        return costs, 0, (LETTERS.index(""),) * len(STATES), tuple(STATES)
    initial, fault = INITIALS[kind // 3], kind % 3
    before, letters, targets = [], [], []
    for entered in STATES:
        options = []
        state = entered
        for inserts in range(3):
            prefix = "I" * inserts
            options.append((5 * inserts + 2 + costs[state], prefix + "D", state))
            if fault != DELETED and state in AFTER:
                kept = 5 * inserts + 5 * (fault == TRUNCATED) + costs[AFTER[state]]
                if WANTED[state] == initial:
                    options.append((kept, prefix + "K", AFTER[state]))
                if state != SYSTEM:
                    options.append((kept + 1, prefix + "R", AFTER[state]))
            if state in (NOTHING, SYSTEM):
                break
            state = AFTER[state]
        cost, text, target = min(options)
        before.append(cost)
        letters.append(LETTERS.index(text))
        targets.append(target)
    before = [math.inf if state in STARTS and cost > before[USER] else cost for state, cost in enumerate(before)]
    least = min(before)
    return tuple(cost - least for cost in before), least, tuple(letters), tuple(targets)


@dataclass
class Remainder:
    """What is known of a conversation from some turn on."""

    costs: Costs = END_COSTS
    spent: float = 0
    ranks: list[int] = field(default_factory=lambda: END_RANKS)
    # Portions from the last one on: letters for each state it is entered in, and the state behind it.
    portions: list[tuple[list[str], list[int]]] = field(default_factory=lambda: [(END_LETTERS, list(STATES))])

    def plan(self) -> tuple[int, str]:
        """Cost and audit of the whole conversation."""
        least = min(self.costs[s] for s in STARTS)
        state = min((s for s in STARTS if self.costs[s] == least), key=lambda s: self.ranks[s])
        audit = []
        for letters, targets in reversed(self.portions):
            audit.append(letters[state])
            state = targets[state]
        return int(self.spent + least), "".join(audit)


def go_back(kinds: list[int], lengths: list[int], following: Remainder) -> list[Remainder]:
    """Plan portions of several conversations at once.

    ``kinds`` holds all their turns, the last one first, ``lengths`` how many are
    in each portion. ``following`` is what is known behind the first portion;
    the others are the ends of their conversations.
    """
    remainders = [following, *(Remainder() for _ in lengths[1:])]
    letters, targets = [], []
    turn = 0
    for rest, length in zip(remainders, lengths):
        # One more place than turns: the state behind the portion.
        letters.append((0,) * len(STATES))
        targets.append(tuple(STATES))
        costs, spent = rest.costs, rest.spent
        for kind in kinds[turn:turn + length]:
            costs, least, text, target = cheapest_edits(costs, kind)
            spent += least
            letters.append(text)
            targets.append(target)
        rest.costs, rest.spent = costs, spent
        turn += length

    # From here on in the order of the conversation: every portion's turns, then the place behind.
    letter, pointer = np.array(letters[::-1]), np.array(targets[::-1])
    behind = np.cumsum([n + 1 for n in lengths[::-1]]) - 1
    first = np.append(0, behind[:-1] + 1)
    end = np.repeat(behind, behind - first + 1)
    place = np.arange(len(end))
    ranks = letter.copy()
    ranks[behind] = [rest.ranks for rest in reversed(remainders)]

    states = np.tile(np.array(STATES), (len(end), 1))
    offset = place - np.repeat(first, behind - first + 1)
    step = 1
    while step <= max(lengths):
        # ``pointer`` leads ``step`` turns on, or behind the portion.
        reached = np.flatnonzero((offset >= step) & (offset < 2 * step))
        states[reached] = pointer[(reached - step)[:, None], states[reached - step]]
        ahead = np.minimum(place + step, end)[:, None]
        both = ranks * len(LETTERS) + ranks[ahead, pointer]
        ranks = (both[:, :, None] > both[:, None, :]).sum(axis=2)
        pointer = pointer[ahead, pointer]
        step *= 2

    chosen = np.take_along_axis(letter, states, axis=1).T.tolist()
    for rest, a, b in zip(reversed(remainders), first.tolist(), behind.tolist()):
        rest.ranks = ranks[a].tolist()
        rest.portions.append((["".join([LETTERS[x] for x in row[a:b]]) for row in chosen], states[b].tolist()))
    return remainders
