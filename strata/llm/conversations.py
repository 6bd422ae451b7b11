"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation alternates ``user`` and ``assistant`` turns, begins with a user, ends with an
assistant, and may open with one ``system`` turn.  Turns are kept, given another role, deleted or
inserted, each at a price.  The cheapest list of edits is found by depth-first branch and bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import map_texts

_LAST = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: What the turns so far end with: nothing, a system turn, a user turn, an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that an inserted or renamed turn takes after each of them, as its own place in this list.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE_AFTER = ("user", "user", "assistant", "user")


@dataclass(frozen=True)
class EditCosts:
    """Prices of the edits; ``truncated`` is added for every truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def faults_of(turns: Sequence[tuple[str, str]]) -> list[int]:
    """The first fault of each (role, text): blank, said before, or without a final ``.``, ``!`` or ``?``."""
    seen, out = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        if last is None:
            out.append(BLANK)
        elif turn in seen:
            out.append(DUPLICATE)
        else:
            out.append(SOUND if last[1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return out


def _keeps(state: int, initial: str) -> int | None:
    """Where a turn kept as it is leads, if it may follow."""
    if initial == "s":
        return _SYSTEM if state == _EMPTY else None
    follow = _NEXT[state]
    return follow if initial == ("u" if follow == _USER else "a") else None


def _steps(state: int, initial: str, fault: int, costs: EditCosts) -> list[tuple[str, int, int]]:
    """The edits that a turn allows, in ASCII order: letter, price and the state they lead to."""
    out = [("D", costs.delete, state)]
    if fault == SOUND or fault == TRUNCATED:
        stay = costs.truncated if fault == TRUNCATED else 0
        kept = _keeps(state, initial)
        if kept is not None:
            out.append(("K", stay, kept))
        out.append(("R", stay + costs.rerole, _NEXT[state]))
    return out


class _Search:
    """Branch and bound over one conversation; steps are shared by all conversations with these costs."""

    def __init__(self, costs: EditCosts):
        self.insert = costs.insert
        self.steps = {
            (initial, fault): [_steps(state, initial, fault, costs) for state in range(4)]
            for initial in "sua "
            for fault in range(4)
        }

    def bounds(self, turns: Sequence[list]) -> list[list[int]]:
        """The least that the turns from each place on can cost, by the state before them.

        How the conversation has to end is left out, so these are lower bounds.
        """
        after, out = [0, 0, 0, 0], [[0, 0, 0, 0]]
        for steps in reversed(turns):
            here = [min(price + after[to] for _, price, to in choices) for choices in steps]
            user, assistant = here[_USER], here[_ASSISTANT]
            here[_USER] = min(user, assistant + self.insert)
            here[_ASSISTANT] = min(assistant, user + self.insert)
            here[_EMPTY] = min(here[_EMPTY], here[_USER] + self.insert)
            here[_SYSTEM] = min(here[_SYSTEM], here[_USER] + self.insert)
            out.append(here)
            after = here
        return out[::-1]

    def choices(self, turns: Sequence[list], at: int, state: int) -> list[tuple[str, int, int, int]]:
        """Edits at one place in ASCII order: letter, price, next place and next state."""
        insert = ("I", self.insert, at, _NEXT[state])
        if at == len(turns):
            return [insert]
        first, *others = ((letter, price, at + 1, to) for letter, price, to in turns[at][state])
        return [first, insert, *others]

    def incumbent(self, turns: Sequence[list], bounds: Sequence[list[int]]) -> tuple[int, str]:
        """A first solution: follow the bounds to the last turn, then insert what is lacking."""
        at, state, cost, audit = 0, _EMPTY, 0, []
        while at < len(turns) or state in (_SYSTEM, _USER):
            letter, price, at, state = min(
                self.choices(turns, at, state), key=lambda c: (c[1] + bounds[c[2]][c[3]], c[2] == at, c[0])
            )
            cost += price
            audit.append(letter)
        return cost, "".join(audit)

    def solve(self, initials: str, faults: Sequence[int]) -> tuple[int, str]:
        turns = [self.steps[initial if initial in "sua" else " ", fault] for initial, fault in zip(initials, faults)]
        bounds = self.bounds(turns)
        best_cost, best_audit = self.incumbent(turns, bounds)
        searched = False  # whether the incumbent comes from the search, so that later ties have greater audits
        reached: dict[tuple[int, int], int] = {}
        stack, path = [(0, _EMPTY, 0, 0, "")], []
        while stack:
            at, state, cost, depth, letter = stack.pop()
            del path[depth:]
            path.append(letter)
            least = cost + bounds[at][state]
            if least > best_cost or (searched and least == best_cost):
                continue
            # Audits come in ASCII order: whatever reached this node earlier has the lesser one.
            if reached.get((at, state), cost + 1) <= cost:
                continue
            reached[at, state] = cost
            if at == len(turns) and state in (_EMPTY, _ASSISTANT):
                found = (cost, "".join(path))
                if found <= (best_cost, best_audit):
                    (best_cost, best_audit), searched = found, True
                continue
            for letter, price, to, following in reversed(self.choices(turns, at, state)):
                stack.append((to, following, cost + price, depth + 1, letter))
        return best_cost, best_audit


def cheapest_edits(initials: str, faults: Sequence[int], costs: EditCosts = EditCosts()) -> tuple[int, str]:
    """Cost and audit of the cheapest edits; of equally cheap ones, the least audit in ASCII order.

    The audit has one letter per edit in order: Keep, Rerole, Delete, Insert.  ``initials`` holds the
    first letter of each role; blank and duplicate turns are always deleted.

    The search keeps an explicit stack of prefixes.  A prefix is dropped when its cost and the bound of
    what follows exceed the incumbent, or when another one reached the same turn and state at no more
    cost with a lesser audit.  The bounds miss the true cost by two inserts at most, so a node is
    entered a bounded number of times and long conversations take linear time.
    """
    return _Search(costs).solve(initials, faults)


def apply_edits(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``; inserted turns have an empty text."""
    out, state, left = [], _EMPTY, iter(turns)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = _SYSTEM if role[0] == "s" else _NEXT[state]
        else:
            role, state = _ROLE_AFTER[state], _NEXT[state]
        out.append((role, text))
    return out


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole conversations with the row after each one's last, from rows sorted by the first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column(0))
        ends = runs.run_ends.to_pylist()
        last = ends[-2] if len(ends) > 1 else 0
        if held and held[-1].column(0)[-1].as_py() != runs.values[0].as_py():
            before = sum(b.num_rows for b in held)
            yield pa.Table.from_batches(held), [before]
            held = []
        if last:
            before = sum(b.num_rows for b in held)
            yield pa.Table.from_batches([*held, batch.slice(0, last)]), [before + e for e in ends[:-1]]
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held), [sum(b.num_rows for b in held)]


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_LEGAL = {"su", "ua", "au"}


def _repair(costs: EditCosts, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(costs)
        for table, ends in _whole_runs(batches):
            numbers, roles, texts = (table.column(c).to_pylist() for c in (1, 2, 3))
            out, first = [], 0
            for end in ends:
                turns = list(zip(roles[first:end], texts[first:end]))
                faults = faults_of(turns)
                initials = "".join(role[:1] or " " for role, _ in turns)
                illegal = sum(initials[i : i + 2] not in _LEGAL for i in range(len(turns) - 1))
                known = {n for n in numbers[first:end] if n is not None}
                gaps = max(known) - min(known) + 1 - len(known) if known else 0
                cost, audit = search.solve(initials, faults)
                kinds = (faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED))
                out.append((gaps, *kinds, illegal, cost, audit, apply_edits(turns, audit)))
                first = end
            ids = table.column(0).take(pa.array([e - 1 for e in ends])).combine_chunks()
            columns = [ids, *(pa.array(c, f.type) for c, f in zip(zip(*out), list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Every conversation of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    Returns one row per conv_id, a null one included: ``gaps`` in the turn numbers, the number of
    ``blank``, ``duplicate`` and ``truncated`` turns (each turn's first fault counts) and of ``illegal``
    neighbours, the ``cost`` and ``audit`` of the edits, and the repaired ``turns`` (role, text).

    Turns are taken by number, nulls first, then by role and text, so equal input gives equal results.
    A null role or text reads as one space: such a role must be replaced, such a text is blank.  A turn
    repeated under one number is a duplicate.  Other columns are ignored; an empty table gives no rows.

    One shuffle by conversation; each task reads its sorted rows as a stream and holds one batch, or one
    longer conversation, which is a single row of the result.
    """
    known = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    ordered = known.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    told = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("turns", told)])
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return map_texts(
        ordered, _repair(costs, schema), f"conv_id long, {counts}, audit string, turns array<struct<role: string, text: string>>"
    )
