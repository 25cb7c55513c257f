"""Repair of the structure of conversations by a run-length dynamic program.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept, given another role, deleted or inserted, at
a cost each; the repair is the cheapest sequence of edits that makes a conversation
sound, and of equally cheap ones the least in alphabetical order.

Each turn is a symbol: its role and its fault.  Equal symbols in a row form a run.  What
a turn does to the costs of the four states that a conversation can be in is a min-plus
matrix, and a run applies that matrix's power, put together from cached powers of two.
Going backwards over the runs gives the cost from every state to the end; going forwards
again, the same powers unroll into the edits of each turn.

A conversation passes through its task as a stream, twice: first its symbols (some 200
bytes a turn are held), then its texts, which are edited as they come.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import key_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETURN, DELETE, INSERT, COMPLETE = 3, 4, 3, 3  # costs: another role, deletion, insertion, a cut-off text
NONE, BLANK, DUPLICATE, TRUNCATED = range(4)  # a turn's fault
FAULTS = [None, "blank", "duplicate", "truncated"]
ROLES = {"u": "user", "a": "assistant"}
SYMBOLS = {(role, fault): f"{role}{fault}" for role in "sua-" for fault in range(4)}

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
NEEDED = ["u", "u", "a", "u"]  # the role that an inserted or changed turn takes in each state
NEVER = 10**12
WHITE = " \t\n\x0b\f\r"

Costs = tuple[int, int, int, int]
AT_END: Costs = (0, 2 * INSERT, INSERT, 0)  # the cost to end soundly in each state


def row_edits(symbol: str) -> list[dict[str, tuple[int, int]]]:
    """For each state, what the edits of a turn cost and which state they lead to.
    A symbol is a role's first letter and a fault's number."""
    initial, fault = symbol[0], int(symbol[1])
    found = []
    for state in STATES:
        edits = {"D": (DELETE, state)}
        if fault in (NONE, TRUNCATED):
            extra = COMPLETE if fault == TRUNCATED else 0
            if initial in FOLLOWS[state]:
                edits["K"] = (extra, FOLLOWS[state][initial])
            edits["R"] = (extra + RETURN, FOLLOWS[state][NEEDED[state]])
        found.append(edits)
    return found


def before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """The costs to the end before a run, from those after it."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


@lru_cache(None)
def power(symbol: str, level: int) -> tuple[Costs, ...]:
    """The min-plus matrix of ``2 ** level`` turns with the same symbol."""
    if level:
        half = power(symbol, level - 1)
        columns = list(zip(*half))
        return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in columns) for row in half)
    costs = [[min((c for c, to in edits.values() if to == state), default=NEVER) for state in STATES] for edits in row_edits(symbol)]
    for _ in STATES:  # turns may be inserted before this one
        costs = [[min(costs[s][t], INSERT + costs[FOLLOWS[s][NEEDED[s]]][t]) for t in STATES] for s in STATES]
    return tuple(map(tuple, costs))


@lru_cache(100_000)
def unrolled(symbol: str, level: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits of ``2 ** level`` equal turns and the state they lead to.
    ``after`` are the costs to the end behind them, less the smallest."""
    if level:
        middle = before(power(symbol, level - 1), after)
        first, state = unrolled(symbol, level - 1, relative(middle), state)
        second, state = unrolled(symbol, level - 1, after, state)
        return first + second, state
    costs, edits, letters = before(power(symbol, 0), after), row_edits(symbol), ""
    while True:
        options = {e: (cost + after[to], to) for e, (cost, to) in edits[state].items()}
        to = FOLLOWS[state][NEEDED[state]]
        options["I"] = (INSERT + costs[to], to)
        letter = min(e for e, (cost, _) in options.items() if cost == costs[state])
        letters, state = letters + letter, options[letter][1]
        if letter != "I":
            return letters, state


def relative(costs: Costs) -> Costs:
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(symbols: list[str]) -> tuple[int, str]:
    """The cost of a conversation's repair, and its edits: K(eep), R(ole), D(elete)
    and I(nsert), in the order of the turns."""
    pieces = []  # runs cut into powers of two
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        pieces += [(symbol, level) for level in range(length.bit_length()) if length >> level & 1]
    after, costs = [], AT_END
    for symbol, level in reversed(pieces):
        after.append(relative(costs))
        costs = before(power(symbol, level), costs)
    state, edits = 0, []
    for symbol, level in pieces:
        letters, state = unrolled(symbol, level, after.pop(), state)
        edits.append(letters)
    return costs[0], "".join(edits) + "I" * (AT_END[state] // INSERT)


@lru_cache(100_000)
def _known(symbols: str) -> tuple[int, str]:
    return cheapest_edits([symbols[i : i + 2] for i in range(0, len(symbols), 2)])


class Conversation:
    """One conversation on its way through a task."""

    def __init__(self, key: str):
        self.key, self.turns, self.edits, self.at, self.last = key, [], None, 0, ""

    def plan(self) -> None:
        """Choose the edits, once all symbols are known."""
        turns, self.turns = self.turns, []
        initial, seen, faults, symbols = [role[:1] for role, *_ in turns], set(), bytearray(), []
        for role, (_, fault, digest, _) in zip(initial, turns):
            fault = DUPLICATE if digest in seen and fault != BLANK else fault
            seen.add(digest)
            faults.append(fault)
            symbols.append(SYMBOLS.get((role, fault)) or SYMBOLS["-", fault])
        # Short conversations share few patterns.
        self.cost, self.edits = _known("".join(symbols)) if len(symbols) <= 32 else cheapest_edits(symbols)
        self.faults = faults
        self.illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initial, initial[1:]))
        numbers = {turn for *_, turn in turns if turn is not None}
        self.gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        self.seen = 0

    def inserted(self) -> Iterator[tuple]:
        """Turns inserted at this point."""
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            yield self._emit("I", None, self._needed(), "")

    def edited(self, roles, texts) -> Iterator[tuple]:
        """``edit, fault, role, text`` of the next turns and of those inserted before
        them.  A deleted turn has the role and text that it had."""
        for role, text in zip(roles, texts):
            yield from self.inserted()
            edit, fault = self.edits[self.at], FAULTS[self.faults[self.seen]]
            self.seen += 1
            yield self._emit(edit, fault, self._needed() if edit == "R" else role, text)

    def _needed(self) -> str:
        return ROLES["a" if self.last == "u" else "u"]

    def _emit(self, edit, fault, role, text) -> tuple:
        self.at += 1
        if edit != "D":
            self.last = role[:1]
        return edit, fault, role, text


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Conversation, list[tuple], bool]]:
    """Each conversation with its edited turns, in parts as they come, and whether
    the part is its last."""
    now = None
    for batch in batches:
        keys, texts = batch["key"].to_numpy(), batch["has_text"].to_numpy()
        turn = [t if there else None for t, there in zip(batch["turn"].tolist(), batch["has_turn"])]
        turns = list(zip(batch["role"], batch["fault"].tolist(), batch["digest"], turn))
        text = batch["text"].tolist()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
            if begin == end:
                continue
            if now is None or keys[begin] != now.key:
                if now:
                    yield now, list(now.inserted()), True
                now = Conversation(keys[begin])
            if not texts[begin]:
                now.turns += turns[begin:end]
                continue
            if now.edits is None:
                now.plan()
            yield now, list(now.edited([role for role, *_ in turns[begin:end]], text[begin:end])), False
    if now:
        yield now, list(now.inserted()), True


def _streamed(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice: as a symbol, and behind all symbols of its conversation with
    its text.  Turns are in order; equal places in it go by role and text."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(
        key_of(conv_id).alias("key"), F.col(turn).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text")
    ).withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", "role", "text"))))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), NONE).otherwise(TRUNCATED)
    shared = ["key", "turn", "role", "digest"]
    symbols = rows.select(*shared, F.lit(False).alias("has_text"), fault.alias("fault"), F.lit(None).cast("string").alias("text"))
    texts = rows.select(*shared, F.lit(True).alias("has_text"), F.lit(0).alias("fault"), "text")
    order = ["key", "has_text", F.col("turn").asc_nulls_first(), "role", "digest"]
    placed = symbols.unionByName(texts).repartition("key").sortWithinPartitions(*order)
    return placed.withColumns({"has_turn": F.col("turn").isNotNull(), "turn": F.coalesce("turn", F.lit(0))})


def _back(turns: DataFrame, conv_id: str) -> Column:
    """The conversation's id from its key."""
    return F.when(F.col("key") != "", F.substring("key", 2, 2**31 - 1)).cast(turns.schema[conv_id].dataType).alias(conv_id)


def repair_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edited turns: ``conv_id, position`` (from 1), ``edit, fault, role, text``.

    ``edit`` is K (kept), R (given the role shown), I (inserted, without text) or D
    (to be left out); the others, in order, are the repaired conversation.  ``fault``
    is blank, duplicate (an earlier turn has the same role and text), truncated (the
    text doesn't end a sentence) or null.  A null role or text counts as empty, null
    turn numbers come first, turns with equal numbers go by role and a hash of the
    text, rows with a null id form one conversation, and repeated rows are turns like
    others.  Other columns are left out.
    """

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position = 0
        for conversation, edited, last in conversations(batches):
            if edited:
                found = pd.DataFrame(edited, columns=["edit", "fault", "role", "text"])
                yield found.assign(key=conversation.key, position=range(position + 1, position + 1 + len(edited)))
            position = 0 if last else position + len(edited)

    rows = _streamed(turns, conv_id, turn, role, text).mapInPandas(
        repaired, "key string, position long, edit string, fault string, role string, text string"
    )
    return rows.select(_back(turns, conv_id), "position", "edit", "fault", "role", "text")


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_summary(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation about its repair by :func:`repair_turns`: missing turn
    numbers (``gaps``), turns with each fault, neighbouring turns whose roles don't
    follow each other (``illegal``), the repair's ``cost``, its edits (``audit``), and
    a hash of the repaired ``role:text`` lines."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, lines, text_hash = [], 0, hashlib.sha256()
        for c, edited, last in conversations(batches):
            for edit, _, role, text in edited:
                if edit != "D":
                    text_hash.update(f"{chr(10) if lines else ''}{role}:{text}".encode("utf-8", "replace"))
                    lines += 1
            if last:
                rows.append((c.key, c.gaps, *map(c.faults.count, (BLANK, DUPLICATE, TRUNCATED)), c.illegal, c.cost, c.edits, text_hash.hexdigest()))
                lines, text_hash = 0, hashlib.sha256()
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)

    names = ["key", *(field.split()[0] for field in SUMMARY.split(", "))]
    found = _streamed(turns, conv_id, turn, role, text).mapInPandas(summed, f"key string, {SUMMARY}")
    return found.select(_back(turns, conv_id), *names[1:])
