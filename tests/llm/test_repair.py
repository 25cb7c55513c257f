"""Conversation repair against a search over all edits, on turns made up for the
tests."""

import hashlib
import heapq
import random

import pytest

from larder.llm.repair import cheapest_edits, repair_summary, repair_turns

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string, key string, position int"


def searched(symbols):
    """The cheapest edits by a shortest-path search; of equal ones the least."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(symbols) and state in ("", "a"):
            return cost, edits
        if (i, state) in done:
            continue
        done.add((i, state))
        after = [STEPS[state, r] for r in "ua" if (state, r) in STEPS]
        for to in after:
            heapq.heappush(heap, (cost + 3, edits + "I", i, to))
        if i < len(symbols):
            role, fault = symbols[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))
            if fault in "03":
                more = 3 if fault == "3" else 0
                if (state, role) in STEPS:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role))
                for to in after:
                    heapq.heappush(heap, (cost + more + 3, edits + "R", i + 1, to))


def test_cheapest_edits_match_a_search():
    rng = random.Random(4)
    for _ in range(400):
        symbols = []
        while len(symbols) < rng.randrange(30):
            symbols += [rng.choice("sua-") + rng.choice("000123")] * rng.choice([1, 1, 2, 9])
        assert cheapest_edits(symbols) == searched(symbols)


def test_long_runs_are_unrolled_from_powers():
    cost, edits = cheapest_edits(["u0"] * 100_001)
    # Every second turn becomes the assistant's; the last one needs an answer.
    assert cost == 3 * 50_001 and len(edits) == 100_001 + edits.count("I") and edits.count("D") == 0
    assert cheapest_edits(["u1"] * 70_000) == (280_000, "D" * 70_000)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 4, "assistant", "Hello"), (1, 9, "user", "Bye!\n "),
        (2, None, "user", None), (2, 3, None, "Who?"), (2, 3, None, "Who?"),
        (None, 1, "assistant", "A long text. " * 50_000),
        (3, 1, "user", " \n"),
    ]
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)


def test_repaired_turns(turns):
    found = {}
    for r in repair_turns(turns).orderBy("position").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text[:8]))
    assert found == {
        1: [
            ("K", None, "system", "Be kind."),
            ("K", None, "user", "Hi."),
            ("D", "duplicate", "user", "Hi."),
            ("K", "truncated", "assistant", "Hello"),
            ("K", None, "user", "Bye!\n "),
            ("I", None, "assistant", ""),
        ],
        # A role for the first question and an answer would cost 6.
        2: [("D", "blank", "user", ""), ("D", None, "", "Who?"), ("D", "duplicate", "", "Who?")],
        3: [("D", "blank", "user", " \n")],
        None: [("I", None, "user", ""), ("K", None, "assistant", "A long t")],
    }


def test_summary_of_repairs(turns):
    found = {r.conv_id: r for r in repair_summary(turns).collect()}
    kept = "system:Be kind.\nuser:Hi.\nassistant:Hello\nuser:Bye!\n \nassistant:"
    assert tuple(found[1])[1:] == (5, 0, 1, 1, 1, 10, "KKDKKI", hashlib.sha256(kept.encode()).hexdigest())
    assert tuple(found[2])[1:8] == (0, 1, 1, 0, 2, 12, "DDD")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_turns(nothing).isEmpty() and repair_summary(nothing).isEmpty()
