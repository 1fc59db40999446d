"""All conversations here are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from tablewright.llm import conversations as conv

SCHEMA = "conv_id string, turn int, role string, text string, id string"


def plain_fault(turns, n):
    role, text = turns[n]
    if not (seen := re.findall(r"[^\x20\x09-\x0D]", text)):
        return "blank"
    if (role, text) in turns[:n]:
        return "duplicate"
    return None if seen[-1] in ".!?" else "truncated"


def cheapest_edits(turns):
    """Dijkstra's search over (cost, letters) in the whole space of edits, apart from any costs worked out before."""
    faults = [plain_fault(turns, n) for n in range(len(turns))]
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, n, roles, made = heapq.heappop(heap)
        if n == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, made
        short = re.sub("(ua)+", "ua", roles)
        if (n, short) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((n, short))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, letters + "I", n, roles + role[0], (*made, f"{role}:")))
        if n < len(turns):
            (own, text), fault = turns[n], faults[n]
            heapq.heappush(heap, (cost + 3, letters + "D", n + 1, roles, made))
            if fault in (None, "truncated"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + extra, letters + "K", n + 1, roles + (own[:1] or "?"), (*made, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, letters + "R", n + 1, roles + role[0], (*made, f"{role}:{text}")))


def random_turns(rng, most):
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Fine. \n", "Hello."] + [f"Line {n}." for n in range(30)]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(most))]


def test_edits_are_the_cheapest_and_first_in_ascii(spark):
    rng = random.Random(3)
    talks = {f"c{n}": random_turns(rng, 14) for n in range(400)}
    rows = [(c, n, role, text, None) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    got = {r.conv_id: r for r in conv.conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for c, turns in talks.items():
        if turns:
            cost, audit, made = cheapest_edits(turns)
            assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(made).encode()).hexdigest())
            faults = [plain_fault(turns, n) for n in range(len(turns))]
            assert [got[c][f] for f in conv.FAULTS] == [faults.count(f) for f in conv.FAULTS]
            assert got[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_few_cost_vectors_and_turns_are_held():
    turns = [("user" if n % 7 else "assistant", f"Line {n}.", None) for n in range(20_000)]
    costs, checkpoints = conv.AT_END, {0: conv.AT_END}
    for n, (role, _, fault) in enumerate(reversed(turns), 1):
        costs = conv.costs_before(role[0], fault, costs)
        if conv.checkpoint_below(n + 1) == n:
            checkpoints[n] = costs
    assert len(checkpoints) <= 200
    read, ahead = 0, 0

    def counted():
        nonlocal read
        for turn in turns:
            read += 1
            yield turn

    used = spent = 0
    for edit, _, _ in conv.mend(counted(), checkpoints, len(turns)):
        ahead = max(ahead, read - used)
        used += edit != "I"
        spent += {"D": 3, "I": 2, "K": 0, "R": 2}[edit]
    assert ahead <= 201 and used == len(turns) and spent == costs[0]


@pytest.mark.parametrize("turns, gaps", [([None, None], 0), ([3, None, 9, 9, 4], 4), ([5], 0), ([-2, 2], 3)])
def test_gaps_in_turn_numbers(spark, turns, gaps):
    rows = [("c", t, "user", f"Line {n}.", None) for n, t in enumerate(turns)]
    assert conv.conversation_report(spark.createDataFrame(rows, SCHEMA)).head().gaps == gaps


def test_odd_rows(spark):
    rows = [(None, 1, None, None, "x"), (None, 1, "user", "Hi.", "x"), (None, 2, "user", "Hi.", "x"), ("a", 0, "user", "So. " * 200_000, None),
            ("a", 1, "assistant", "Yes.", None), ("a", 1, "assistant", "Yes.", None)]
    got = {r.conv_id: r for r in conv.conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[None].audit == cheapest_edits([(" ", " "), ("user", "Hi."), ("user", "Hi.")])[1]
    assert got["a"].audit == "KKD" and got["a"].duplicate == 1 and got["a"].illegal == 1
    assert conv.conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
