"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from martflow.llm import conversations


def following(state):
    return "a" if state == "u" else "u"


def cheapest(turns):
    """Least cost and edits of (initial, fault) pairs, carrying every state's whole list of edits."""
    def with_inserts(states):
        for _ in range(3):
            for state, (cost, edits) in list(states.items()):
                put(states, following(state), (cost + 2, edits + "I"))
        return states

    def put(states, state, found):
        states[state] = min(states.get(state, found), found)

    states = {"": (0, "")}
    for initial, fault in turns:
        after, extra = {}, fault == "truncated"
        for state, (cost, edits) in with_inserts(states).items():
            put(after, state, (cost + 3, edits + "D"))
            if fault in (None, "truncated"):
                put(after, following(state), (cost + 2 + extra, edits + "R"))
                if initial == following(state) or (initial, state) == ("s", ""):
                    put(after, initial, (cost + extra, edits + "K"))
        states = after
    return min(found for state, found in with_inserts(states).items() if state in ("", "a"))


def expected(rows):
    """The summary of one conversation's rows (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = re.findall("[^\x20\x09-\x0D]", text)
        again = (role, text) in [r[1:] for r in rows[:i]]
        faults.append("blank" if not seen else "duplicate" if again else "truncated" if seen[-1] not in ".!?" else None)
    initials = [r[1][:1] for r in rows]
    cost, edits = cheapest(list(zip(initials, faults)))
    said, state, left = [], "", iter(rows)
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            state = role[:1] if edit == "K" else following(state)
            said.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[state]}:{text}")
    turns = [t for t, _, _ in rows if t is not None]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(said).encode()).hexdigest())


def test_way_through_many_steps_is_least_in_cost_and_alphabet():
    rng = random.Random(3)
    for _ in range(400):
        kinds = [rng.choice("sua-") + rng.choice("..xt") for _ in range(rng.randint(0, 9))]
        ways = list(conversations.crossings([conversations.STEPS[k] for k in [*kinds, "end"]], 0, 3))
        edits = "".join(conversations.EDITS[k][way][1] for k, way in zip([*kinds, "end"], ways, strict=True))
        cost = sum(conversations.EDITS[k][way][0] for k, way in zip([*kinds, "end"], ways, strict=True))
        faults = {"x": "blank", "t": "truncated", ".": None}
        assert (cost, edits) == cheapest([(k[0], faults[k[1]]) for k in kinds]), kinds


@pytest.mark.parametrize("part", [4096, 3])
def test_repair_equals_plain_search(spark, monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    rng, rows = random.Random(5), [(None, None, "user", "A question?"), (None, 2, "assistant", "An answer.")]
    for i in range(40):
        for t in range(rng.choice([1, 2, 5, 12, 30])):
            rows.append((i, rng.choice([t, t, t, t + 3, None]), rng.choice(["system", "user", "assistant", "assistant", None, "", "tool"]),
                         rng.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n\t", None, f"Number {t}.", "é"])))
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in conversations.summarized(conversations.repair(df)).collect()}
    assert got == {i: expected([r[1:] for r in rows if r[0] == i]) for i in {r[0] for r in rows}}


def test_edits_hold_the_repaired_turns(spark):
    rows = [("c", 0, "user", "Hello there.", 1), ("c", 1, "user", "Hello there.", 2), ("c", 5, "user", "Anyone", 3)]
    df = spark.createDataFrame(rows, "id string, n int, who string, said string, place int")
    edits = conversations.repair(df, "id", "n", "who", "said")
    got = [(r.edit, r.fault, r.old_role, r.role, r.text) for r in edits.orderBy("place", "step").collect()]
    assert got == [("K", None, "user", "user", "Hello there."), ("D", "duplicate", "user", "user", "Hello there."),
                   ("R", "truncated", "user", "assistant", "Anyone")]
    assert conversations.repair(df.limit(0), "id", "n", "who", "said").count() == 0
