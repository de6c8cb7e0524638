"""Conversation repair against a search over all repairs.  All turns are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import numpy as np

from ordermart.llm import conversations
from ordermart.llm.conversations import cheapest_repairs, conversation_report, inspect_turns, repair_turns

SPACE = " \t\n\r\x0b\x0c"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    """First fault of each turn, the turns being in order."""
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, initials and lines of the first of the cheapest repairs, by trying all with few insertions."""
    marks = faults(turns)

    @lru_cache(None)
    def best(i, last, inserted):
        due = "assistant" if last == "u" else "user"
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        add = lambda cost, mark, line, rest: options.append((rest[0] + cost, mark + rest[1], (*line, *rest[2])))
        if inserted < 3:
            add(2, "I", (f"{due}:",), best(i, due[0], inserted + 1))
        if i < len(turns):
            role, text = turns[i]
            add(3, "D", (), best(i + 1, last, 0))
            if marks[i] not in ("blank", "duplicate"):
                late = int(marks[i] == "truncated")
                if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                    add(late, "K", (f"{role}:{text}",), best(i + 1, role[0], 0))
                add(2 + late, "R", (f"{due}:{text}",), best(i + 1, due[0], 0))
        return min(options, key=lambda o: o[:2]) if options else (1 << 30, "", ())

    return best(0, "", 0)


def made_up(rng, size):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", "sage"]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Right. ", "odd. ", "éa."]
    return [(rng.choice(roles), rng.choice(texts)) for _ in range(size)]


def test_repairs_equal_a_search_over_all(spark):
    rng = random.Random(4)
    convs = {i: made_up(rng, rng.randint(1, 9)) for i in range(250)}
    rows = [(i, t, role, text, i) for i, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    got = {r.conv_id: r for r in conversation_report(turns).collect()}
    assert set(got) == set(convs)
    for i, said in convs.items():
        cost, audit, lines = cheapest(said)
        marks, initials = faults(said), [r[:1] for r, _ in said]
        assert (got[i].cost, got[i].audit) == (cost, audit)
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert SOUND.fullmatch("".join(x[0] for x in lines))
        assert [got[i][k] for k in ("blank", "duplicate", "truncated")] == [marks.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_ties_and_gaps_have_a_defined_result(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."), (1, 7, None, None), (2, None, None, "x"), (None, 1, "user", "lost."), (3, 1, "user", "Go."), (3, 1, "assistant", "Gone.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in conversation_report(turns).collect()}
    # Turns with one number are ordered by role: in conversation 3 the assistant comes first.
    assert got == {1: (2, 1, 1, 0, 2, 6, "KKDD"), 2: (0, 0, 0, 1, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 4, "IKKI")}
    assert conversation_report(turns.limit(0)).count() == 0


def test_a_long_conversation_spans_many_batches(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25_000)] + [(2, 0, "user", "Hi.")]
    repaired = repair_turns(inspect_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert {(r.conv_id, r.edit): r["count"] for r in repaired.groupBy("conv_id", "edit").count().collect()} == {(1, "keep"): 25_000, (2, "keep"): 1, (2, "insert"): 1}


def test_equal_costs_take_the_first_repair_in_the_alphabet():
    # One user turn: deleting costs 3, adding an answer 2; one truncated assistant turn: deleting costs 3, adding a question 3.
    conv, edit, turn, state = cheapest_repairs(np.array([4, 10]), np.array([0, 1, 2]))
    assert ["".join(conversations.EDITS[e][0] for e in edit[conv == c]) for c in (0, 1)] == ["ki", "d"]
    assert turn.tolist() == [0, -1, 1] and state.tolist() == [2, 3, 0]
