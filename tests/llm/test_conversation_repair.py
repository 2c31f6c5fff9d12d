"""Repair of conversations against exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from flowsight.llm import conversation_repair
from flowsight.llm.conversation_repair import Repair, audit_conversations, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit, repaired turns) of ``turns``, pairs of role and text, by trying all edits."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\r\v\f")
        faults.append("b" if not said else "d" if (role, text) in seen else "" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    best = (3 * len(turns), "D" * len(turns), [])

    def go(i, out, cost, audit, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and LEGAL.fullmatch("".join(role[0] for role, _ in out)):
            best = min(best, (cost, audit, out))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, out + [(role, "")], cost + 2, audit + "I", inserted + 1)
        if i < len(turns):
            go(i + 1, out, cost + 3, audit + "D", 0)
            if faults[i] not in ("b", "d"):
                more = faults[i] == "t"
                go(i + 1, out + [turns[i]], cost + more, audit + "K", 0)
                for role in ("user", "assistant"):
                    go(i + 1, out + [(role, turns[i][1])], cost + 2 + more, audit + "R", 0)

    go(0, [], 0, "", 0)
    return best, faults


@pytest.mark.parametrize("settle,prime", [(1000, 2**61 - 1), (2, 2**61 - 1), (1000, 3)])
def test_repairs_match_exhaustive_search(spark, monkeypatch, settle, prime):
    monkeypatch.setattr(conversation_repair, "SETTLE_TURNS", settle)
    monkeypatch.setattr(conversation_repair, "PRIME", prime)  # 3: nearly all hashes collide
    rng = random.Random(settle + prime)
    conversations = {}
    for key in range(150):
        turns = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), rng.choice(["", " \t", "a.", "b", "c!", "dé? ", "e.", "f"])) for _ in range(rng.randint(1, 4))]
        conversations[key] = turns
    # The streaming code is used without Spark here, so that the small hashes reach it.
    for turns in conversations.values():
        (cost, audit, repaired), faults = cheapest(turns)
        codes = bytes({"s": 1, "u": 2, "a": 3}.get(role[0], 0) + 4 * ["", "b", "d", "t"].index(f) for (role, _), f in zip(turns, faults))
        lines = []
        conversation = conversation_repair._Conversation(0, lambda role, text: lines.append((role, text)))
        for n, ((role, text), code) in enumerate(zip(turns, codes)):
            conversation.add(n, role, text, code, 1)
        assert conversation.close({})[-2:] == (cost, audit) and lines == repaired, turns


def test_table_of_conversations(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for key in range(40):
        turns = [(rng.choice(["system", "user", "assistant"]), rng.choice(["", "\n", "a.", "b", "c!", "d?"])) for _ in range(rng.randint(1, 4))]
        numbers = sorted(rng.sample(range(9), len(turns)))
        rows += [(key, n, *turn, "kept") for n, turn in zip(numbers, turns)]
        (cost, audit, repaired), faults = cheapest(turns)
        initials = "".join(role[0] for role, _ in turns)
        illegal = sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        want[key] = (numbers[-1] - numbers[0] + 1 - len(numbers), *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest), repaired
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string").repartition(5)
    assert {r.conv_id: tuple(r)[1:] for r in audit_conversations(table).collect()} == {key: found for key, (found, _) in want.items()}
    repaired = {}
    for r in repair_conversations(table).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired == {key: turns for key, (_, turns) in want.items() if turns}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "hi."), (1, 2, "user", "hi."), (1, 2, "user", "hi."), (None, 5, "user", "x."), (None, None, "assistant", "y.")]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    # The first turn is blank, two are repeats, and the one that stays needs an answer.
    assert tuple(got[1])[1:-1] == (0, 1, 2, 0, 3, 11, "DKDDI")
    # An answer without a number comes before its question.
    assert tuple(got[None])[1:-1] == (0, 0, 0, 0, 0, 4, "IKKI")
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert audit_conversations(empty).count() == repair_conversations(empty).count() == 0


def test_long_conversations_settle_as_they_go():
    repair, longest = Repair(), 0
    for _ in range(20):
        repair.feed(bytes([2, 3, 3, 6, 14, 3]) * 200)
        repair.settle()
        longest = max(longest, *(repair.audits.size[node] for _, node in repair.best.values()))
    assert longest < 50
