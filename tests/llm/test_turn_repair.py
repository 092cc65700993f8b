"""Repair of conversations against a search over all edits, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

from tidepool.llm import turn_repair

NEXT = {0: "su", 1: "u", 2: "a", 3: "u"}  # roles that may follow none, system, user, assistant


def searched(kinds):
    """Cost and initials of the best edits, found by walking through all of them from the cheapest on."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(kinds) and last in (0, 3):
            return cost, audit
        turns = [(r, "_sua".index(r)) for r in NEXT[last]]
        steps = [(3, "I", at, to) for r, to in turns if r != "s"]
        if at < len(kinds):
            steps.append((4, "D", at + 1, last))
            if kinds[at] != turn_repair.MUST_GO:
                extra, role = 3 * (kinds[at] > 3), "sua?"[kinds[at] % 4]
                steps += [(extra, "K", at + 1, to) for r, to in turns if r == role]
                steps += [(extra + 3, "R", at + 1, to) for r, to in turns if r != "s"]
        for c, edit, i, to in steps:
            heapq.heappush(heap, (cost + c, audit + edit, i, to))


def test_cheapest_edits_of_random_turns():
    rng = random.Random(3)
    for _ in range(3000):
        kinds = bytes(rng.randrange(turn_repair.KINDS) for _ in range(rng.randrange(12)))
        assert turn_repair.cheapest_edits(kinds) == searched(kinds), list(kinds)


def test_a_long_conversation_is_costed_like_its_parts():
    pair = bytes([1, 2])
    assert turn_repair.cheapest_edits(pair * 50_000 + bytes([8]) + pair) == (4, "K" * 100_000 + "DKK")


CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", "cut off")],
    3: [(None, None, None), (5, "tool", "42."), (6, "assistant", "  \n")],
    4: [(1, "assistant", "No question."), (2, "assistant", "Still none!")],
    None: [(1, "user", "Who?\nMe?")],
}


def test_report_and_repaired_turns(spark):
    rows = [(c, *t, "x", 1) for c, turns in CHATS.items() for t in turns]
    random.Random(4).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, content int")
    report = {r["conv_id"]: r for r in turn_repair.repair_report(turns).collect()}
    assert {c: tuple(r)[1:7] for c, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0), 2: (2, 0, 1, 1, 1, 7), 3: (0, 2, 0, 0, 2, 12), 4: (0, 0, 0, 0, 1, 3), None: (0, 0, 0, 0, 0, 3)}
    plan = turn_repair.plan_repairs(turns)
    repaired = {}
    for r in turn_repair.repaired_turns(turns, plan).collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert repaired[1] == [t[1:] for t in CHATS[1]] and repaired[None] == [("user", "Who?\nMe?"), ("assistant", "")]
    assert repaired[2] == [("user", "Hi."), ("assistant", "cut off")]
    for conv_id, r in report.items():
        texts = "\n".join(f"{role}:{text}" for role, text in repaired.get(conv_id, []))
        assert r["repaired_sha256"] == hashlib.sha256(texts.encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired.get(conv_id, [])))


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(none).count() == 0
