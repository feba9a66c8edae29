"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from ordo.llm.conversations import conversation_digests, repair_conversations
from ordo.llm.role_repair import apply_edits, repair_roles

WHOLE, START = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")


def search(roles, faults):
    """Cheapest edits, of several the first in ASCII order, by trying them in order of cost."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, out = heapq.heappop(heap)
        if i == len(roles) and WHOLE.match(out):
            return cost, edits
        if (i, out[-1:]) in seen:
            continue
        seen.add((i, out[-1:]))
        steps = [(2, "I", 0, "u"), (2, "I", 0, "a")]
        if i < len(roles):
            steps.append((3, "D", 1, ""))
            if faults[i] != "!":
                more = faults[i] == "~"
                steps += [(more, "K", 1, roles[i]), (2 + more, "R", 1, "u"), (2 + more, "R", 1, "a")]
        for price, letter, used, role in steps:
            if START.match(out + role):
                heapq.heappush(heap, (cost + price, edits + letter, i + used, out + role))


def test_edits_are_the_cheapest_in_one_piece_or_several():
    rnd = random.Random(1)
    for _ in range(1500):
        n = rnd.randint(0, 9)
        roles = "".join(rnd.choice("uasx") for _ in range(n)) if rnd.random() < 0.6 else rnd.choice("uasx") * n
        faults = "".join(rnd.choice(".....~!") for _ in range(n)) if rnd.random() < 0.6 else rnd.choice(".~!") * n
        cut = rnd.randint(0, n)
        cost, found = repair_roles([(roles[:cut], faults[:cut]), (roles[cut:], faults[cut:])])
        assert (cost, "".join(e for _, e in found)) == search(roles, faults)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", "And then"), (1, 6, "assistant", " "),
    (2, None, "user", "Who?"), (2, 1, "user", "Who?"), (2, 2, None, None), (None, 3, "assistant", "Alone."),
]


def test_faults_edits_and_repaired_turns(spark):
    long = [(9, i, ("user", "assistant")[i % 2], f"Turn {i % 90}.") for i in range(400)]
    turns = spark.createDataFrame(ROWS + long, "conv_id bigint, turn bigint, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # spreads the long conversation over pieces
    try:
        found = repair_conversations(turns)
        got = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
        digests = {r.conv_id: r.sha256 for r in conversation_digests(found.turns).collect()}
        pieces = found.turns.where("conv_id = 9").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert pieces > 1
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1][:5] == (2, 1, 1, 1, 1) and got[1][5:] == search("suaaua", "...!~!")
    assert got[2][:5] == (0, 1, 1, 0, 2) and got[2][5:] == search("uux", ".!!")
    assert got[None][5:] == search("a", ".")
    assert got[9][2] == 310 and got[9][5:] == search("ua" * 200, "." * 90 + "!" * 310)
    lines = apply_edits(0, got[9][6], [(r, t) for _, _, r, t in long])
    assert digests[9] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    assert repair_conversations(turns.limit(0)).report.count() == 0
