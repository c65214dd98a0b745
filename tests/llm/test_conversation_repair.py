"""Conversation repair against a search through all edits.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from matchlake.llm import conversation_repair
from matchlake.llm.conversation_repair import Costs, audits, repaired_lines

ROLE_OF = {"u": "user", "a": "assistant"}


def cheapest(signature: str, costs: Costs) -> tuple[int, str]:
    """Best-first search by cost and then by the edits' letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(signature) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        allowed = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = [r for r in allowed if r in ROLE_OF]
        for role in new:
            heapq.heappush(heap, (cost + costs.insert, audit + "I", at, role))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(heap, (cost + costs.delete, audit + "D", at + 1, last))
            stays = costs.truncated * letter.isupper()
            for role in new if letter != "-" else []:
                heapq.heappush(heap, (cost + costs.rerole + stays, audit + "R", at + 1, role))
            if letter.lower() in allowed:
                heapq.heappush(heap, (cost + costs.keep + stays, audit + "K", at + 1, letter.lower()))


@pytest.mark.parametrize("costs", [Costs(), Costs(delete=9, insert=1), Costs(rerole=3, delete=3, insert=3, truncated=0)])
def test_repairs_are_the_cheapest(costs):
    rng = random.Random(4)
    signatures = sorted({"".join(rng.choices("suaoSUAO-", k=rng.randrange(9))) for _ in range(600)}, key=lambda s: s[::-1])
    for signature, cost, audit in audits(signatures, costs):
        assert (cost, audit) == cheapest(signature, costs), signature
    # In another order endings are only built more often.
    shuffled = rng.sample(signatures, len(signatures))
    assert sorted(audits(shuffled, costs)) == sorted(audits(signatures, costs))


def test_repaired_lines():
    turns = [("user", "Hi."), ("user", "Hello."), ("tool", "x")]
    assert list(repaired_lines("KRDII", turns)) == ["user:Hi.", "assistant:Hello.", "user:", "assistant:"]


def test_conversations(spark):
    long = "many words. " * 5000
    rows = [
        (1, 0, "user", "Hi.", 1), (1, 1, "assistant", "Hello! ", 1),
        (2, 5, "user", "Cut off", 1), (2, 5, "user", "Cut off", 1), (2, 9, "assistant", "\t ", 1), (2, None, "system", long, 1),
        (3, None, None, None, 1),
        (None, 3, "assistant", "Alone.", 1),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(table).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello! ")),
        2: (3, 1, 1, 1, 1, 8, "DDDD", sha("")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 2, "D", sha("")),
    }
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    turns = spark.range(30_001).selectExpr("'c' AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    got = conversation_repair.repair_conversations(turns).first()
    assert (got.cost, got.audit) == (2, "K" * 30_000 + "D")
