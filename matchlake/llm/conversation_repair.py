"""The cheapest repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation has at most one system turn, then user and assistant in turns, and ends
with the assistant.  Whole conversations are written as short signatures of one letter a turn,
and few signatures make up a corpus: they share their endings.  Read from the end they form an
automaton in which every ending is one node.  What it costs to repair an ending, and the best
edit to begin with, is worked out once for each node and each state of the grammar, whatever
the number of conversations that end alike.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from matchlake.llm.storage import stored


@dataclass(frozen=True)
class Costs:
    """What each edit costs; ``truncated`` is added for every turn that stays though it is cut off."""

    keep: int = 0
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


# The grammar as the state that each role leads to; a conversation may end in START or ANSWERED.
START, INSTRUCTED, ASKED, ANSWERED = range(4)
NEXT = {
    START: {"s": INSTRUCTED, "u": ASKED},
    INSTRUCTED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
ENDS = (START, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 60

# Letters of a signature: a turn that must go, else the role's initial, in upper case if it is cut off.
GONE, OTHER = "-", "o"


def wanted_role(state: int) -> str:
    """The initial that a new role or an inserted turn has in ``state``: user or assistant, never both."""
    return next(role for role in NEXT[state] if role in ROLES)


class Node:
    """An ending of signatures: for each state the least cost, the first edit and the state after it."""

    __slots__ = ("best", "rest")

    def __init__(self, letter: str | None, rest: Node | None, costs: Costs) -> None:
        self.rest = rest
        options = [self._edits(state, letter, costs) for state in NEXT]
        self.best = [min(of_state, default=(NEVER, "", state)) for state, of_state in enumerate(options)]
        # An inserted turn leads to another state of the same node.  As each costs something, no
        # best repair inserts more turns in a row than there are states.
        for _ in NEXT:
            for state in NEXT:
                after = NEXT[state][wanted_role(state)]
                self.best[state] = min(self.best[state], (self.best[after][0] + costs.insert, "I", after))

    def _edits(self, state: int, letter: str | None, costs: Costs) -> list[tuple[int, str, int]]:
        """Ways to deal with the first turn.  Of equal costs the first letter decides, as all differ."""
        if letter is None:
            return [(0, "", state)] if state in ENDS else []
        after = self.rest.best
        edits = [(after[state][0] + costs.delete, "D", state)]
        if letter != GONE:
            stays = costs.truncated if letter.isupper() else 0
            role = wanted_role(state)
            edits.append((after[NEXT[state][role]][0] + costs.rerole + stays, "R", NEXT[state][role]))
            if letter.lower() in NEXT[state]:
                kept = NEXT[state][letter.lower()]
                edits.append((after[kept][0] + costs.keep + stays, "K", kept))
        return edits

    def audit(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair, from the first turn on."""
        node, state, edits = self, START, []
        while node is not None:
            _, edit, state = node.best[state]
            edits.append(edit)
            if edit != "I":
                node = node.rest
        return self.best[START][0], "".join(edits)


def audits(signatures: Iterable[str], costs: Costs = Costs()) -> Iterator[tuple[str, int, str]]:
    """Each signature with the cost and the edits of its cheapest repair.

    Signatures that come in the order of their reversed letters meet their shared endings one
    after the other, so only the nodes of the signature at hand are held.
    """
    path, last = [Node(None, None, costs)], ""
    for signature in signatures:
        ending = signature[::-1]
        shared = len(os.path.commonprefix([ending, last]))
        del path[shared + 1 :]
        for letter in ending[shared:]:
            path.append(Node(letter, path[-1], costs))
        last = ending
        yield signature, *path[-1].audit()


def repaired_lines(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[str]:
    """The lines ``role:text`` that the edits make of some turns (role, text)."""
    state, rest = START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        initial = role[0] if edit == "K" else wanted_role(state)
        yield f"{role if edit == 'K' else ROLES[initial]}:{text}"
        state = NEXT[state][initial]


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows that come sorted by their first column, by its value and one at a time."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


# A character other than white space, and a text's end after a sentence mark.
INK = r"[^\x20\x09-\x0D]"
SENTENCE_END = r"[.!?][\x20\x09-\x0D]*\z"
FAULTS = ["blank", "duplicate", "truncated"]
ORDER = ["turn", "role", "text_md5"]


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns without their text: the ``fault`` of each, NULL for none, and what orders them."""
    like = lambda pattern: F.regexp_like("text", F.lit(pattern))
    slim = turns.select("conv_id", "turn", "role", F.md5("text").alias("text_md5"), like(INK).alias("inked"), like(SENTENCE_END).alias("ended"))
    # Dealt by conversation, role and text, so many tasks share a long conversation.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text_md5").orderBy("turn")) > 1
    fault = F.when(~F.col("inked"), "blank").when(seen, "duplicate").when(~F.col("ended"), "truncated")
    return slim.select("conv_id", *ORDER, fault.alias("fault"))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults, the cheapest repair and a digest of the repaired text of every conversation.

    ``turns`` has conv_id, turn, role and text; other columns are left aside.  Turns go by
    ``turn``, NULL first, then by role and by the MD5 of their text, so ties have an order.  A
    NULL role or text counts as one space.  Repeated rows are duplicates, all but the first.
    Rows with a NULL ``conv_id`` are one more conversation; an empty table has none.

    Result: ``gaps`` (numbers missing between the first and the last turn), ``blank``,
    ``duplicate`` and ``truncated`` turns (each has one fault at most, the first of these),
    ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (the
    initials of Keep, Rerole, Delete and Insert in order) and ``repaired_sha256`` over the
    lines ``role:text``.  Of equally cheap repairs the first in ASCII order counts.

    One digest needs all text of its conversation in order, so one task reads it, as a stream
    of sorted rows; it holds no more of a conversation than one letter for each turn.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    conv_id = to_arrow_type(turns.schema["conv_id"].dataType)
    judged = stored(judged_turns(turns), "judged-turns")
    initial = F.when(F.regexp_like("role", F.lit("^[sua]")), F.substring("role", 1, 1)).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    signature = pa.schema({"conv_id": conv_id, "signature": pa.string(), "initials": pa.string()})
    repair = pa.schema({"of_signature": pa.string(), "cost": pa.int64(), "audit": pa.string()})
    digest = pa.schema({"of_conv": conv_id, "repaired_sha256": pa.string()})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = ((conv, "".join(pair for _, pair in rows)) for conv, rows in _conversations(batches))
        return _batches(((conv, pairs[::2], pairs[1::2]) for conv, pairs in joined), signature)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(audits(chain.from_iterable(batch.column(0).to_pylist() for batch in batches), costs), repair)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A conversation comes as a row with its edits, followed by its turns."""

        def one(rows: Iterator[tuple]) -> str:
            audit, found = next(rows)[3], hashlib.sha256()
            for i, line in enumerate(repaired_lines(audit, (row[1:3] for row in rows))):
                found.update(("\n" * (i > 0) + line).encode())
            return found.hexdigest()

        return _batches(((conv, one(rows)) for conv, rows in _conversations(batches)), digest)

    ordered = judged.select("conv_id", *ORDER, F.concat(letter, initial).alias("pair")).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    signed = stored(ordered.select("conv_id", "pair").mapInArrow(sign, from_arrow_schema(signature)), "signatures")
    ending = F.reverse("signature")
    distinct = signed.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    repairs = stored(distinct.mapInArrow(repaired, from_arrow_schema(repair)), "repairs")
    audited = stored(signed.join(repairs, F.col("signature") == F.col("of_signature")).select("conv_id", "initials", "cost", "audit"), "audits")

    edits = audited.select("conv_id", "audit", F.lit(False).alias("is_turn"))
    spoken = turns.withColumns({"text_md5": F.md5("text"), "is_turn": F.lit(True)})
    dealt = edits.unionByName(spoken, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    digests = dealt.select("conv_id", "role", "text", "audit").mapInArrow(digested, from_arrow_schema(digest))

    of_turn = judged.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS])
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long")
    counts = of_turn.groupBy(F.col("conv_id").alias("in_conv")).agg(gaps.alias("gaps"), *[F.sum(fault).alias(fault) for fault in FAULTS])
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = audited.join(counts, F.col("conv_id").eqNullSafe(F.col("in_conv"))).join(digests, F.col("conv_id").eqNullSafe(F.col("of_conv")))
    return found.select("conv_id", "gaps", *FAULTS, (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit", "repaired_sha256")
