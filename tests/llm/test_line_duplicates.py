"""Repeated lines against a brute-force comparison of all lines."""

from __future__ import annotations

import random

from matchlake.llm.line_duplicates import LineRules, drop_repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "é", line[at] + "q"]) + line[at + rng.randrange(2) :]
    return line


def test_drops_what_brute_force_drops(spark):
    # Made-up lines: some repeated, some with one to four random edits.
    rng = random.Random(5)
    base = ["".join(rng.choices("abcdefgh éü", k=rng.randrange(20, 45))) for _ in range(25)]
    docs = [(i, "\n".join(edited(rng.choice(base), rng.randrange(5), rng) for _ in range(4)) + "\nshort") for i in range(40)]
    seen, want = [], {}
    for doc_id, text in docs:
        drops = []
        for number, line in enumerate(text.split("\n")):
            if line in seen or len(line) >= 20 and any(len(other) >= 20 and distance(line, other) <= 2 for other in seen):
                drops.append(number)
            seen.append(line)
        want[doc_id] = drops
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), LineRules()).collect()}
    assert {k: r.dropped_lines for k, r in got.items()} == want
    for doc_id, text in docs:
        assert got[doc_id].text == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in want[doc_id])


def test_a_copy_leaves_no_short_lines(spark):
    text = "Short one.\n\n - \nA line of more than twenty letters.\nYes.\n"
    rows = [(1, text), (2, text), (3, "Yes!\nYes.\nShort ones.")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (text, []), 2: ("\n", [0, 2, 3, 4]), 3: ("Yes!\nShort ones.", [1])}


def test_odd_rows(spark):
    line = "the same line of thirty letters"
    rows = [(1, None, 0), (2, "", 0), (None, line, 0), (4, line, 0), (4, line, 0), (5, "x" * 100_000 + "\n" + line, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, dropped_lines int")
    got = sorted(((r.doc_id, r.text, r.dropped_lines) for r in drop_repeated_lines(table).collect()), key=str)
    want = [(1, None, []), (2, "", []), (None, line, []), (4, "", [0]), (4, "", [0]), (5, "x" * 100_000, [1])]
    assert got == sorted(want, key=str)
    assert drop_repeated_lines(table.limit(0)).count() == 0
