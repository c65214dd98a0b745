"""Line-first document cleaning.

Every line is judged by itself: lines without sentence punctuation, navigation lines
and boilerplate lines are taken out.  A document is then rejected if its lines that
failed held too much of its text, or if the whole text fails a length or repetition
rule.  What remains of an accepted document is its cleaned text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class LineRules:
    """What a line must be like, and how much a document may lose.

    ``min_words``, ``max_repeat_percent``: a text needs so many words, and at most so
    many percent of them may lie in three-word windows that the text has twice or more.
    ``max_lost_share``: share of the words that failing lines may hold.
    ``marked_share``: share of a line's words that end in the same odd mark (``!!``,
    symbols) or are separators from which a line counts as shouting or as navigation.
    ``sentence_words``: a line of this many words or more needs sentence punctuation,
    in itself or in the wrapped lines that it runs on into.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5
    marked_share: float = 0.3
    sentence_words: int = 15


# Marks that close or structure sentences, in any script.  Thai and Lao put a space between sentences instead.
_SENTENCE = regex.compile(r"[\p{Sentence_Terminal}…:;：；\u037E\u061B\u0F0D-\u0F12\u055C\u055E\u1364-\u1366]|[\p{Thai}\p{Lao}]\s+[\p{Thai}\p{Lao}]")
# What a quotation, list item or heading starts with.
_MARKER = re.compile(r"\s*(?:>\s*)*(?:[-*+•·]\s+)?(?:#{1,6}\s+)?(?=\S)")
# A word that is a separator of menu entries, or that ends in a run of symbols or shouts.
_SEPARATOR = re.compile(r"[|»›>•·/\\-]+")
_ODD_END = re.compile(r"(?:[#$%&*<>|~^]{2,}|!{2,})[.,]?$")
# Phrases of page furniture, not of prose; such a line is short.
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies"
    r"|enable javascript|sign up for our newsletter|click here to|skip to (?:main )?content|lorem ipsum",
    re.IGNORECASE,
)
BOILERPLATE_WORDS = 20


def _wrapped(lines: list[str]) -> bool:
    """Whether lines are as full as one width allows: no first word of a next line had room in the line before."""
    room = min(len(line) + 1 + len(after.split(None, 1)[0]) for line, after in zip(lines, lines[1:]))
    return max(map(len, lines)) < room


def _runs_on(lines: list[str], i: int) -> bool:
    """Whether a sentence goes on from line ``i`` to the next one: that starts in lower case, or both are wrapped like a third line beside them."""
    if not lines[i].strip() or not lines[i + 1].strip():
        return False
    if lines[i + 1].lstrip()[0].islower():
        return True
    beside = [lines[at : at + 3] for at in (i - 1, i) if 0 <= at <= len(lines) - 3]
    return any(all(map(str.strip, three)) and _wrapped(three) for three in beside)


def punctuated(lines: list[str]) -> list[bool]:
    """For each line, whether it has a sentence mark or runs on into a line that has."""
    found = [False] * len(lines)
    for i in range(len(lines) - 1, -1, -1):
        found[i] = bool(_SENTENCE.search(lines[i])) or i + 1 < len(lines) and found[i + 1] and _runs_on(lines, i)
    return found


def _is_odd(words: list[str], rules: LineRules) -> bool:
    return sum(bool(_SEPARATOR.fullmatch(w) or _ODD_END.search(w)) for w in words) > rules.marked_share * len(words)


def line_fails(line: str, has_sentence: bool, rules: LineRules) -> bool:
    """Whether a line is unpunctuated text, navigation or boilerplate; blank lines pass."""
    words = line.split()
    if not words:
        return False
    return (
        _is_odd(words, rules)
        and _is_odd(_MARKER.sub("", line, count=1).split(), rules)
        or len(words) >= rules.sentence_words
        and not has_sentence
        or len(words) <= BOILERPLATE_WORDS
        and bool(_BOILERPLATE.search(line))
    )


def text_figures(text: str) -> dict[str, int]:
    """Words and their code points, symbols, repeated lines and repeated words of a text.

    Words are runs of anything but ASCII white space.
    """
    data = text.encode()
    words = data.split()
    windows: dict[tuple[bytes, bytes, bytes], int] = {}
    repeated = bytearray(len(words))
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        first = windows.setdefault(window, i)
        if first != i:
            repeated[first : first + 3] = repeated[i : i + 3] = b"\1\1\1"
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(data) - len(data.translate(None, WHITE_SPACE))),
        "n_symbols": len(data) - len(data.translate(None, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated.count(1),
    }


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(text: str, rules: LineRules) -> dict:
    """The figures of a text, its cleaned text and both verdicts."""
    figures = text_figures(text)
    n_words = figures["n_words"]
    lines = text.split("\n")
    failed = [line_fails(line, ends, rules) for line, ends in zip(lines, punctuated(lines), strict=True)]
    lost = sum(len(line.encode().split()) for line, fails in zip(lines, failed, strict=True) if fails)
    base_failed = n_words < rules.min_words or 100 * figures["n_repeat_words"] > rules.max_repeat_percent * n_words
    return figures | {
        "n_lost_words": lost,
        "base_failed": base_failed,
        "kept": not base_failed and lost <= rules.max_lost_share * n_words,
        "clean_text": "\n".join(line for line, fails in zip(lines, failed, strict=True) if not fails),
    }


VERDICT = pa.schema(
    [(name, pa.int64()) for name in (*FIGURES, "n_lost_words")] + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("clean_text", pa.string())]
)


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text", verdict: str = "verdict") -> DataFrame:
    """Adds the column ``verdict``: a struct of figures, verdicts and the cleaned text.

    A null text counts as empty; it has no words and fails.  A column that is already
    named like ``verdict`` is replaced.
    """

    @F.arrow_udf(from_arrow_schema(VERDICT))
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([judge(t or "", rules) for t in texts.to_pylist()], pa.struct(list(VERDICT)))

    # Spark would otherwise judge every text twice: for a filter on the verdict, and for its columns.
    return docs.withColumn(verdict, judged.asNondeterministic()(docs[text]))
