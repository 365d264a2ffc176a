"""Find licence wording with templates that mark optional and replaceable regions.

A template is compiled into an automaton over words. It accepts a passage whose mandatory
words all stand there in order; optional regions may be missing and replaceable ones may
hold other words. The templates themselves are in :mod:`roadlens.llm.wordings`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.staging import append_columns
from roadlens.llm.wordings import TEMPLATES
from roadlens.llm.words import NOT_ALPHANUMERIC, word_blocks

#: Short notices, by label. ``<<optional>>`` opens a region that may be missing, ``<<end>>``
#: closes it, and ``<<any N>>`` stands for up to N other words.
NOTICES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}


def hash_words(text: str) -> list[int]:
    """Hashes of the words of ``text``, as scanned documents have them."""
    return [int(h) for block in word_blocks(pa.array([text]), NOT_ALPHANUMERIC, lower=True) for h in block.hashes]


@dataclass
class Automaton:
    """States are numbered; ``words`` has the moves on a given word, ``free`` those on any
    word and ``skips`` those without a word. The last state accepts."""

    label: str
    words: list[dict[int, int]] = field(default_factory=lambda: [{}])
    free: list[int | None] = field(default_factory=lambda: [None])
    skips: list[list[int]] = field(default_factory=lambda: [[]])
    prefix: list[int] = field(default_factory=list)

    def add(self, word: int | None) -> None:
        self.words.append({})
        self.free.append(None)
        self.skips.append([])
        if word is None:
            self.free[-2] = len(self.words) - 1
        else:
            self.words[-2][word] = len(self.words) - 1

    def _reach(self, states: Iterable[int]) -> set[int]:
        found, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in found:
                found.add(state)
                todo += self.skips[state]
        return found

    def match(self, hashes: np.ndarray, start: int, end: int) -> int:
        """End of the longest accepted passage that begins at ``start``, or -1."""
        last, states, final = -1, self._reach([0]), len(self.words) - 1
        while states:
            if final in states:
                last = start
            if start == end:
                break
            word = int(hashes[start])
            moves = [self.words[s].get(word) for s in states] + [self.free[s] for s in states]
            states = self._reach(m for m in moves if m is not None)
            start += 1
        return last


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template. It must begin with a mandatory word."""
    out, opened = Automaton(label), None
    for part in re.split(r"(<<[^>]*>>)", template):
        if part == "<<optional>>":
            opened = len(out.words) - 1
        elif part == "<<end>>":
            out.skips[opened].append(len(out.words) - 1)
        elif part.startswith("<<any "):
            begins = len(out.words) - 1
            for _ in range(int(part[6:-2])):
                out.add(None)
            for state in range(begins, len(out.words) - 1):
                out.skips[state].append(len(out.words) - 1)
        else:
            for word in hash_words(part):
                out.add(word)
                if len(out.prefix) == len(out.words) - 2 and opened is None:
                    out.prefix.append(word)
    if not out.prefix:
        raise ValueError(f"the template of {label} must begin with a mandatory word: {template[:60]}")
    return out


def _passages(automaton: Automaton, hashes: np.ndarray, first: np.ndarray) -> Iterable[tuple[int, int, int]]:
    """Document, begin and end of each accepted passage. Only places where the first
    mandatory words stand are tried."""
    n = len(hashes) - len(automaton.prefix) + 1
    if n <= 0:
        return
    here = np.ones(n, bool)
    for i, word in enumerate(automaton.prefix[:4]):
        here &= hashes[i : i + n] == np.uint64(word)
    for start in np.flatnonzero(here):
        doc = int(np.searchsorted(first, start, side="right")) - 1
        if (end := automaton.match(hashes, int(start), int(first[doc + 1]))) > 0:
            yield doc, int(start), end


LICENSE_COLUMNS = (
    "n_words long, n_notices long, first_word long, last_word long, notice_labels string, labels string, score double"
)


def find_licenses(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, templates: dict[str, list[str]] | None = None, *, text: str = "text"
) -> DataFrame:
    """``docs`` with the licence wording of each whole text.

    n_notices: places where a notice stands; first_word and last_word: their smallest and
    largest first word, counted from 0, or null. labels: those of notices and templates,
    notice_labels: those of notices alone; both distinct, sorted and joined by commas.
    score: share of the text's words that belong to licence wording. Words are runs of
    letters, digits and characters beyond ASCII, A to Z in lower case. Null and empty texts
    have no words and score 0.
    """
    plain = [compile_template(k, t) for k, texts in (NOTICES if notices is None else notices).items() for t in texts]
    marked = [compile_template(k, t) for k, texts in (TEMPLATES if templates is None else templates).items() for t in texts]

    def scan(column: pa.Array) -> list[pa.Array]:
        out = []
        for block in word_blocks(column, NOT_ALPHANUMERIC, lower=True):
            counts = np.diff(block.first)
            starts: dict[int, list[int]] = {}
            base: dict[int, set[str]] = {}
            every: dict[int, set[str]] = {}
            spans: dict[int, list[tuple[int, int]]] = {}
            for automaton in plain + marked:
                notice = any(automaton is a for a in plain)
                for doc, start, end in _passages(automaton, block.hashes, block.first):
                    every.setdefault(doc, set()).add(automaton.label)
                    spans.setdefault(doc, []).append((start, end))
                    if notice:
                        base.setdefault(doc, set()).add(automaton.label)
                        starts.setdefault(doc, []).append(start - int(block.first[doc]))
            for doc, n in enumerate(counts.tolist()):
                at, covered, reached = starts.get(doc), 0, -1
                for start, end in sorted(spans.get(doc, [])):
                    covered += max(0, end - max(start, reached))
                    reached = max(reached, end)
                out.append(
                    (n, len(at or ()), min(at) if at else None, max(at) if at else None, ",".join(sorted(base.get(doc, ()))),
                     ",".join(sorted(every.get(doc, ()))), covered / max(n, 1))
                )
        types = (pa.int64(),) * 4 + (pa.string(), pa.string(), pa.float64())
        return [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]

    return append_columns(docs, text, LICENSE_COLUMNS, scan)
