"""License notices found by templates with optional and replaceable parts.

A template is wording with marks: ``<<beginOptional>>``...``<<endOptional>>``
holds words that may be absent, and ``<<var;most=3>>`` stands for up to that
many words of any kind. It is compiled into an automaton over words. A text
holds the license where the automaton accepts consecutive words, that is, where
all mandatory wording matches exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelake.llm.license_wording import NOTICES
from latelake.llm.texts import measured
from latelake.llm.words import LETTERS_AND_DIGITS, word_hashes, words

#: Label and wording of the names of license families.
FAMILIES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)
_MARKS = re.compile(r"<<(beginOptional|endOptional|var;most=(\d+))>>")


@dataclass
class Automaton:
    """States and their moves: by one word, by any word, or by none."""

    by_word: list[dict[int, list[int]]] = field(default_factory=list)
    by_any: list[list[int]] = field(default_factory=list)
    by_none: list[list[int]] = field(default_factory=list)
    labels: dict[int, int] = field(default_factory=dict)

    def state(self) -> int:
        self.by_word.append({})
        self.by_any.append([])
        self.by_none.append([])
        return len(self.by_word) - 1

    def add(self, label: int, template: str) -> int:
        """Add a template and return its first state."""
        first = at = self.state()
        optional, place = [], 0
        for mark in [*_MARKS.finditer(template), None]:
            for word in word_hashes(template[place : mark.start() if mark else None], LETTERS_AND_DIGITS).tolist():
                after = self.state()
                self.by_word[at].setdefault(word, []).append(after)
                at = after
            if mark is None:
                break
            place = mark.end()
            if mark[1] == "beginOptional":
                optional.append(at)
            elif mark[1] == "endOptional":
                after = self.state()
                self.by_none[at].append(after)
                self.by_none[optional.pop()].append(after)
                at = after
            else:
                end = self.state()
                for _ in range(int(mark[2])):
                    after = self.state()
                    self.by_none[at].append(end)
                    self.by_any[at].append(after)
                    at = after
                self.by_none[at].append(end)
                at = end
        self.labels[at] = label
        return first

    def reached(self, states: set[int]) -> frozenset[int]:
        """The states and all that no further word leads to."""
        found, open_ = set(states), list(states)
        while open_:
            for state in self.by_none[open_.pop()]:
                if state not in found:
                    found.add(state)
                    open_.append(state)
        return frozenset(found)

    def moved(self, states: frozenset[int], word: int) -> frozenset[int]:
        return self.reached({n for s in states for n in (*self.by_word[s].get(word, ()), *self.by_any[s])})


class TemplateSet:
    """All templates as one automaton, entered only at words that can begin one."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.automaton = Automaton()
        firsts = [self.automaton.add(i, text) for i, (_, text) in enumerate(templates)]
        self.start = self.automaton.reached(set(firsts))
        if any(self.automaton.by_any[s] for s in self.start) or self.start & self.automaton.labels.keys():
            raise ValueError("a template must begin with a word, and may not be optional as a whole")
        self.entries = np.array(sorted({w for s in self.start for w in self.automaton.by_word[s]}), np.uint64)
        self.moves: dict[tuple[frozenset[int], int], frozenset[int]] = {}

    def matches(self, hashes: np.ndarray, start: int, end: int) -> dict[int, int]:
        """For each template that matches from word ``start`` on, the word after its longest match."""
        found: dict[int, int] = {}
        states = self.start
        for place in range(start, end):
            step = states, int(hashes[place])
            if step not in self.moves:
                if len(self.moves) > 100_000:
                    self.moves = {}
                self.moves[step] = self.automaton.moved(*step)
            states = self.moves[step]
            if not states:
                break
            found.update((self.automaton.labels[s], place + 1) for s in states if s in self.automaton.labels)
        return found


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> TemplateSet:
    return TemplateSet(templates)


def scan_licenses(docs: DataFrame, families: tuple[tuple[str, str], ...] = FAMILIES,
                  notices: tuple[tuple[str, str], ...] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find license wording in every whole text.

    Returns the key; n_words; n_base, the places where a family's name stands,
    with first_word and last_word, the least and greatest word number where one
    starts (from 0; null without any); base_labels, the families found; labels,
    the families and notices found (both distinct, sorted and joined by
    commas); and score, the share of the text's words that are part of a match.
    A notice within a longer one is a part of it ("General Public License" of
    "Lesser General Public License") and is not listed by itself.
    A null or empty text has no words and scores 0. Each row gives one row.
    """
    templates = (*families, *notices)

    def measure(texts: pa.Array) -> list[pa.Array]:
        compiled = _compiled(templates)
        found = words(texts, LETTERS_AND_DIGITS)
        counts, owner = np.diff(found.bounds), found.owner()
        rows = [[0, None, None, set(), set(), 0, 0, 0] for _ in counts]
        for place in np.flatnonzero(np.isin(found.hashes, compiled.entries)).tolist():
            text_number = owner[place]
            row, begin = rows[text_number], int(found.bounds[text_number])
            matches = compiled.matches(found.hashes, place, int(found.bounds[text_number + 1]))
            notice_end = row[7]
            for label, end in matches.items():
                if label >= len(families):
                    if end <= notice_end:
                        continue
                    row[7] = max(end, row[7])
                else:
                    row[0] += 1
                    row[1] = place - begin if row[1] is None else row[1]
                    row[2] = place - begin
                    row[3].add(compiled.names[label])
                row[4].add(compiled.names[label])
                row[5] += max(0, end - max(place, row[6]))
                row[6] = max(end, row[6])
        n, first, last, base, labels, covered, _, _ = zip(*rows)
        return [pa.array(counts, pa.int64()), pa.array(n, pa.int64()), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                pa.array([",".join(sorted(x)) for x in base], pa.string()), pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                pa.array(np.array(covered) / np.maximum(counts, 1), pa.float64())]

    return measured(docs, key, text, measure, "n_words long, n_base long, first_word long, last_word long, "
                                              "base_labels string, labels string, score double")
