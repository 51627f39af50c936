"""Language of a text by cross-parsing it against labelled text.

Each language keeps a suffix automaton of some labelled text. A new text is
parsed from left to right into the longest phrases that occur in a language's
text; a text in that language needs few of them. With n symbols of labelled
text, a phrase costs about log2(n) bits, so phrases * log2(n) per symbol
estimates the cross entropy, and the least one names the language.

Texts are parsed in segments, all segments of a block side by side in numpy.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from latelake.llm.sampling import sampled_texts
from latelake.llm.texts import kept, measured
from latelake.llm.words import joined_bytes

UNKNOWN = "und"
#: Labelled texts drawn for each language, and the symbols of them that are kept.
TEXTS_PER_LANGUAGE, SYMBOLS_PER_LANGUAGE = 200, 40_000
SEGMENT = 256
#: A longer text is no surer sign of its language than this many symbols.
SCORED_SYMBOLS = 100
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True


def suffix_automaton(symbols: bytes, size: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols`` (each below ``size``), -1 for none.

    All transitions lie in one flat array, a row for each state: workers keep
    the memory of millions of small objects long after these are gone.
    """
    blank = array("i", [-1]) * size
    following = array("i", blank)
    link, length, last = array("i", [-1]), array("i", [0]), 0
    for symbol in symbols:
        state = len(link)
        following.extend(blank)
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and following[p * size + symbol] == -1:
            following[p * size + symbol] = state
            p = link[p]
        if p != -1:
            q = following[p * size + symbol]
            if length[p] + 1 == length[q]:
                link[state] = q
            else:
                clone = len(link)
                following.extend(following[q * size : (q + 1) * size])
                link.append(link[q])
                length.append(length[p] + 1)
                while p != -1 and following[p * size + symbol] == q:
                    following[p * size + symbol] = clone
                    p = link[p]
                link[q] = link[state] = clone
        last = state
    return np.frombuffer(following, np.int32).reshape(-1, size)


def letter_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as bytes, each gap between them as one 0, and the bounds of each text."""
    data, offsets = joined_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    symbols = np.where(_LETTERS[data], data, np.uint8(0))
    keep = np.ones(len(symbols) + 1, bool)
    keep[1:-1] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    total = np.r_[0, np.cumsum(keep[:-1])]
    return symbols[keep[:-1]], total[offsets]


@dataclass(frozen=True)
class LanguageModel:
    """Labelled text of each language; languages are in ascending order."""

    languages: tuple[str, ...]
    texts: tuple[bytes, ...]

    @cached_property
    def tables(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The symbol of each byte, and for each language one step of the parse.

        A step holds the next state times two, plus one where a phrase ended.
        The last symbol pads segments and changes nothing; the one before it
        stands for bytes that no labelled text has.
        """
        used = np.unique(np.frombuffer(b"".join(self.texts), np.uint8))
        symbol = np.full(256, len(used), np.uint8)
        symbol[used] = np.arange(len(used))
        steps = []
        for text in self.texts:
            table = suffix_automaton(symbol[np.frombuffer(text, np.uint8)].tobytes(), len(used) + 2)
            start = np.where(table[0] < 0, 0, table[0])
            step = np.where(table < 0, start[None, :] * 2 + 1, table * 2)
            step[:, -1] = np.arange(len(table)) * 2
            steps.append(step.ravel())
        return symbol, steps

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of each text under each language, and the texts' symbols."""
        symbol, steps = self.tables
        found, bounds = letter_bytes(texts)
        sizes = np.diff(bounds)
        segments = -(-sizes // SEGMENT)
        first = np.r_[0, np.cumsum(segments)]
        width = int(symbol.max()) + 2
        grid = np.full((first[-1], SEGMENT), width - 1, np.uint8)
        place = np.arange(len(found)) - np.repeat(bounds[:-1], sizes) + np.repeat(first[:-1] * SEGMENT, sizes)
        grid.reshape(-1)[place] = symbol[found]
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        owner = np.repeat(np.arange(len(sizes)), segments)
        bits = np.zeros((len(self.languages), len(sizes)))
        for k, step in enumerate(steps):
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for column in columns:
                state = step[state * width + column]
                phrases += state & 1
                state >>= 1
            bits[k] = np.bincount(owner, phrases, len(sizes)) * np.log2(len(self.texts[k]) + 1)
        return bits / np.maximum(sizes, 1), sizes

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and a score from 0 to 1."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits, sizes = self.entropies(texts)
        best = bits.argmin(axis=0)
        against = np.exp2((bits.min(axis=0) - bits) * np.minimum(sizes, SCORED_SYMBOLS)).sum(axis=0)
        return [self.languages[b] if x else UNKNOWN for b, x in zip(best, lettered)], np.where(lettered, 1 / against, 0.0)


def equal_shares(texts: list[bytes], most: int) -> bytes:
    """The texts' openings, joined by 0, ``most`` symbols at most; what short texts leave goes to longer ones."""
    parts, left = [], most + 1
    for i, text in enumerate(sorted(texts, key=lambda t: (len(t), t))):
        parts.append(text[: max(0, left // (len(texts) - i) - 1)])
        left -= len(parts[-1]) + 1
    return b"\0".join(parts)


def learn_languages(labelled: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Keep some text of every language of ``labelled``.

    Up to 200 distinct texts of each language are drawn and, of these, up to
    40,000 symbols kept, an equal share of each text, so the model's size depends on the number of
    languages only. Rows with a null language or text teach nothing.
    """
    found: dict[str, list[bytes]] = {}
    for row in sampled_texts(labelled, language, TEXTS_PER_LANGUAGE, text).toLocalIterator():
        symbols = letter_bytes(pa.array([row.text]))[0].tobytes()
        found.setdefault(row.label, []).append(symbols[:SYMBOLS_PER_LANGUAGE])
    texts = {k: equal_shares(v, SYMBOLS_PER_LANGUAGE) for k, v in found.items()}
    texts = {k: v for k, v in texts.items() if re.search(rb"[^\0]", v)}
    return LanguageModel(tuple(sorted(texts)), tuple(texts[k] for k in sorted(texts)))


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: key, lang_pred and score (0 to 1).

    ``und`` with score 0 stands for texts that are null or have no letter.
    Ties go to the language that sorts first. Each row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(texts: pa.Array) -> list[pa.Array]:
        languages, scores = shared.value.predict(texts)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return measured(docs, key, text, measure, "lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text gets one of the model's languages.

    Null texts and texts without a letter go. Every other text is kept, also
    one in a language that the model never learned: it gets the nearest one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return kept(docs, text, lambda texts: pa.array([x != UNKNOWN for x in shared.value.predict(texts)[0]]))
