"""Counting byte-pair tokens with whole arrays of pre-tokens.

The distinct pre-tokens of a block of texts lie one after the other in one
array of symbols. Each pass finds every pre-token's pair of lowest rank and
merges it in all pre-tokens at once; a pre-token without a known pair is done.
What is left of a pre-token is its number of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from latelake.llm.splitting import spaced, splitter
from latelake.llm.texts import measured, strings
from latelake.llm.vocabulary import Vocabulary, byte_letters, received, share

#: Pre-tokens whose counts a worker remembers; beyond it, it starts anew.
REMEMBERED = 1_000_000
_NONE = np.iinfo(np.int64).max


class ArrayMerger:
    """Token counts of pre-tokens under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.size = max(ids.values()) + 1
        self.symbol = np.array([ids[c] for c in byte_letters()], np.int64)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in vocabulary.merges], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, pairs[order, 2]
        # A merge may take all its places in a pre-token at once only if what it makes opens no merge of lower rank.
        lowest = np.full(self.size, _NONE)
        rank = np.arange(len(pairs))
        np.minimum.at(lowest, pairs[:, 0], rank)
        np.minimum.at(lowest, pairs[:, 1], rank)
        self.all_at_once = lowest[pairs[:, 2]] > rank

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        coded = [w.encode("utf-8") for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        result = lengths.copy()
        symbols = self.symbol[np.frombuffer(b"".join(coded), np.uint8)]
        owner = np.repeat(np.arange(len(coded)), lengths)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rank = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], _NONE)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(np.append(rank, _NONE), starts)
            number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
            chosen = np.flatnonzero((rank == best[number[:-1]]) & (rank != _NONE))
            if not len(chosen):
                break
            chosen = self._apart(chosen, owner, rank)
            symbols[chosen] = self.merged[at[chosen]]
            left = (best != _NONE)[number]
            left[chosen + 1] = False
            result -= np.bincount(owner[chosen], minlength=len(result))
            symbols, owner = symbols[left], owner[left]
        return result

    def _apart(self, chosen: np.ndarray, owner: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Of the lowest pairs, leftmost first, those that share no symbol."""
        new_run = np.r_[True, np.diff(chosen) > 1]
        run_start = np.flatnonzero(new_run)
        place = np.arange(len(chosen)) - np.repeat(run_start, np.diff(np.append(run_start, len(chosen))))
        first = np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]
        return chosen[first | ((place % 2 == 0) & self.all_at_once[rank[chosen]])]


class TokenCounter:
    """Token counts of whole texts; remembers pre-tokens between blocks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.merger = vocabulary, ArrayMerger(vocabulary)
        self.known: dict[str, int] = {}
        before = vocabulary.tokenizer.pre_tokenizer
        self.split = splitter(spaced, lambda text: [text[a:b] for _, (a, b) in before.pre_tokenize_str(text)])

    def pieces(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and how many added tokens stand between them."""
        if not any(token in text for token in self.vocabulary.added):
            return self.split(text), 0
        parts = self.vocabulary.added_pattern.split(text)
        return [p for part in parts[::2] for p in self.split(part)], len(parts) // 2

    def counts(self, texts: list[str]) -> list[int]:
        cut = [self.pieces(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [word for word in set().union(*(words for words, _ in cut)) if word not in self.known]
        self.known.update(zip(new, self.merger.counts(new).tolist()))
        return [sum(map(self.known.__getitem__, words)) + extra for words, extra in cut]


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text: key, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Counts are those of the vocabulary's tokenizer without begin, end or other
    added marks; marks that a text itself holds count as one token. A null
    text counts as empty: no bytes, no tokens. Each row of ``docs`` gives one
    row, repeated rows and null keys included.
    """
    shared = share(docs.sparkSession, vocabulary_path)

    def measure(texts: pa.Array) -> list[pa.Array]:
        vocabulary = received(shared)
        if id(vocabulary) not in _counters:
            _counters[id(vocabulary)] = TokenCounter(vocabulary)
        found = strings(texts)
        n = np.array(_counters[id(vocabulary)].counts(found), np.int64)
        return [pa.array([len(t.encode("utf-8")) for t in found], pa.int64()), pa.array(n), pa.array(n > limit)]

    return measured(docs, key, text, measure, "n_bytes long, n_tokens long, over_limit boolean")
