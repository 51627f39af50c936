"""Benchmark passages in training texts, found with suffix arrays.

Each block of training texts is a shard with a suffix array over its words.
Every suffix of every benchmark item is looked up in it by binary search, which
gives the places where the item's next words stand. Places where an item goes on
word by word are joined to its longest verbatim matches. Runs of words that the benchmark doesn't use at all cannot
match and are left out of the array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.llm.texts import kept
from latelake.llm.words import LETTERS_AND_DIGITS, blocks, words
from latelake.llm.work import stored

#: Benchmark text that is sent to the executors at once; more takes further passes.
PASS_BYTES = 16_000_000


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``ids`` in the order of what follows them, compared over ``depth`` ids at least."""
    rank, width = np.unique(ids, return_inverse=True)[1].astype(np.int64) + 1, 1
    while width < depth and rank.max(initial=0) < len(ids):
        after = np.zeros(len(ids), np.int64)
        after[:-width] = rank[width:]
        rank = np.unique(rank * (len(ids) + 1) + after, return_inverse=True)[1].astype(np.int64) + 1
        width *= 2
    return np.argsort(rank, kind="stable")


@dataclass(frozen=True)
class Items:
    """Words of benchmark items as numbers from 1, and the windows to be looked up.

    A window is ``length`` consecutive words of an item, or all words of a
    shorter one. Items are in the order of their names, those without one last.
    """

    names: list[str | None]
    vocabulary: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owner: np.ndarray

    @staticmethod
    def of(names: list[str | None], texts: list[str | None], length: int) -> Items:
        order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
        names, texts = [names[i] for i in order], [texts[i] for i in order]
        found = words(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
        vocabulary, ids = np.unique(found.hashes, return_inverse=True)
        counts, owner = np.diff(found.bounds), found.owner()
        place = np.arange(len(ids)) - found.bounds[owner]
        windows = np.flatnonzero(place <= np.maximum(counts[owner] - length, 0))
        # Zeros after the last item end every comparison there.
        return Items(names, vocabulary, np.r_[ids + 1, np.zeros(length, np.int64)], windows, np.minimum(counts[owner[windows]], length), owner[windows])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def edge(self, ids: np.ndarray, order: np.ndarray, after: bool) -> np.ndarray:
        """For each window, where in the suffix array the suffixes that start with it begin or end."""
        low, high = np.zeros(len(self.starts), np.int64), np.full(len(self.starts), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            right = np.full(len(open_), after)
            same, step = np.arange(len(open_)), 0
            while same.size:
                ours, theirs = self.ids[self.starts[open_[same]] + step], ids[order[middle[same]] + step]
                differ = ours != theirs
                right[same[differ]] = (theirs < ours)[differ]
                step += 1
                same = same[~differ & (self.lengths[open_[same]] > step)]
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows found in texts' words: the window's number and the word where it starts."""
        if not len(self.starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        shortest, longest = int(self.lengths.min()), int(self.lengths.max())
        # A 0 after each text keeps matches within it.
        known = np.zeros(len(hashes) + len(bounds) - 1, np.int64)
        place = np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        known[place] = self.numbers(hashes)
        word = np.zeros(len(known), np.int64)
        word[place] = np.arange(len(hashes))
        edges = np.flatnonzero(np.diff(np.r_[0, known != 0, 0]))
        begins, ends = edges[::2], edges[1::2]
        runs = ends - begins >= shortest
        inside = np.zeros(len(known) + 1, np.int64)
        inside[begins[runs]] += 1
        inside[ends[runs]] -= 1
        keep = np.cumsum(inside[:-1]) > 0
        keep[ends[runs & (ends < len(known))]] = True
        ids, word = np.r_[known[keep], np.zeros(longest + 1, np.int64)], word[keep]
        order = suffix_array(ids[: len(word)], longest)
        order = order[ids[order] != 0]
        first, last = self.edge(ids, order, False), self.edge(ids, order, True)
        count = last - first
        total = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(np.arange(len(count)), count), word[order[np.repeat(first, count) + total]]

    def longest(self, window: np.ndarray, start: np.ndarray) -> tuple[int, int, str | None]:
        """The longest verbatim match among windows found in one text: its words, its first word and its item.

        Windows that follow each other in the text and in their item are one
        match. Of equal matches the first counts, then the one of the smallest name.
        """
        shift, item = start - self.starts[window], self.owner[window]
        order = np.lexsort((start, shift, item))
        window, start, shift, item = window[order], start[order], shift[order], item[order]
        begins = np.flatnonzero(np.r_[True, (np.diff(start) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0)])
        size = np.diff(np.r_[begins, len(start)]) - 1 + self.lengths[window[begins]]
        best = begins[np.lexsort((item[begins], start[begins], -size))[0]]
        return int(size.max()), int(start[best]), self.names[item[best]]


def passes(benchmark: DataFrame, key: str, text: str, length: int) -> Iterator[Items]:
    """The benchmark in parts of bounded size."""
    names, texts, size = [], [], 0
    for row in benchmark.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text")).where("text IS NOT NULL").toLocalIterator():
        names.append(row.name)
        texts.append(row.text)
        size += len(row.text)
        if size > PASS_BYTES:
            yield Items.of(names, texts, length)
            names, texts, size = [], [], 0
    yield Items.of(names, texts, length)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark wording in every whole text.

    A window is ``length`` consecutive words of an item, or a whole item that
    is shorter. Returns the key, n_words, ``spans`` (first word and the word
    after the last of each stretch covered by windows, one after the other),
    ``items`` (ids of items with a window in the text, as distinct
    strings) and the longest stretch of consecutive words of a single item:
    ``longest_match``, its words (0 without a window), ``longest_start``, the
    number of its first word in the text, and ``longest_item``. Null texts have no words, and null or wordless items no windows;
    an item without an id is found, but not listed. Each row gives one row.
    """
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"),
                        F.lit(0).cast("long").alias("longest_match"), F.lit(None).cast("long").alias("longest_start"),
                        F.lit(None).cast("string").alias("longest_item"))
    parts = passes(benchmark, item_key, item_text, length)
    items = next(parts)
    while items:
        following = next(parts, None)
        # The text goes on only if another pass needs it.
        left = found if following else found.drop("text")
        found = found.mapInArrow(_pass(found, items, left.columns), left.schema)
        found, items = stored(found, "benchmark-pass") if following else found, following
    return found.select(F.col("key").alias(key), *[c for c in found.columns if c not in ("key", "text")])


def _pass(rows: DataFrame, items: Items, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what ``items`` find to what earlier passes found."""
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                n, spans, listed, longest = _marked(shared.value, block)
                size, start, item = zip(*longest)
                made = {"key": block.column("key"), "text": block.column("text"), "n_words": pa.array(n, pa.int64()),
                        "spans": pa.array(spans, pa.list_(pa.int64())), "items": pa.array(listed, pa.list_(pa.string())),
                        "longest_match": pa.array(size, pa.int64()), "longest_start": pa.array(start, pa.int64()),
                        "longest_item": pa.array(item, pa.string())}
                yield pa.RecordBatch.from_arrays([made[c] for c in columns], names=columns)

    return run


def _marked(items: Items, block: pa.RecordBatch) -> tuple[np.ndarray, list[list[int]], list[list[str]], list[tuple[int, int | None, str | None]]]:
    """Word counts, spans, items and longest match of each text, added to what earlier passes found."""
    found = words(block.column("text"), LETTERS_AND_DIGITS)
    window, start = items.matches(found.hashes, found.bounds)
    spans, listed = block.column("spans").to_pylist(), block.column("items").to_pylist()
    longest = list(zip(*(block.column(c).to_pylist() for c in ("longest_match", "longest_start", "longest_item"))))
    owner = found.owner()[start]
    order = np.argsort(owner, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
        text = int(owner[part[0]])
        size = int(found.bounds[text + 1] - found.bounds[text])
        cover = np.zeros(size + 1, np.int64)
        np.add.at(cover, start[part] - found.bounds[text], 1)
        np.add.at(cover, start[part] - found.bounds[text] + items.lengths[window[part]], -1)
        hit = np.cumsum(cover[:-1]) > 0
        for a, b in zip(spans[text][::2], spans[text][1::2]):
            hit[a:b] = True
        spans[text] = np.flatnonzero(np.diff(np.r_[False, hit, False].astype(np.int8))).tolist()
        names = {items.names[i] for i in np.unique(items.owner[window[part]])} - {None}
        listed[text] = sorted(names | set(listed[text]))
        new = items.longest(window[part], start[part] - found.bounds[text])
        longest[text] = min([new, longest[text]], key=lambda m: (-m[0], m[1] or 0, m[2] is None, m[2] or ""))
    return np.diff(found.bounds), spans, listed, longest


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How much benchmark wording each text holds.

    Returns the key, n_words, n_hit (words within a benchmark window),
    n_items, items_sha256 (of the items' ids, sorted as strings and joined by
    commas), contaminated (n_hit > 0) and the longest verbatim match with a
    single item: its words, the number of its first word, and the item's id.
    """
    # Every second entry of spans ends a stretch that the entry before begins.
    widths = F.transform("spans", lambda x, i: F.when(i % 2 == 1, x - F.get("spans", i - 1)).otherwise(0))
    n_hit = F.aggregate(widths, F.lit(0).cast("long"), lambda a, b: a + b)
    return benchmark_matches(docs, benchmark, length, key, text).select(
        key, "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        "longest_match", "longest_start", "longest_item")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no window of the benchmark."""
    for number, items in enumerate(passes(benchmark, "item_id", "text", length)):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(texts: pa.Array, shared=shared) -> pa.Array:
            found = words(texts, LETTERS_AND_DIGITS)
            hit = np.zeros(len(texts), bool)
            hit[found.owner()[shared.value.matches(found.hashes, found.bounds)[1]]] = True
            return pa.array(~hit)

        docs = kept(stored(docs, "benchmark-pass") if number else docs, text, clean)
    return docs
