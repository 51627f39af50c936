"""Best texts for many short items at once, by a search turned around.

The items are few and the texts many, so the inverted index is built over the
items' terms and sent to the executors. Each text then streams through it: its
term counts give its scores for all items that share a term, and every task
keeps a bounded heap for each item. The heaps' rows are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.llm.words import LETTERS_AND_DIGITS, Words, blocks, words
from latelake.llm.work import stored

#: Items' terms in one index, about; more items take further passes over the texts.
PASS_TERMS = 2_000_000
#: Scores that are worked out at once.
CELLS = 2_000_000

#: Longest runs of letters, digits and characters beyond ASCII.
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Index:
    """For each term of the items, in the order of its hash, the numbers of the items that have it."""

    vocabulary: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray
    items: int

    @staticmethod
    def of(items: np.ndarray, terms: pa.Array) -> Index:
        """From pairs of an item's number and a term."""
        vocabulary, term = np.unique(words(terms, LETTERS_AND_DIGITS).hashes, return_inverse=True)
        order = np.argsort(term, kind="stable")
        return Index(vocabulary, np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), items[order], int(items.max()) + 1)

    def term_counts(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and occurrences for every term of the index in each text, by text."""
        at = np.minimum(np.searchsorted(self.vocabulary, found.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == found.hashes
        pairs, counts = np.unique(found.owner()[known] * len(self.vocabulary) + at[known], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), counts


def _statistics(docs: DataFrame, index: Index) -> tuple[int, int, np.ndarray]:
    """Texts with a term, all terms of all texts, and the texts that hold each term of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two totals, then one count for each term.
        totals = np.zeros(len(shared.value.vocabulary) + 2, np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                found = words(block.column("text"), LETTERS_AND_DIGITS)
                totals[0] += np.count_nonzero(np.diff(found.bounds))
                totals[1] += len(found.hashes)
                np.add.at(totals, shared.value.term_counts(found)[1] + 2, 1)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(totals[place])], names=["place", "total"])

    sums = docs.select("text").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(len(index.vocabulary) + 2, np.int64)
    totals[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return int(totals[0]), int(totals[1]), totals[2:]


class Heaps:
    """The ``most`` best texts of each item: highest score first, then smallest key, null keys last."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.heaps: list[list[tuple[int, float]]] = [[] for _ in range(items)]
        # The score and key that a text must beat once an item's heap is full.
        self.score = np.zeros(items, np.int64)
        self.key = np.full(items, np.iinfo(np.int64).min)

    def update(self, scores: np.ndarray, keys: list[int | None]) -> None:
        """Take scores of texts (rows) for items (columns)."""
        numbers = np.array([np.iinfo(np.int64).max if k is None else k for k in keys], np.int64)[:, None]
        for text, item in np.argwhere((scores > self.score) | (scores == self.score) & (numbers <= self.key)).tolist():
            heap, key = self.heaps[item], keys[text]
            entry = int(scores[text, item]), -math.inf if key is None else -key
            if len(heap) < self.most:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.most:
                score, least = heap[0]
                self.score[item], self.key[item] = score, np.iinfo(np.int64).max if least == -math.inf else -least

    def rows(self) -> pa.RecordBatch:
        rows = [(item, None if key == -math.inf else -key, score) for item, heap in enumerate(self.heaps) for score, key in heap]
        item, key, score = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, key, score)], names=["item", "key", "score"])


def _best(docs: DataFrame, index: Index, most: int) -> DataFrame:
    """Each task's best texts for each item number: item, key and score."""
    texts, terms, holders = _statistics(docs, index)
    # Python's logarithm, since the weight is rounded down.
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = shared.value
        heaps, lengths = Heaps(index.items, most), np.diff(index.bounds)
        for batch in batches:
            for block in blocks(batch, "text"):
                found = words(block.column("text"), LETTERS_AND_DIGITS)
                text, term, count = index.term_counts(found)
                size = np.diff(found.bounds)[text]
                share = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * (10 + 90 * size * texts // max(terms, 1))))
                keys, step = block.column("key").to_pylist(), max(1, CELLS // index.items)
                present = np.unique(text)
                for part in (present[i : i + step] for i in range(0, len(present), step)):
                    a, b = np.searchsorted(text, [part[0], part[-1] + 1])
                    scores = np.zeros((len(part), index.items), np.int64)
                    _add(scores, np.searchsorted(part, text[a:b]), term[a:b], share[a:b], index, lengths)
                    heaps.update(scores, [keys[i] for i in part.tolist()])
        yield heaps.rows()

    return docs.mapInArrow(run, "item long, key long, score long")


def _add(scores: np.ndarray, text: np.ndarray, term: np.ndarray, share: np.ndarray, index: Index, lengths: np.ndarray) -> None:
    """Add each text's share of a term to its scores for all items with the term."""
    ends = np.cumsum(lengths[term])
    start = 0
    while start < len(term):
        # As many postings as there may be scores, one term's at least.
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CELLS, side="right")))
        n = lengths[term[start:stop]]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item = index.postings[np.repeat(index.bounds[term[start:stop]], n) + within]
        np.add.at(scores, (np.repeat(text[start:stop], n), item), np.repeat(share[start:stop], n))
        start = stop


def best_texts(docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` whole texts that score highest for each item.

    Terms are words of letters, digits and characters beyond ASCII, A-Z in
    lower case. A term weighs more the fewer texts hold it, and counts for
    less in longer texts and with each repetition. Scores are whole numbers.

    Returns the item's key, rank (from 1), the text's key (a whole number) and
    score, for scores above 0. Equal scores are ranked by the text's key, null
    last. Rows of ``docs`` are ranked each by itself, repeated ones too; rows
    of one item key make one item, and so do those without a key. Null,
    empty and wordless texts and items find nothing.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    lowered = F.translate(F.col(item_text).cast("string"), _UPPER, _LOWER)
    terms = stored(items.select(F.col(item_key).alias("item"), F.explode(F.regexp_extract_all(lowered, F.lit(_TERM), F.lit(0))).alias("term")).distinct(), "terms")
    passes = -(-terms.count() // PASS_TERMS)
    found = None
    for number in range(passes):
        pairs = terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow()
        if not len(pairs):
            continue
        names = pairs["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        index = Index.of(names.indices.to_numpy().astype(np.int64), pairs["term"].combine_chunks())
        ids = docs.sparkSession.createDataFrame(pa.table({"name": names.dictionary, "item": pa.array(range(index.items), pa.int64())}))
        best = _best(texts, index, most).join(ids, "item").select("name", "key", "score")
        found = best if found is None else found.union(best)
    if found is None:
        found = items.select(F.col(item_key).alias("name"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("name").orderBy(F.col("score").desc(), F.col("key").asc_nulls_last())
    return (found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select(F.col("name").alias(item_key), "rank", F.col("key").alias(key), "score"))
