"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

Texts are dealt into shards that are scanned in turn, again and again. Words
are counted from the first scan on. A longer phrase is counted as soon as both
phrases that are one word shorter have reached the wanted count, without waiting
for a full pass, and until each shard has been scanned once more. So phrases of several
lengths are counted in one scan, and each is counted over all texts exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelake.llm.words import Words, blocks, byte_class, run_hashes, words
from latelake.llm.work import stored
from latelake.operators.marks import part_by_hash
from latelake.session import work_dir

#: Parts of the texts that are scanned in turn.
SHARDS = 3
#: Each phrase has one of this many slots. A slot holds the scan in which one of its phrases first
#: reached the wanted count. Phrases that share a slot are counted needlessly at worst.
SLOTS = 1 << 24
_SLOT_SHIFT = 64 - 24
#: Places for phrases that a task has worded, to word most of them once only.
WORDED = 1 << 20

_END_OF_PIECE = byte_class((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
_WORD = ~(_END_OF_PIECE | byte_class((0x09, 0x09), (0x20, 0x20)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

def _spaced(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case with one blank between, and where each begins and ends."""
    lengths = found.ends - found.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    data = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data[np.repeat(starts, lengths) + within] = _LOWER[found.data[np.repeat(found.starts, lengths) + within]]
    return data, starts, starts + lengths


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Parts of UTF-8 bytes as strings."""
    lengths = ends - starts
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(taken))


def _language_codes(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    coded = langs.dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[coded.indices.to_numpy()]


@dataclass
class Phrases:
    """All phrases of a block's texts, as 64-bit hashes of a language and its words, by their first word."""

    found: Words
    words: np.ndarray
    joined: np.ndarray

    @staticmethod
    def of(block: pa.RecordBatch) -> Phrases:
        found = words(block.column("text"), _WORD)
        owner = found.owner()
        breaks = np.cumsum(_END_OF_PIECE[found.data], dtype=np.int32)[found.starts]
        codes = _language_codes(block.column("lang"))[owner]
        return Phrases(found, found.hashes ^ codes, (breaks[1:] == breaks[:-1]) & (owner[1:] == owner[:-1]))

    def sizes(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the hashes, their slots and whether the words lie in one piece."""
        whole = np.ones(len(self.words), bool)
        for size in range(1, min(longest, len(self.words)) + 1):
            if size > 1:
                whole = whole[:-1] & self.joined[size - 2 :]
            hashes = run_hashes(self.words, size)
            yield size, hashes, (hashes >> np.uint64(_SLOT_SHIFT)).astype(np.int32), whole


def _counted(block: pa.RecordBatch, reached: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """What one scan counts in a block of texts."""
    shorter = None
    for size, hashes, slots, whole in Phrases.of(block).sizes(longest):
        since = whole.astype(np.uint8)
        if shorter is not None:
            since *= np.minimum(shorter[:-1], shorter[1:]) > 0
            since *= np.maximum(shorter[:-1], shorter[1:]) + np.uint8(1)
        if not since.any():
            return
        shorter = reached[slots]
        active = (since > max(0, scan - shards)) & (since <= scan)
        phrases, at, counts = np.unique(hashes[active], return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(phrases.view(np.int64)), pa.array(np.full(len(phrases), size, np.int8)),
                                          pa.array(since[active][at].astype(np.int16)), pa.array(counts)], names=["phrase", "size", "since", "count"])


def _scan(texts: DataFrame, reached: Broadcast, scan: int, shards: int, longest: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                yield from _counted(block, reached.value, scan, shards, longest)

    return texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(run, "phrase long, size byte, since short, count long")


def _reaching(scans: list[DataFrame], scan: int, shards: int, least: int) -> DataFrame:
    """Phrases still counted in ``scan`` that have reached ``least``, with their count so far and the one ``before`` this scan.

    ``scans`` has the counts of the last ``shards`` scans. A phrase that reaches ``least`` over these has its
    share of it in one of them at least, so the many rare phrases are not added up.
    """
    counts = reduce(DataFrame.union, scans).where(F.col("since") > scan - shards)
    likely, _ = part_by_hash(counts, F.col("phrase"), counts.where(F.col("count") * shards >= least).select("phrase"))
    before = F.when(F.col("scan") < scan, F.col("count")).otherwise(0)
    return (likely.groupBy("phrase", "size", "since").agg(F.sum("count").alias("count"), F.sum(before).alias("before"))
            .where(F.col("count") >= least))


def _slots(phrases: DataFrame) -> np.ndarray:
    """The slots of the phrases.

    They come as bitmaps of 32,768 bits, so what reaches the driver is bounded by the number of slots.
    """
    number = F.shiftrightunsigned("phrase", _SLOT_SHIFT) + 1
    bitmaps = phrases.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect()
    places = [(part - 1) * 32_768 + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) for part, bits in bitmaps]
    return np.concatenate([np.zeros(0, np.int64), *places])


def _worded(texts: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """The wording of counted phrases, and each language's words.

    Returns phrase, lang, size and words, the last joined by blanks, perhaps
    with some phrases beyond those asked for; and for a null phrase, lang and n.
    """
    wanted = np.zeros(SLOTS, bool)
    wanted[_slots(phrases)] = True
    shared = texts.sparkSession.sparkContext.broadcast(wanted)
    names = ["phrase", "lang", "size", "words", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = np.zeros(WORDED, np.uint64)
        latest[0] = 1  # No phrase of place 0, not even the hash 0, counts as worded.
        for batch in batches:
            for block in blocks(batch, "text"):
                langs, made = block.column("lang"), Phrases.of(block)
                none = pa.nulls(len(langs))
                yield pa.RecordBatch.from_arrays([none.cast(pa.int64()), langs, none.cast(pa.int8()), none.cast(pa.string()),
                                                  pa.array(np.diff(made.found.bounds))], names=names)
                data, starts, ends = _spaced(made.found)
                for size, hashes, slots, whole in made.sizes(longest):
                    known = np.flatnonzero(whole & shared.value[slots])
                    phrase, at = np.unique(hashes[known], return_index=True)
                    places = (phrase & np.uint64(WORDED - 1)).astype(np.int64)
                    fresh = latest[places] != phrase
                    latest[places] = phrase
                    phrase, at = phrase[fresh], known[at[fresh]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(phrase.view(np.int64)), langs.take(pa.array(made.found.owner()[at])), pa.array(np.full(len(at), size, np.int8)),
                         _slices(data, starts[at], ends[at + size - 1]), pa.array(np.zeros(len(at), np.int64))], names=names)

    found = texts.select("lang", "text").mapInArrow(run, "phrase long, lang string, size byte, words string, n long")
    return found.groupBy("phrase", "lang", "size", "words").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = SHARDS, lang: str = "lang",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's words.

    Words are runs without blanks, tabs and ends of pieces (``.,;:!?`` and line
    breaks), A-Z in lower case. A phrase's words follow each other within a piece; overlapping
    occurrences all count. Returns two tables: lang, size (in words), phrase (joined by
    blanks) and count; and lang and n, the number of word occurrences. A null
    language is ``und``; null and empty texts have no words.
    """
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(name.alias("lang"), F.col(text).cast("string").alias("text"))
    # Copies of a text lie in one shard, but each shard still has many tasks.
    dealt = work_dir(docs.sparkSession, "shards")
    texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards))).write.partitionBy("shard").parquet(dealt)
    texts = docs.sparkSession.read.schema("lang string, text string, shard long").parquet(dealt)
    reached, scan, last = np.zeros(SLOTS, np.uint8), 0, 1
    scans, finished = [], None
    # A phrase may begin one scan after the last that reached its count, and then takes all shards.
    while scan < last + shards:
        scan += 1
        shared = docs.sparkSession.sparkContext.broadcast(reached)
        counted = _scan(texts, shared, scan, shards, longest).groupBy("phrase", "size", "since").agg(F.sum("count").alias("count"))
        scans = [*scans, stored(counted.withColumn("scan", F.lit(scan)), "phrases")][-shards:]
        shared.destroy()
        totals = stored(_reaching(scans, scan, shards, least), "phrases")
        new = _slots(totals.where((F.col("before") < least) & (F.col("size") < longest)))
        free = new[reached[new] == 0]
        reached[free] = scan
        last = scan if len(free) else last
        complete = totals.where(F.col("since") + shards - 1 == scan).select("phrase", "count")
        finished = complete if finished is None else finished.union(complete)
    worded = stored(_worded(texts, finished, longest), "phrases")
    named = worded.where("phrase IS NOT NULL").join(finished, "phrase")
    return (stored(named.select("lang", "size", F.col("words").alias("phrase"), "count"), "phrases"),
            worded.where("phrase IS NULL").select("lang", "n"))


def _part(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000, shards: int = SHARDS, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """The ``most`` collocations of each language: phrases of 2 to ``longest`` words, ``least`` times or more in it.

    A phrase cut in two scores 1000 * a * n / (l * r), rounded down, where a, l
    and r count the phrase and its parts and n all words of the language. Its lowest cut
    counts, the first of equal ones. A phrase that only ever occurs within one
    longer phrase is left out. Returns lang, rank, phrase, a, l, r, n and
    score, ranked by score, a and phrase. See :func:`frequent_phrases` for
    what words are and for null and empty values; repeated rows count each.
    """
    counts, sizes = frequent_phrases(docs, least, longest, shards, lang, text)
    phrases = counts.where("size > 1")
    # A longer phrase that holds another as often also holds one of one word more as often.
    inner = F.explode(F.array(_part(F.lit(1), F.col("size") - 1), _part(F.lit(2), F.col("size") - 1))).alias("phrase")
    within = phrases.where("size > 2").select("lang", "count", inner).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    alone = phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < count").drop("longer")

    cuts = alone.select("lang", "size", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", _part(F.lit(1), F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("size") - F.col("k")))
    parts = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    cuts = cuts.join(parts, ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    # Products of two counts fit a decimal of 38 digits.
    score = F.expr("CAST(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19))) AS LONG)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
