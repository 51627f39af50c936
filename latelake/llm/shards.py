"""Shards of near equal bytes, cut at sampled splitters; copies of a text share one.

Rows are ordered by a hash of their text, so copies lie side by side. Keys
drawn with a chance in proportion to their row's size give the splitters of
many small ranges. A text that holds a splitter is a group with a range of its own,
as every text is that fills a range. Such groups are placed whole, the heaviest first,
each on the emptiest shard; only one that outweighs a shard is spread over several.
Then the other ranges fill the shards up to one level.

Everything here runs on DataFrame functions. The driver sees one row for each
piece of a range, at most three for each of ``MOST_RANGES``.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelake.llm.work import stored

ROWS_PER_RANGE = 500_000
LEAST_RANGES, MOST_RANGES = 512, 2048
DRAWS_PER_RANGE = 64
#: Keys have 53 bits, since Spark finds percentiles among doubles.
KEY_SHIFT = 11


def splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Keys at the quantiles of all bytes, from draws weighted by size."""
    share = F.col("size") * F.lit(DRAWS_PER_RANGE * ranges / total)
    chance = F.xxhash64(F.lit("draw"), "key", "doc_id") / F.lit(2.0 ** 64) + 0.5
    draws = (rows.withColumn("draws", F.floor(share + chance).cast("int")).where("draws > 0")
             .select(F.explode(F.array_repeat("key", F.col("draws"))).alias("key")))
    at = [i / ranges for i in range(1, ranges)]
    return draws.agg(F.percentile_approx("key", at, 20 * ranges)).first()[0] or []


def range_table(cuts: list[int]) -> tuple[list[int], list[int], list[bool]]:
    """First key, number of pieces and whether it is a group's own, for each range of the cuts.

    A key that is drawn as several cuts fills several ranges, and is divided into as many pieces.
    """
    pieces, times = {0: 1}, Counter(cuts)
    for key in sorted(times):
        pieces[key] = times[key]
        pieces[key + 1] = 1
    return list(pieces), list(pieces.values()), [key in times for key in pieces]


def spans(groups: list[int], rest: int, shards: int) -> list[tuple[int, int]]:
    """Bytes and shard of each stretch, when the groups and then the rest are laid end to end.

    ``groups`` are in falling order. The rest goes where it brings all shards to one
    level, as far as the groups allow.
    """
    full = -(-(sum(groups) + rest) // shards)
    load, found = [0] * shards, []

    def put(size: int, shard: int) -> None:
        if size:
            load[shard] += size
            found.append((size, shard))

    for group in groups:
        while group > full:
            shard = load.index(min(load))
            taken = min(group, full - load[shard])
            put(taken, shard)
            group -= taken
        put(group, load.index(min(load)))
    ascending = [0, *accumulate(sorted(load))]
    level = min(-(-(rest + ascending[k]) // k) for k in range(1, shards + 1))
    for shard in range(shards):
        put(max(0, level - load[shard]), shard)
    return found


def _constants(values: list[int]) -> Column:
    """The values as one array, which Spark evaluates once however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(key: Column, firsts: list[int]) -> Column:
    """The number of the last range that starts at or before ``key``: a binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(firsts).bit_length()))])
    table = _constants(firsts)

    def step(at: Column, width: Column) -> Column:
        fits = (at + width < len(firsts)) & (F.get(table, at + width) <= key)
        return F.when(fits, at + width).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def shards_of_equal_bytes(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near equal bytes.

    A row weighs the UTF-8 bytes of its text plus one; a null text has none.
    Returns the row's key, size, text_crc32 (0 for a null or empty text), law
    (``bytes``), shard, slot (its place in the shard, from 0 without gaps) and
    grown_shard, which is null: under this law another shard moves every
    boundary. All copies of a text share a shard, unless they outweigh a whole
    one; null and empty texts count as copies. Shards differ by little more than the
    rows at their boundaries, but for groups of copies too heavy to be evened
    out. Repeated rows and null keys each keep their place; an empty table
    gives no rows.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(content), KEY_SHIFT).alias("key")), "shard-sizes")
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()

    firsts, pieces, alone = range_table(splitters(rows, total, min(MOST_RANGES, max(LEAST_RANGES, n // ROWS_PER_RANGE))))
    first_piece = [0, *accumulate(pieces)]
    rows = (rows.withColumn("range", _range_of(F.col("key"), firsts))
            .withColumn("piece", (F.get(_constants(first_piece), F.col("range"))
                                  + F.pmod(F.xxhash64("doc_id"), F.get(_constants(pieces), F.col("range")))).cast("int")))
    found = {r.piece: r.bytes for r in rows.groupBy("piece").agg(F.sum("size").alias("bytes")).collect()}
    weights = [sum(found.get(p, 0) for p in range(a, b)) for a, b in zip(first_piece, first_piece[1:])]

    # All bytes on one line: the groups from the heaviest on, then the other ranges.
    line = sorted(range(len(firsts)), key=lambda r: (not alone[r], -weights[r] if alone[r] else r))
    starts, at = [0] * first_piece[-1], 0
    for piece in (p for r in line for p in range(first_piece[r], first_piece[r + 1])):
        starts[piece] = at
        at += found.get(piece, 0)
    groups = [weights[r] for r in line if alone[r]]
    stretches = spans(groups, at - sum(groups), shards) or [(1, 0)]
    stretch_starts = [0, *accumulate(size for size, _ in stretches)][:-1]

    in_order = Window.partitionBy("piece").orderBy("key", "doc_id")
    copies = Window.partitionBy("piece", "key")
    place = (rows.withColumn("end", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("weight", F.sum("size").over(copies)).withColumn("last", F.max("end").over(copies)))
    # A group's rows go by their own place, since it may be spread; other copies go by the middle of all.
    middle = F.when(F.get(_constants([int(a) for a in alone]), F.col("range")) == 1, F.col("end") - F.ceil(F.col("size") / 2)).otherwise(
        F.col("last") - F.ceil(F.col("weight") / 2))
    stretch = _range_of(F.get(_constants(starts), F.col("piece")) + middle, stretch_starts)
    placed = stored(place.withColumn("shard", F.get(_constants([shard for _, shard in stretches]), stretch).cast("int")).select(
        "doc_id", "size", "text_crc32", "piece", "shard",
        F.row_number().over(Window.partitionBy("piece", "shard").orderBy("key", "doc_id")).alias("row")), "shard-places")
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return placed.join(before, ["shard", "piece"]).select(
        F.col("doc_id").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("row") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
