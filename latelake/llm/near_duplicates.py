"""Groups of texts whose word shingles are similar, joined exactly.

1. Texts with equal sets of shingles become one node.
2. Shingles that many sets may be indexed by form the frequent class.
3. Each set is indexed by its signatures (see ``signatures``); sets that share
   one are candidates. A short list of sets gives its pairs. The sets of a long
   list are nearly all alike: they join a family. Its sets are compared with a few
   pivots first. Only those that are still apart from its largest group are then
   compared with all others, in blocks.
4. Candidates are compared by their whole sets, and links joined to groups.

No list is cut short and no pair is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelake.llm.components import connected_components
from latelake.llm.signatures import most_missing, signatures
from latelake.llm.words import NOT_SPACE, blocks, shingle_sets, words
from latelake.llm.work import stored

#: Sets from which a shingle counts as frequent, and the longest list that gives pairs.
FREQUENT, LONGEST_LIST = 8, 16
#: Sets of a family that are compared at once, and those that all others are compared with first.
FAMILY_BLOCK, PIVOTS = 128, 8
#: Bits of the map of frequent shingles. Numbers that share a bit are treated alike, which costs time, not links.
MAP_BITS = 26
_BUFFER = 500_000


def set_number(shingles: np.ndarray) -> int:
    """A number for a set of shingles; sets with equal numbers are taken as equal. 0 for none."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) or 1 if len(shingles) else 0


def numbered_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list[int], list[np.ndarray]]]:
    """Blocks of rows with the number and the shingles of each text."""
    for batch in batches:
        for block in blocks(batch, "text"):
            found, bounds = shingle_sets(words(block.column("text"), NOT_SPACE), length)
            sets = np.split(found, bounds[1:-1])
            yield block, [set_number(s) for s in sets], sets


def distinct_sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Numbers and shingles of the sets of each block, without those that this task has just had."""
    seen: set[int] = set()
    for _, numbers, sets in numbered_sets(batches, length):
        fresh = {n: s for n, s in zip(numbers, sets) if n and n not in seen}
        seen = (seen if len(seen) < 200_000 else set()) | fresh.keys()
        yield list(fresh.items())


def bit_map(numbers: DataFrame) -> Broadcast:
    """A map of fixed size with the bits of all numbers in the only column of ``numbers``."""
    place = F.col(numbers.columns[0]).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    parts = numbers.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in parts.collect():
        bits[row.part << 12 : (row.part + 1) << 12] = np.frombuffer(row.bits, np.uint8)
    return numbers.sparkSession.sparkContext.broadcast(bits)


def on_map(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = numbers.astype(np.uint64) & np.uint64((1 << MAP_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_shingles(texts: DataFrame, length: int, percent: int) -> Broadcast:
    """A map of the shingles by which more than ``FREQUENT`` sets may be indexed.

    A set is indexed by its first shingles in the order of their hashes; twice
    as many are counted, so that few of those that step in for frequent ones
    are missed. A missed one only makes a list long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fresh in distinct_sets(batches, length):
            first = [s[: 2 * most_missing(len(s), percent) + 2] for _, s in fresh]
            shingles, counts = np.unique(np.concatenate([*first, np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], names=["shingle", "sets"])

    counts = texts.mapInArrow(run, "shingle long, sets long").groupBy("shingle").agg(F.sum("sets").alias("sets"))
    return bit_map(counts.where(F.col("sets") > FREQUENT).select("shingle"))


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


def gathered(signature: np.ndarray, node: np.ndarray, size: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, ...]:
    """Index rows in order, where each list over ``LONGEST_LIST`` keeps one row for all.

    The others are returned as rows that name that row's set as their family.
    """
    order = np.lexsort((node, signature))
    signature, node, size, family = signature[order], node[order], size[order], family[order]
    starts = _run_starts(signature)
    counts = np.diff(np.append(starts, len(signature)))
    head = np.repeat(node[starts], counts)
    long = np.repeat(counts > LONGEST_LIST, counts)
    later = long.copy()
    later[starts] = False
    first = long & ~later
    family = np.where(later, head, np.where(first & (family == 0), node, family))
    # A row that is settled moves to a list of its own.
    return np.where(later, node ^ head, signature), node, size, family, later


def index_rows(texts: DataFrame, length: int, percent: int, frequent: Broadcast) -> DataFrame:
    """signature, node, size and family of every set's signatures.

    ``family`` is 0 for a plain row. Otherwise the row stands for a long list:
    it links its set with the set that ``family`` names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            found = np.concatenate(parts).view(np.int64)
            counts = [len(p) for p in parts]
            columns = gathered(found, np.repeat(np.array(nodes, np.int64), counts), np.repeat(np.array(sizes, np.int32), counts), np.zeros(len(found), np.int64))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:4]], names=["signature", "node", "size", "family"])

        parts, nodes, sizes, total = [], [], [], 0
        for fresh in distinct_sets(batches, length):
            for number, shingles in fresh:
                parts.append(signatures(shingles, on_map(shingles, frequent.value), percent))
                nodes.append(number)
                sizes.append(len(shingles))
                total += len(parts[-1])
            if total > _BUFFER:
                yield rows()
                parts, nodes, sizes, total = [], [], [], 0
        if parts:
            yield rows()

    return texts.mapInArrow(run, "signature long, node long, size int, family long")


def whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never part rows with the same value of ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        start = int(np.searchsorted(values, values[-1]))
        if start or (held and held[-1].column(column)[0].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def candidates(index: DataFrame, percent: int) -> DataFrame:
    """a, b and family: pairs of sets that share a signature, or links of a family."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "signature"):
            signature, node, size, family, later = gathered(*(table.column(c).to_numpy() for c in ("signature", "node", "size", "family")))
            linked = (family != 0) & (family != node)
            found = [(node[linked], family[linked], np.ones(linked.sum(), bool))]
            # A list with a row that stands for many links its other sets with that one.
            starts = _run_starts(signature)
            lengths = np.diff(np.append(starts, len(signature)))
            stands = np.repeat(np.maximum.reduceat(((family != 0) & ~later).astype(np.int8), starts) > 0, lengths) if len(starts) else linked
            head = np.repeat(node[starts], lengths)
            join = stands & (head != node) & ~later
            found.append((node[join], head[join], np.ones(join.sum(), bool)))
            plain = ~stands & ~later
            for step in range(1, LONGEST_LIST):
                same = np.flatnonzero(plain[step:] & (signature[step:] == signature[:-step]) & (node[step:] != node[:-step]))
                if not len(same) and step > 1:
                    break
                a, b = size[same], size[same + step]
                same = same[100 * np.minimum(a, b).astype(np.int64) >= percent * np.maximum(a, b).astype(np.int64)]
                found.append((node[same], node[same + step], np.zeros(len(same), bool)))
            a, b, kind = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(kind)], names=["a", "b", "family"])

    return index.repartition("signature").sortWithinPartitions("signature").mapInArrow(run, "a long, b long, family boolean").distinct()


def _block(parts: str) -> Column:
    """The block of a family's set, out of as many as the column ``parts`` says."""
    return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")


def _blocks_of(count: Column) -> Column:
    return F.ceil(count / FAMILY_BLOCK).cast("int")


def _all_pairs(sets: DataFrame) -> DataFrame:
    """Tasks that compare all sets (root, node, parts) of a root with each other, by pairs of blocks."""
    dealt = sets.withColumn("own", _block("parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return dealt.select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("task"), side.alias("side"), "node")


def families(pairs: DataFrame) -> DataFrame:
    """root, node and parts: the sets that lists of a family connect, and the number of their family's blocks."""
    members = connected_components(pairs.where("family")).select("root", "node")
    return members.join(members.groupBy("root").agg(_blocks_of(F.count(F.lit(1))).alias("parts")), "root")


def first_comparisons(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """task, side and node: sets on side 0 of a task are compared with those on side 1, those on side 2 with all.

    Pairs and families of one block are compared as a whole. The sets of a
    larger family are compared with a few of them, its pivots.
    """
    near = pairs.where("NOT family")
    plain = near.select(F.xxhash64("a").alias("task"), F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("a").alias("node")), F.struct(F.lit(1).alias("side"), F.col("b").alias("node")))).alias("x"))
    large = members.where("parts > 1")
    by_hash = Window.partitionBy("root").orderBy(F.xxhash64("node", F.lit("pivot")), "node")
    pivots = (large.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= PIVOTS)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    task = F.xxhash64("root", "part", F.lit("pivots")).alias("task")
    return (plain.select("task", "x.side", "x.node").union(_all_pairs(members.where("parts = 1")))
            .union(large.withColumn("part", _block("parts")).select(task, F.lit(0), "node"))
            .union(pivots.select(task, F.lit(1), "node")).distinct())


def last_comparisons(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for what the pivots leave open in larger families.

    Sets that ``links`` join to a family's largest group need no comparison
    among themselves. Each set outside it is compared with all of the family.
    """
    grouped = (members.where("parts > 1").select("root", "node")
               .join(connected_components(links).select("node", F.col("root").alias("group")), "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    sizes = grouped.groupBy("root", "group").agg(F.count(F.lit(1)).alias("sets"))
    largest = sizes.groupBy("root").agg(F.max(F.struct("sets", "group")).alias("most"), F.sum("sets").alias("sets")).select(
        "root", F.col("most.group").alias("main"), _blocks_of(F.col("most.sets")).alias("main_parts"),
        _blocks_of(F.col("sets") - F.col("most.sets")).alias("parts"))
    dealt = grouped.join(largest.where("parts > 0"), "root")
    inside, outside = dealt.where("group = main"), dealt.where("group != main")
    task = F.xxhash64("root", "own", "other", F.lit("main")).alias("task")
    left = outside.withColumn("own", _block("parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("main_parts") - 1)))
    right = inside.withColumn("other", _block("main_parts")).withColumn("own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return _all_pairs(outside).union(left.select(task, F.lit(0), "node")).union(right.select(task, F.lit(1), "node"))


def similar_links(texts: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """a and b: links that connect all sets that chains of similar sets connect."""
    members = stored(families(pairs), "families")
    links = stored(verified(texts, stored(first_comparisons(pairs, members), "comparisons"), length, percent), "similar")
    if members.where("parts > 1").isEmpty():
        return links
    left_open = stored(last_comparisons(members, links), "comparisons")
    return links if left_open.isEmpty() else links.union(verified(texts, left_open, length, percent))


def forest(nodes: list[int], left: list[int], right: list[int], sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets on the left and on the right, without those that others imply."""
    root = list(range(len(nodes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    joined, bounds = np.concatenate([sets[j] for j in right]), np.cumsum([0, *(len(sets[j]) for j in right[:-1])])
    for i in left:
        own = sets[i]
        shared = np.add.reduceat((own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined).astype(np.int64), bounds)
        alike = 100 * shared >= percent * (sizes[i] + sizes[right] - shared)
        for k in np.flatnonzero(alike).tolist():
            a, b = top(i), top(right[k])
            if a != b:
                root[a] = b
                links.append((nodes[i], nodes[right[k]]))
    return links


def verified(texts: DataFrame, tasks: DataFrame, length: int, percent: int) -> DataFrame:
    """a and b: links between sets that are ``percent`` similar.

    Sets travel as the upper 32 bits of their shingles' hashes. Of two sets of n
    shingles, about n * n / 2 ** 32 differing ones share these bits and count as
    equal: none as a rule, some 230 in a million. That can add a link only where
    the sets are as few shingles short of the threshold.
    """
    needed = bit_map(tasks.select("node"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fresh in distinct_sets(batches, length):
            wanted = on_map(np.array([n for n, _ in fresh], np.int64), needed.value)
            found = [(n, (s >> np.uint64(32)).astype(np.uint32).tobytes()) for (n, s), w in zip(fresh, wanted) if w]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], names=["node", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "task"):
            table = table.combine_chunks()
            task, side, node = (table.column(c).to_numpy() for c in ("task", "side", "node"))
            sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in table.column("shingles")]
            links = []
            for start, end in zip(starts := _run_starts(task), np.append(starts[1:], len(task))):
                sides, sizes = side[start:end], np.array([len(s) for s in sets[start:end]])
                left, right = np.flatnonzero(sides != 1), np.flatnonzero(sides != 0)
                if len(left) and len(right):
                    links += forest(node[start:end].tolist(), left.tolist(), right.tolist(), sets[start:end], sizes, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    sets = texts.mapInArrow(shingles, "node long, shingles binary").dropDuplicates(["node"])
    return (tasks.join(sets, "node").repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long"))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every text: key, n_shingles, component_id and node.

    Words are what white space parts, with A-Z as a-z. A text's set has its
    distinct runs of ``length`` words; a shorter text has its whole sequence as
    one. Texts are linked if their sets share at least ``percent`` of their
    union (50 to 100), and component_id is the least key that links lead to,
    the text's own included. Null texts and texts without words have no
    shingles and are linked with nothing: component_id is their own key, node
    is 0. Rows with a null key take part; a group of nothing else has a null
    component_id. ``node`` numbers the distinct sets. Each row gives one row.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, numbers, sets in numbered_sets(batches, length):
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(numbers, pa.int64())], names=["key", "n_shingles", "node"])

    members = stored(rows.mapInArrow(run, rows.select("key", F.lit(0).cast("long").alias("n_shingles"), F.lit(0).cast("long").alias("node")).schema), "sets")
    pairs = stored(candidates(index_rows(texts, length, percent, frequent_shingles(texts, length, percent)), percent), "candidates")
    roots = connected_components(similar_links(texts, pairs, length, percent))

    nodes = members.where("node != 0").groupBy("node").agg(F.min("key").alias("least")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = nodes.groupBy("root").agg(F.min("least").alias("group"))
    found = members.join(nodes.join(groups, "root").select("node", "group"), "node", "left")
    return found.select(F.col("key").alias(key), "n_shingles", F.when(F.col("node") == 0, F.col("key")).otherwise(F.col("group")).alias("component_id"), "node")


def one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar texts, the one with the least key; all columns.

    Texts without words are in no group and stay. Of repeated rows one stays.
    """
    groups = similar_groups(docs, length, percent, key, text)
    least = groups.where("node != 0").groupBy("component_id").agg(F.min(F.struct(F.col(key).alias("key"), "node")).alias("x")).select("x.key", "x.node")
    keep = groups.where("node = 0").select(F.col(key).alias("key"), "node").distinct().union(least)
    number = "set_number_" + "_" * max(map(len, docs.columns))
    fields = docs.withColumn(number, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text):
                found, bounds = shingle_sets(words(block.column(text), NOT_SPACE), length)
                numbers = [set_number(s) for s in np.split(found, bounds[1:-1])]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(numbers, pa.int64())], names=fields.names)

    numbered = docs.mapInArrow(run, fields)
    same = numbered[key].eqNullSafe(keep["key"]) & (numbered[number] == keep["node"])
    return numbered.join(keep, same, "left_semi").dropDuplicates([key, number]).drop(number)
