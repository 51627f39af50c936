"""Exact nearest vectors by inner product, with the threshold algorithm.

Vectors lie in blocks. Within a block every dimension has a list of its
vectors, sorted by that component. A query goes down the lists in which it has
a positive component and up the others, all at the same depth, and scores the
vectors that it meets. No vector that it has not met can score more than the
sum over the lists' components at that depth; once this bound is below the
k-th best score, the block is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelake.llm.work import stored

BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1_000
GROUPS = 12
FIRST_DEPTH = 32


def whole_numbers(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: the floor of each component times ``scale``, for vectors of finite components."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Vectors in blocks of up to ``size``: block, ids and the components of each vector in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, widths = [], [], []

        def block() -> pa.RecordBatch:
            width = max(widths)
            matrix = np.zeros((len(ids), width), np.int64)
            for row, part in zip(matrix, parts):
                row[: len(part)] = part
            columns = [[np.array(ids, np.int64).tobytes()], [matrix.tobytes()], [width]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int32()))], names=["ids", "matrix", "width"])

        for batch in batches:
            for number, vector in zip(batch.column("id").to_pylist(), batch.column("v")):
                part = vector.values.to_numpy(zero_copy_only=False)
                ids.append(number)
                parts.append(part)
                widths.append(len(part))
                if len(ids) == size:
                    yield block()
                    ids, parts, widths = [], [], []
        if ids:
            yield block()

    return rows.mapInArrow(run, "ids binary, matrix binary, width int")


def best_in_block(query: np.ndarray, own: int, ids: np.ndarray, matrix: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the k best vectors of a block other than ``own``, ties to the smaller id.

    ``order`` has the block's vectors in ascending order of each component.
    """
    dimensions = np.flatnonzero(query)
    met = ids == own
    places, scores = np.zeros(0, np.int64), np.zeros(0)
    depth, reached = FIRST_DEPTH, 0
    down = query[dimensions] > 0
    while True:
        depth = min(depth, len(ids))
        lists = [order[-depth : len(ids) - reached, j] if d else order[reached:depth, j] for j, d in zip(dimensions, down)]
        new = np.zeros(len(ids), bool)
        if lists:
            new[np.concatenate(lists)] = True
        if depth == len(ids):
            new[:] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        places, scores = np.append(places, new), np.append(scores, matrix[new] @ query)
        best = np.lexsort((ids[places], -scores))[:k]
        places, scores = places[best], scores[best]
        if depth == len(ids):
            return places, scores
        edge = np.where(down, order[-depth, dimensions], order[depth - 1, dimensions])
        if len(scores) == k and matrix[edge, dimensions] @ query[dimensions] < scores[-1]:
            return places, scores
        reached, depth = depth, depth * 4


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k rows of ``vectors`` of highest inner product for each row of ``queries``.

    Components are first multiplied by ``scale`` and rounded down; scores are
    exact while they stay below 2**53. Returns query_id, rank (from 1), the
    neighbour's key and score; ties go to the smaller key. A row is no
    neighbour of a query with the same key. Rows with a null key or vector, or
    with a null or non-finite component, take no part; missing components of a
    shorter vector, an empty one included, count as 0. A repeated row is a neighbour of its own, and a
    repeated query is answered once.
    """
    asked = packed(whole_numbers(queries, key, vector, scale).dropDuplicates(["id"]), BLOCK_QUERIES)
    asked = stored(asked.select(F.monotonically_increasing_id().alias("asked"), F.col("ids").alias("query_ids"),
                                F.col("matrix").alias("query_matrix"), F.col("width").alias("query_width")), "query-blocks")
    blocks = packed(whole_numbers(vectors, key, vector, scale), BLOCK_VECTORS)
    numbers = [r.asked for r in asked.select("asked").collect()]
    # Each block of vectors meets each block of queries once. The groups spread one query block's work over tasks.
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    blocks = blocks.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(GROUPS)).cast("int"))
    pairs = (blocks.withColumn("asked", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>")))
             .join(asked, ["asked", "group"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[bytes, ...] = ()
        for batch in batches:
            for row in range(batch.num_rows):
                ids, matrix, width, query_ids, query_matrix, query_width = (batch.column(c)[row].as_py() for c in (
                    "ids", "matrix", "width", "query_ids", "query_matrix", "query_width"))
                if last != (ids, matrix):
                    last = ids, matrix
                    numbers = np.frombuffer(ids, np.int64)
                    table = np.frombuffer(matrix, np.int64).reshape(len(numbers), width).astype(np.float64)
                    order = np.argsort(table, axis=0, kind="stable")
                found = []
                owns = np.frombuffer(query_ids, np.int64)
                asks = np.frombuffer(query_matrix, np.int64).reshape(len(owns), query_width).astype(np.float64)
                for own, ask in zip(owns, asks):
                    query = np.zeros(width)
                    query[: min(width, query_width)] = ask[:width]
                    places, scores = best_in_block(query, own, numbers, table, order, k)
                    found.append((np.full(len(places), own), numbers[places], scores.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(search, "query_id long, id long, score long").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score"))
