"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Vectors are dealt into blocks.  A block keeps a list of its vectors for each dimension, sorted by that component.  A query
walks all lists at once from the end that favours it and scores every vector it meets in full.  No vector further down
can score more than the components reached add up to, so the walk ends once the k-th best score is above that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.vectors import as_matrix, exact_type, whole_vectors
from tripcraft.sources.tables import read_table

#: Components in one block at most, which bounds the memory of a task; blocks of small tables are smaller, to use all cores.
BLOCK_NUMBERS = 1 << 22
SMALL_BLOCK_ROWS = 4096
#: Places that the first step down the lists covers; each further step covers twice as many.
FIRST_STEP = 32

MATCHES = "query_id long, vec_id long, score long"


class SortedLists:
    """The vectors of one block with one list of places for each dimension, by ascending component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.places = np.argsort(vectors, axis=0).astype(np.int32)
        self.largest = int(np.abs(vectors).max(initial=0))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors of other ids, best first, ties by id."""
        count, width = self.vectors.shape
        exact = exact_type(width * self.largest * int(np.abs(query).max(initial=0)))
        weights, seen = query.astype(exact), self.ids == query_id
        high, low = np.flatnonzero(query >= 0), np.flatnonzero(query < 0)
        ids, scores = np.empty(0, np.int64), np.empty(0, exact)
        start, step = 0, FIRST_STEP
        while start < count:
            end = min(count, start + step)
            met = np.zeros(count, bool)
            met[self.places[count - end : count - start, high]] = True
            met[self.places[start:end, low]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new].astype(exact) @ weights])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            reached = np.empty(width, exact)
            reached[high] = self.vectors[self.places[count - end, high], high]
            reached[low] = self.vectors[self.places[end - 1, low], low]
            if len(ids) == k and scores[-1] > reached @ weights:  # an equal score further down could have a smaller id
                break
            start, step = end, 2 * step
        return ids, scores


def block_answers(batches: Iterator[pa.RecordBatch], width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Answers of every block to its queries; a block's vectors come first, then the queries, however many."""
    current, parts, lists = None, [], None
    for batch in batches:
        blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        ids, vectors = batch.column("vec_id").to_numpy(), as_matrix(batch.column("vector"), width)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(blocks)]):
            if start == end:
                continue
            if blocks[start] != current:
                current, parts, lists = blocks[start], [], None
            if not asks[start]:
                parts.append((ids[start:end], vectors[start:end]))
                continue
            if lists is None:
                lists = SortedLists(np.concatenate([p[0] for p in parts] or [ids[:0]]), np.concatenate([p[1] for p in parts] or [vectors[:0]]))
                parts = []
            found = [(ids[i], *lists.best(ids[i], vectors[i], k)) for i in range(start, end)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                pa.array([int(s) for f in found for s in f[2]], pa.int64())], ["query_id", "vec_id", "score"])


def top_matches(table: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner product, or all if fewer.

    ``table`` has vec_id and embedding; returns query_id, rank (from 1), vec_id, score, the inner product of the vectors in
    whole 1024ths.  Ties go to the smaller vec_id.  Rows without an id or a usable vector take no part; an empty vector has
    score 0 and a shorter one counts as ending in zeros.  Rows are never compared with their own id; a repeated row is found
    as often as it is there, and of queries with one id the smallest vector asks.  Other columns are ignored.

    Every block receives every query as a stream, so neither the vectors nor the queries are ever in one place.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table.where("vec_id is not null")).select("vec_id", "vector", is_query.alias("is_query"))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    blocks = max(1, -(-count * width // BLOCK_NUMBERS), min(spark.sparkContext.defaultParallelism, -(-count // SMALL_BLOCK_ROWS)))
    candidates = vectors.select((F.monotonically_increasing_id() % blocks).alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    queries = vectors.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    dealt = candidates.union(asked).repartition(2 * blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(lambda batches: block_answers(batches, width, k), MATCHES)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth stored vector among all vectors."""
    return top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
