"""Compressing vectors into short codes: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by alternating assignment and averaging, all in whole numbers.  To assign quickly, the parts are
sorted along a Hilbert curve and cut into flat blocks of neighbours.  A block stores the box around its members and their
sum.  In each round the distances between box and entries leave a short list of entries that can be nearest to some member;
if it holds one entry, the stored sum is all that is needed, otherwise the members are compared with that list alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.vectors import as_matrix, exact_type, whole_vectors
from tripcraft.session import checkpoint_root, fresh_dir
from tripcraft.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK_MEMBERS = 64

PIECES = "part int, place long, row long, piece array<long>"
BLOCKS = "part int, rows array<long>, members binary, low array<long>, high array<long>, total array<long>"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (whole numbers of ``bits`` bits, one per axis) on the Hilbert curve through them.

    Turns coordinates into the curve's own axes from the highest bit down, then reads the bits across the axes.
    """
    axes = [column.copy() for column in cells.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inverted = (axis >> bit) & 1 == 1
            swapped = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(inverted, below, swapped)
            if i:
                axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1, (1 << bit) - 1, 0)
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | ((axis ^ flips) >> bit) & 1
    return places


def placed_pieces(vectors: DataFrame, parts: int, width: int, spread: float) -> DataFrame:
    """One row per part of each vector, with its place on the curve; ``spread`` is the components' root mean square."""
    axes = min(width, 62)
    bits = 62 // axes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("vector"), parts * width)
            for part in range(parts):
                piece = rows[:, part * width : (part + 1) * width]
                cells = np.clip((piece[:, :axes] / (6 * spread) + 0.5) * (1 << bits), 0, (1 << bits) - 1)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * width)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(rows), part, np.int32)), pa.array(hilbert_places(cells, bits)), batch.column("row"),
                    pa.ListArray.from_arrays(offsets, pa.array(piece.ravel()))], ["part", "place", "row", "piece"])

    return vectors.select("row", "vector").mapInArrow(cut, PIECES)


def flat_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring pieces with their boxes and sums, from pieces in the order of the curve."""
    for batch in batches:
        part, pieces = batch.column("part").to_numpy(), as_matrix(batch.column("piece"), width)
        rows = batch.column("row").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        spans = [(i, min(i + BLOCK_MEMBERS, end)) for start, end in zip(edges, edges[1:]) for i in range(start, end, BLOCK_MEMBERS)]
        blocks = [pieces[i:j] for i, j in spans]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part[i] for i, _ in spans], pa.int32()), "rows": pa.array([rows[i:j] for i, j in spans], pa.list_(pa.int64())),
            "members": pa.array([b.astype("<i8").tobytes() for b in blocks], pa.binary()),
            **{name: pa.array([how(b) for b in blocks], pa.list_(pa.int64())) for name, how in (
                ("low", lambda b: b.min(axis=0)), ("high", lambda b: b.max(axis=0)), ("total", lambda b: b.sum(axis=0)))}})


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box a row of marks: which entries can be nearest to a point of the box, ties included."""
    below, above = low[:, None, :] - entries, entries - high[:, None, :]
    nearest = np.square(np.maximum(np.maximum(below, above), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def assigned(batch: pa.RecordBatch, codebooks: np.ndarray, exact: type) -> Iterator[tuple]:
    """(place in batch, part, members, candidates, distances) per block; no distances where one candidate is left."""
    width = codebooks.shape[2]
    parts, members = batch.column("part").to_numpy(), batch.column("members")
    low, high = (as_matrix(batch.column(name), width).astype(exact) for name in ("low", "high"))
    for part in np.unique(parts):
        places, entries = np.flatnonzero(parts == part), codebooks[part].astype(exact)
        norms = np.square(entries).sum(axis=1)
        for i in range(0, len(places), 256):  # a few boxes at a time, to bound memory
            chosen = places[i : i + 256]
            for place, marks in zip(chosen, short_lists(low[chosen], high[chosen], entries)):
                near = np.flatnonzero(marks)
                block = np.frombuffer(members[int(place)].as_buffer(), "<i8").reshape(-1, width)
                distances = None
                if len(near) > 1:
                    exactly = block.astype(exact)
                    distances = norms[near] - 2 * (exactly @ entries[near].T) + np.square(exactly).sum(axis=1)[:, None]
                yield place, part, block, near, distances


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray, exact: type) -> np.ndarray:
    """Each entry replaced by the mean of the pieces nearest to it, rounded down; unused entries stay."""
    width = codebooks.shape[2]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            sums = as_matrix(batch.column("total"), width)
            for place, part, block, near, distances in assigned(batch, codebooks, exact):
                if distances is None:
                    totals[part, near[0]] += sums[place]
                    counts[part, near[0]] += len(block)
                else:
                    entry = near[distances.argmin(axis=1)]
                    np.add.at(totals[part], entry, block)
                    np.add.at(counts[part], entry, 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "members", "total"])

    used = blocks.mapInArrow(gather, "part long, entry long, members long, total array<long>").groupBy("part", "entry").agg(
        F.sum("members").alias("members"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    following = codebooks.copy()
    for row in used.collect():  # one row per entry at most
        following[row["part"], row["entry"]] = np.array(row["total"]) // row["members"]
    return following


def nearest_entries(blocks: DataFrame, codebooks: np.ndarray, exact: type) -> DataFrame:
    """The entry nearest to each piece and its squared distance: row, part, entry, distance."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            for place, part, block, near, distances in assigned(batch, codebooks, exact):
                if distances is None:
                    distances = np.square(block.astype(exact) - codebooks[part, near].astype(exact)).sum(axis=1)[:, None]
                best = distances.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    rows[int(place)].values, pa.array(np.full(len(block), part, np.int32)), pa.array(near[best].astype(np.int32)),
                    pa.array([int(x) for x in distances[np.arange(len(block)), best]], pa.int64())], ["row", "part", "entry", "distance"])

    return blocks.mapInArrow(look_up, "row long, part int, entry int, distance long")


def compress_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The usable rows of ``table`` with code (two hex digits per part), error and codebooks_sha256 in place of embedding.

    ``table`` has vec_id, embedding and other columns, which stay unless they have the name of a new one.  Vectors are
    compared in whole 1024ths and cut into ``parts`` equal parts, shorter ones as if ending in zeros.  The codebooks start
    from the ``entries`` (at most 256) smallest vec_ids, null ids last, and are learned in ``rounds`` rounds.  ``error`` is
    the squared distance between a vector and what its code stands for.  Null vectors and those that hold a null or
    non-finite component are dropped, repeated rows stay repeated, and an empty table gives an empty result.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    new = ["code", "error", "codebooks_sha256", "row", "vector"]
    others = table.select(*[c for c in table.columns if c.lower() not in new])
    vectors = whole_vectors(others).drop("embedding").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    length, largest, square, count = vectors.agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.sum(squares), F.sum(F.size("vector"))).first()
    width = max(1, -(-(length or 0) // parts))
    exact = exact_type(4 * width * (largest or 0) ** 2)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for row, (vector,) in zip(start, first):
        row[: len(vector)] = vector
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2)

    folder = fresh_dir(spark, "vector-blocks")
    pieces = placed_pieces(vectors, parts, width, max((square or 0) / (count or 1), 1) ** 0.5)
    on_curve = ["part", "place", "row"]  # the row splits pieces that are equal
    pieces.repartitionByRange(*on_curve).sortWithinPartitions(*on_curve).mapInArrow(
        lambda batches: flat_blocks(batches, width), BLOCKS).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    for _ in range(rounds if first else 0):
        codebooks = next_codebooks(blocks, codebooks, exact)

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    in_order = F.array_sort(F.collect_list(F.struct("part", "entry")))
    codes = nearest_entries(blocks, codebooks, exact).groupBy("row").agg(
        F.lower(F.array_join(F.transform(in_order, lambda p: F.lpad(F.hex(p["entry"]), 2, "0")), "")).alias("code"), F.sum("distance").alias("error"))
    return vectors.drop("vector").join(codes, "row").drop("row").withColumn("codebooks_sha256", F.lit(digest))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all stored vectors, each with its own error and that of all vectors with its label."""
    coded = compress_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label")).checkpoint()
    folder = fresh_dir(spark, "label-errors")
    coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")  # stored, so that its size is known when the join is planned
    return coded.join(labels, coded["label"].eqNullSafe(labels["of_label"])).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
