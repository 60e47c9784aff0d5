"""Exact search and compression of vectors, against plain computations over made-up rows."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcraft.llm import compress, top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score long, row string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, among them copies, zeros, large and short ones, and some that are not usable."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + 0.2 * draw.normal(size=12)).tolist(), i % 4 or None, 0, "x") for i in range(900)]
    rows += [(900 + i, rows[7][1], 2, 0, "x") for i in range(300)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.0] * 12, [900.5, -3.0], [1.0]]
    rows += [(2000 + i * 10, vector, 1, 0, "x") for i, vector in enumerate(odd)] + [(None, [1.0] * 12, 3, 0, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _whole(table):
    """Ids, labels and components of the usable rows, padded with zeros."""
    usable = [r for r in table.collect() if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    whole = np.zeros((len(usable), 12), np.int64)
    for row, r in zip(whole, usable):
        row[: len(r.embedding)] = [math.floor(x * 1024) for x in r.embedding]
    return usable, whole


@pytest.mark.parametrize("small_block", [64, 4096])
def test_top_matches_equal_those_of_comparing_all(vectors, monkeypatch, small_block):
    monkeypatch.setattr(top_k, "SMALL_BLOCK_ROWS", small_block)
    usable, whole = _whole(vectors)
    expected = []
    for r, x in zip(usable, whole):
        if r.vec_id is not None and r.vec_id % 10 == 0:
            others = sorted((-int(x @ y), o.vec_id) for o, y in zip(usable, whole) if o.vec_id not in (None, r.vec_id))
            expected += [(r.vec_id, rank, i, -s) for rank, (s, i) in enumerate(others[:7], 1)]
    assert sorted(map(tuple, top_k.top_matches(vectors, F.col("vec_id") % 10 == 0, k=7).collect())) == sorted(expected)


def test_search_ends_before_the_lists_do():
    draw = np.random.default_rng(1)
    rows = (draw.pareto(1.5, size=(20_000, 3)) * 1000).astype(np.int64)
    lists = top_k.SortedLists(np.arange(len(rows)), rows)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, tuple) and isinstance(key[0], slice):
                read.append(key[0].stop - key[0].start)
            return super().__getitem__(key)

    lists.places = lists.places.view(Counted)
    ids, scores = lists.best(-1, np.array([3, 1, 2]), 5)
    assert scores.tolist() == sorted(rows @ [3, 1, 2])[:-6:-1] and sum(read) < len(rows)


def test_few_and_no_vectors_to_search(vectors):
    two = vectors.where("vec_id in (10, 11)")
    assert [tuple(r)[:3] for r in top_k.top_matches(two, F.lit(True)).orderBy("query_id").collect()] == [(10, 1, 11), (11, 1, 10)]
    assert top_k.top_matches(vectors.where("false"), F.lit(True)).count() == 0


def test_codes_equal_those_of_plain_rounds(vectors, monkeypatch):
    monkeypatch.setattr(compress, "BLOCK_MEMBERS", 4)
    parts, entries, rounds = 4, 20, 3
    usable, whole = _whole(vectors)
    pieces = whole.reshape(len(whole), parts, 3)
    ordered = sorted(range(len(usable)), key=lambda i: (usable[i].vec_id is None, usable[i].vec_id))
    books = pieces[ordered[:entries]].transpose(1, 0, 2).copy()
    distances = lambda part: np.square(pieces[:, part, None] - books[part]).sum(axis=2)
    for _ in range(rounds):
        for part in range(parts):
            nearest = distances(part).argmin(axis=1)
            for entry in set(nearest):
                members = pieces[nearest == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    found = [distances(part) for part in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    expected = [(str(r.vec_id), r.label, "".join(f"{d[i].argmin():02x}" for d in found), sum(int(d[i].min()) for d in found), digest) for i, r in enumerate(usable)]
    got = compress.compress_vectors(vectors, parts, entries, rounds).select(F.col("vec_id").cast("string"), "label", "code", "error", "codebooks_sha256")
    key = lambda r: (r[0] or "", r[2])
    assert sorted([("None" if r[0] is None else r[0], *r[1:]) for r in map(tuple, got.collect())], key=key) == sorted(expected, key=key)
    assert compress.compress_vectors(vectors.where("false")).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    places = compress.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1)) == {1}


def test_short_lists_keep_every_nearest_entry():
    draw = np.random.default_rng(2)
    entries = draw.integers(-50, 50, (40, 3))
    blocks = draw.integers(-50, 50, (60, 1, 3)) + draw.integers(-4, 5, (60, 8, 3))
    marks = compress.short_lists(blocks.min(axis=1), blocks.max(axis=1), entries)
    nearest = np.square(blocks[:, :, None] - entries).sum(axis=3).argmin(axis=2)
    assert marks[np.arange(60)[:, None], nearest].all() and marks.mean() < 0.3
