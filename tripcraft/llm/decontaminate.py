"""Finding benchmark texts inside documents, also when their passages are reordered, by greedy string tiling.

A document and a benchmark item are compared only if they share enough runs of ``MIN_WORDS`` words (the seeds).  Then
the longest common passages are marked one after another, none overlapping another, with Karp-Rabin window hashes.
An item counts as leaked into a document if the marked passages cover enough of the item.  Items shorter than a seed are
looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm.words import ALPHANUMERIC, with_blanks, word_blocks
from tripcraft.sources.tables import read_table

MIN_WORDS = 5
COVERAGE = 0.8
#: Benchmark text that one pass over the documents looks for; a larger benchmark takes more passes.
PASS_CHARS = 1 << 24

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FILTER_BITS = 22
_LEAKS = "array<struct<item_id:long,item_words:int,coverage:double,tiles:int,longest_tile:int>>"


def word_codes(text: str | None) -> Iterator[np.ndarray]:
    """64-bit hashes of the lower-cased words of a text, block by block; zero stands for no word.

    In scripts without blanks between words, each character counts as a word.
    """
    for words in word_blocks(with_blanks(text), ALPHANUMERIC):
        yield np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)) | np.uint64(1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(0, n - 1), base)]))[:n]


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``length`` words."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * _powers(_INVERSE, len(codes) - length + 1)


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS) -> list[int]:
    """Lengths of the common passages, longest first; no word of either side is in two of them."""
    free_item, free_text, tiles = np.ones(len(item), bool), np.ones(len(text), bool), []

    def free_windows(codes: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length])
        return starts, window_hashes(codes, length)[starts]

    def matches(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        (i, item_hashes), (t, text_hashes) = free_windows(item, free_item, length), free_windows(text, free_text, length)
        both = np.isin(item_hashes, text_hashes)
        return (i[both], item_hashes[both], t, text_hashes) if both.any() else None

    longest = min(len(item), len(text))
    while longest >= min_words and matches(min_words):
        low, high = min_words, longest  # a common passage of some length holds one of every smaller length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if matches(middle) else (low, middle - 1)
        longest = low
        item_starts, item_hashes, text_starts, text_hashes = matches(longest)
        order = np.argsort(text_hashes, kind="stable")
        for i, code in zip(item_starts, item_hashes):
            at = np.searchsorted(text_hashes, code, sorter=order)
            while free_item[i : i + longest].all() and at < len(order) and text_hashes[order[at]] == code:
                t = text_starts[order[at]]
                if free_text[t : t + longest].all() and (item[i : i + longest] == text[t : t + longest]).all():
                    free_item[i : i + longest] = free_text[t : t + longest] = False
                    tiles.append(longest)
                at += 1
    return tiles


class SeedIndex:
    """Runs of ``min_words`` words of some benchmark items, to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = MIN_WORDS) -> None:
        self.min_words = min_words
        self.items = [(item_id, np.concatenate([np.zeros(0, np.uint64), *word_codes(text)])) for item_id, text in items]
        self.short: dict[int, dict[int, list[int]]] = {}  # by length, then by hash of the whole item
        for item_id, codes in self.items:
            if 0 < len(codes) < min_words:
                self.short.setdefault(len(codes), {}).setdefault(int(window_hashes(codes, len(codes))[0]), []).append(item_id)
        self.short_hashes = {length: np.array(list(ids), np.uint64) for length, ids in self.short.items()}
        self.items = [(item_id, codes) for item_id, codes in self.items if len(codes) >= min_words]
        self.seeds = [window_hashes(codes, min_words) for _, codes in self.items]
        self.holders: dict[int, set[int]] = {}
        for n, seeds in enumerate(self.seeds):
            for seed in seeds.tolist():
                self.holders.setdefault(seed, set()).add(n)
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[np.array(list(self.holders), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """Items of which the text holds at least the share ``coverage`` of words."""
        passages: dict[int, list[np.ndarray]] = {}
        whole: set[tuple[int, int]] = set()  # length and hash of the short items found
        carried = np.zeros(0, np.uint64)
        unfinished: set[int] = set()  # items whose last passage reaches the end of the block before
        for codes in word_codes(text):
            codes = np.concatenate([carried, codes])
            carried = codes[max(0, len(codes) - self.min_words + 1) :]
            for length, hashes in self.short_hashes.items():
                if len(codes) >= length:
                    whole |= {(length, x) for x in np.intersect1d(window_hashes(codes, length), hashes).tolist()}
            if len(codes) < self.min_words:
                continue
            seeds = window_hashes(codes, self.min_words)
            places: dict[int, list[int]] = {}
            for place in np.flatnonzero(self.may_hold[seeds >> np.uint64(64 - _FILTER_BITS)]).tolist():
                for n in self.holders.get(int(seeds[place]), ()):
                    places.setdefault(n, []).append(place)
            for n, starts in places.items():
                runs = np.split(np.array(starts), np.flatnonzero(np.diff(starts) > 1) + 1)
                parts = passages.setdefault(n, [])
                for run in runs:
                    known = 0
                    if run[0] == 0 and n in unfinished:
                        parts.pop()  # the gap, since the passage goes on behind the carried words
                        known = self.min_words - 1
                    parts += [codes[run[0] + known : run[-1] + self.min_words], np.zeros(1, np.uint64)]
            unfinished = {n for n, starts in places.items() if starts[-1] == len(seeds) - 1}
        found = [{"item_id": item_id, "item_words": length, "coverage": 1.0, "tiles": 1, "longest_tile": length}
                 for length, x in whole for item_id in self.short[length][x]]
        for n, parts in passages.items():
            item_id, item = self.items[n]
            shared = np.concatenate(parts)
            seeded = np.flatnonzero(np.isin(self.seeds[n], window_hashes(shared, self.min_words)))
            reachable = len(np.unique(seeded[:, None] + np.arange(self.min_words)))
            if reachable >= coverage * len(item):
                tiles = greedy_tiles(item, shared, self.min_words)
                if sum(tiles) >= coverage * len(item):
                    found.append({"item_id": item_id, "item_words": len(item), "coverage": sum(tiles) / len(item), "tiles": len(tiles), "longest_tile": max(tiles)})
        return sorted(found, key=lambda x: (x["item_id"], -x["coverage"]))


def benchmark_passes(benchmark: DataFrame, pass_chars: int = PASS_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's distinct items in lists of bounded size, read from Spark a partition at a time."""
    items, chars = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        if items and chars + len(row["text"]) > pass_chars:
            yield items
            items, chars = [], 0
        items.append((row["item_id"], row["text"]))
        chars += len(row["text"])
    if items:
        yield items


def leaked_items(text: Column | str, items: list[tuple[int, str]], spark: SparkSession, coverage: float = COVERAGE, min_words: int = MIN_WORDS) -> Column:
    """Column listing the items that a text holds, with the covered share and the passages' number and greatest length."""
    shipped = spark.sparkContext.broadcast(SeedIndex(items, min_words))  # of at most PASS_CHARS characters

    @F.pandas_udf(_LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.leaks(t, coverage) for t in texts])

    return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, item_words, coverage, tiles, longest_tile.

    Words are compared without case and punctuation.  Null texts hold nothing.  Items of fewer than ``min_words`` words
    are found wherever all their words follow each other, so an item of one word is found in every text with that word.
    Repeated rows of documents are each reported, repeated items once.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"doc_id long, leaks {_LEAKS}")
    for items in benchmark_passes(benchmark):
        found = found.union(docs.select("doc_id", leaked_items("text", items, spark, coverage, min_words).alias("leaks")))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_words: int = MIN_WORDS, least_item_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with their columns as they are.

    Items of fewer than ``least_item_words`` words remove no document, since good texts hold them by chance;
    :func:`find_leaks` reports them.  Null texts, null ids and repeated rows are kept; an empty benchmark removes nothing.
    """
    for items in benchmark_passes(benchmark):
        found = leaked_items("text", items, docs.sparkSession, coverage, min_words)
        docs = docs.where(~F.exists(found, lambda leak: leak["item_words"] >= least_item_words))
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
