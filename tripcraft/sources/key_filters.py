"""Bloom filters over the keys of a stored table, so that an append searches only parts that may hold its keys.

Each append leaves the filter of its keys beside the rows.  A filter has one 64-bit word for every two keys of a part; a key
sets eight bits of the word that its hash picks.  A key whose bits are not all set is certainly not stored.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.sources.sinks import null_safe_keys, path_exists

KEYS_A_WORD = 2
BITS_A_KEY = 8
#: Rows of a batch that every task can hold.
FEW = 200_000
#: Readers of the table pass over folders that start with an underscore.
FOLDER = "_keys"


def _bits(key_hash: Column) -> Column:
    """A word with the bits that a key sets: positions are six bits each of a second hash."""
    second, word = F.xxhash64(key_hash, F.lit(BITS_A_KEY)), F.lit(0).cast("long")
    for i in range(BITS_A_KEY):
        position = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63).cast("long")).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), position))
    return word


def _hashed(rows: DataFrame, part: str, key: list[str]) -> DataFrame:
    return rows.select(F.col(part).alias("part"), F.xxhash64(*key).alias("hash"))


def store_filter(rows: DataFrame, path: str, part: str, key: list[str]) -> None:
    """Keep a filter of the keys of ``rows`` with the table at ``path``; do so before the rows are stored."""
    keys = _hashed(rows, part, key)
    sizes = keys.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / KEYS_A_WORD).alias("words"))
    words = keys.join(F.broadcast(sizes), "part").groupBy("part", "words", F.pmod("hash", F.col("words")).alias("word")).agg(F.bit_or(_bits(F.col("hash"))).alias("bits"))
    words.write.parquet(f"{path}/{FOLDER}/append={time.time_ns()}")


def thin_parts(batch: DataFrame, part: str) -> tuple[list, list]:
    """Parts with few rows of ``batch``, together at most ``FEW``, and its other parts."""
    thin, others, rows = [], [], 0
    for row in sorted(batch.groupBy(part).count().collect(), key=lambda row: row["count"]):
        rows += row["count"]
        (thin if rows <= FEW else others).append(row[0])
    return thin, others


def parts_to_search(batch: DataFrame, path: str, part: str, key: list[str]) -> list:
    """The parts of the table at ``path`` that may hold a key of ``batch``, which has few rows; all others certainly don't."""
    filters = batch.sparkSession.read.parquet(f"{path}/{FOLDER}")
    asked = _hashed(batch, part, key).join(F.broadcast(filters.select("append", "part", "words").distinct()), "part")
    places = asked.select("append", "part", F.pmod("hash", F.col("words")).alias("word"), _bits(F.col("hash")).alias("asked"))
    found = filters.join(F.broadcast(places), ["append", "part", "word"]).where(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked"))
    return [row[0] for row in found.select("part").distinct().collect()]


def append_new_keys(batch: DataFrame, path: str, key: list[str], part: str) -> DataFrame:
    """Append rows of ``batch`` whose key is not stored at ``path`` yet; returns the whole table.

    The table is partitioned by the column ``part``, which follows from the key and is never null.  Repeated rows of a new
    key arrive together.  Where the batch has few rows, only parts that may hold one of their keys are searched, and only
    these keys are taken from them: what is shuffled grows with the batch, not with the table.
    """
    spark, new = batch.sparkSession, batch
    table = spark.read.schema(batch.schema)
    if path_exists(spark, path):
        if not path_exists(spark, f"{path}/{FOLDER}"):  # stored before filters were kept
            store_filter(table.parquet(path), path, part, key)
        thin, others = thin_parts(batch, part)
        few, many = (batch.where(F.col(part).isin(parts)) for parts in (thin, others))
        keys_in = lambda parts: table.parquet(path).where(F.col(part).isin(parts)).select(*key)
        without = lambda rows, stored: rows.alias("batch").join(stored.alias("stored"), null_safe_keys("batch", "stored", key), "left_anti")
        asked = F.broadcast(few.select(*key).alias("asked"))
        taken = keys_in(parts_to_search(few, path, part, key)).alias("kept").join(asked, null_safe_keys("kept", "asked", key), "left_semi").distinct()
        new = without(few, F.broadcast(taken)).union(without(many, keys_in(others)))
    store_filter(new, path, part, key)
    new.hint("rebalance", F.col(part)).write.mode("append").partitionBy(part).parquet(path)
    return table.parquet(path)
