"""Near-duplicate detection on SimHash fingerprints with covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints are linked when they differ in at most
``radius`` bits.  To find all linked pairs without comparing everything, each fingerprint is filed under
``2 ** (radius + 1) - 1`` bit masks built so that any two fingerprints within the radius agree under at least one mask.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcraft.llm.components import component_roots
from tripcraft.llm.words import BLANK_SEPARATED, shingle_blocks
from tripcraft.session import checkpoint_root
from tripcraft.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Members of one bucket that are compared at a time; larger buckets are compared block by block.
BLOCK = 2048


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number; a bit is set if it is set in over half of the shingle hashes."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    for shingles in shingle_blocks(text, BLANK_SEPARATED, shingle_words):
        hashes = np.fromiter(map(digest, shingles), dtype="<u8", count=len(shingles))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed 64-bit numbers; null and wordless texts have zero."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks of which at least one avoids any ``radius`` bit positions.

    Each position has a non-zero vector of ``radius + 1`` bits.  For any ``radius`` such vectors some non-zero vector
    has an even overlap with all of them; the mask of that vector keeps only positions with an odd overlap.
    """
    size = 2 ** (radius + 1) - 1
    vector = [i % size + 1 for i in range(bits)]
    return [sum(1 << i for i in range(bits) if (vector[i] & v).bit_count() % 2) for v in range(1, size + 1)]


def close_groups(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (smallest member, other member) that connect what chains of pairs within ``radius`` connect."""
    rest, links = np.unique(members), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ends = [root]
        while open_ends and len(rest):
            near = np.bitwise_count(rest ^ open_ends.pop()) <= radius
            if near.any():
                open_ends.extend(rest[near])
                links.extend((int(root), int(x)) for x in rest[near])
                rest = rest[~near]
    return links


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the distinct values of column ``fingerprint`` that connect all pairs within ``radius``.

    A bucket's members are numbered and cut into blocks; every pair of blocks is compared in a row of its own, so no
    task holds a whole bucket, and only the connecting links leave it, not all pairs.
    """
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits"))
                     for i, m in enumerate(covering_masks(radius))])
    filed = prints.select("fingerprint", F.explode(keys).alias("key")).select("key.mask", "key.bits", "fingerprint")
    in_bucket = Window.partitionBy("mask", "bits").orderBy("fingerprint")
    shared = (
        filed.withColumn("place", F.row_number().over(in_bucket))
        .withColumn("following", F.lead("fingerprint").over(in_bucket))
        .where((F.col("place") > 1) | F.col("following").isNotNull())
    )
    blocks = (
        shared.groupBy("mask", "bits", F.floor((F.col("place") - 1) / BLOCK).alias("block"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .checkpoint()
    )
    other = blocks.select("mask", "bits", F.col("block").alias("other_block"), F.col("members").alias("other_members"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def compare(members: pd.Series, others: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(members, others):
            values = np.concatenate([np.asarray(x, np.int64), np.asarray(y, np.int64)]).view(np.uint64)
            links = np.array(close_groups(values, radius), dtype=np.uint64).view(np.int64).reshape(-1, 2)
            out.append([{"a": int(a), "b": int(b)} for a, b in links])
        return pd.Series(out)

    pairs = blocks.join(other, ["mask", "bits"]).where("block <= other_block")
    return pairs.select(F.explode(compare("members", "other_members")).alias("link")).select("link.a", "link.b").distinct()


def component_firsts(prints: DataFrame, member: Column, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, root, first) for each distinct fingerprint: ``first`` is the smallest ``member`` of its component."""
    distinct = prints.groupBy("fingerprint").agg(F.min(member).alias("member"))
    roots = component_roots(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "member", F.coalesce("root", "fingerprint").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("member").alias("first")), "root").select("fingerprint", "root", "first")


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per input row: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that chains of linked fingerprints reach.  Texts without words share
    fingerprint zero and are linked like any other.  Rows with a null doc_id are kept; a component made only of such
    rows has a null id.  Repeated rows stay repeated.  An empty table gives an empty result.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    component = component_firsts(prints, F.col("doc_id"), radius).select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one row of each component kept: that with the smallest doc_id.

    Rows without an id come after all others, and a hash of the text decides between different texts of one id, so every
    component keeps a row whatever its ids are.  Of repeated rows one stays.  All columns are kept as they are.
    """
    checkpoint_root(docs.sparkSession)
    no_id, known_id, content = F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text")
    row_key = ["no_id", "known_id", "content"]
    keys = [no_id.alias("no_id"), known_id.alias("known_id"), content.alias("content")]
    prints = docs.select(*keys, fingerprint("text", shingle_words).alias("fingerprint")).checkpoint()
    kept = component_firsts(prints, F.struct(*row_key), radius).select("first.*").distinct()
    others = F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *keys, F.xxhash64(others).alias("draw"))
    repeats = Window.partitionBy(*row_key).orderBy("draw")
    return packed.join(kept, row_key, "left_semi").withColumn("copy", F.row_number().over(repeats)).where("copy = 1").select("row.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, root, "documents"))
