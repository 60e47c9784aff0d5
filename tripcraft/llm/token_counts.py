"""Token counts of texts, kept in a cache of content digests so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.session import fresh_dir
from tripcraft.sources.sinks import sink_table
from tripcraft.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Pieces whose counts a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000
#: A blank with white space (or the end) on both sides: there a token may span the cut before the blank.
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The ranks of a byte-level BPE vocabulary, or None if the tokenizer does anything beyond plain merges.

    Such vocabularies write a printable Latin-1 byte as its own character and the others as those from U+0100 on.
    """
    model, split = definition["model"], definition["pre_tokenizer"] or {}
    plain = definition["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    if not plain or split.get("add_prefix_space") or model["type"] != "BPE" or any(
        model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    ):
        return None
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(0x100) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in definition["model"]["merges"]]
    order = [model["vocab"][x] for x in merged]
    if order != sorted(order):
        return None
    special = {t["content"] for t in definition["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizers library gives them, without added special tokens.

    Byte-level BPE joins a blank to the word after it and never merges across words, so the pieces between blanks are
    encoded apart, each distinct piece once.  Latin pieces go through tiktoken, which does the same merges several times
    faster.  Other pieces, special strings, texts with wide gaps and other kinds of tokenizers go through tokenizers.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        ranks = None if any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]) else merge_ranks(parts)
        self.merges = ranks and tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def _encode(self, text: str) -> int:
        return len(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _count_piece(self, piece: str) -> int:
        if piece and max(piece) < "\u0250" and not any(t in piece for t in self.special):
            return len(self.merges.encode_ordinary(piece))
        return self._encode(piece)

    def count(self, text: str) -> int:
        if not self.merges or _WIDE_GAP.search(text):
            return self._encode(text)
        first, *others = text.split(" ")
        pieces = [first, *(" " + x for x in others)]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        self.known.update({x: self._count_piece(x) for x in set(pieces) if x not in self.known})
        return sum(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """The counter of this Python process, kept from batch to batch."""
    return TokenCounter(definition)


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``cache`` is a folder that all executors can reach.  It maps the digests of a tokenizer file and of a text to the
    text's count.  Only texts that it lacks are encoded, each distinct one once, and then appended to it, so a later
    run or another table pays only for new texts.  Content is normalised by reading null as empty; anything more would
    change the counts.  Two runs that fill the same cache at once may both store a text; readers use one of the rows.
    Repeated rows and null ids are kept; an empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    shipped = spark.sparkContext.broadcast(definition)  # a vocabulary file, a few MB whatever the tables hold

    @F.pandas_udf("long")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([token_counter(shipped.value).count(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("content"))
    texts = docs.select(F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = texts.dropDuplicates(["content"]).join(stored, "content", "left_anti")  # copies end before the shuffle
    missing.select(F.lit(version).alias("tokenizer"), "content", encoded("text").alias("n_tokens")).write.mode("append").parquet(cache)

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    distinct = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    counts = sink_table(distinct, fresh_dir(spark, "distinct-counts"))  # read back, so that Spark can split the rows of a frequent text
    return digests.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, cache: str | None = None) -> DataFrame:
    """Token counts of every document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR; without a ``cache`` the run starts a new one.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, root, "documents"), os.path.join(folder, VOCABULARY), cache or fresh_dir(spark, "token-counts"))
