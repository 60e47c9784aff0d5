"""A text quality classifier on learned vectors of hashed words and character n-grams.

A document is the average of its features' vectors, followed by a softmax over "keep" and "reject".  The model is
trained by stochastic gradient descent on a bounded sample of labelled documents and then scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.sources.tables import read_table

BUCKET_BITS = 18
NGRAM_SIZES = (3, 4)
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 4.0
#: Most labelled documents that a model learns from.
SAMPLE_DOCS = 4000
THRESHOLD = 0.7
#: Stands for any word that repeats the one before it.
REPEATED_WORD = np.uint32(xxhash.xxh32_intdigest(b"repeated word"))
#: Texts are read in blocks of so many bytes, so that memory does not grow with a text's length.
BLOCK_BYTES = 1 << 16


def text_features(text: str | None) -> Iterator[np.ndarray]:
    """Bucket numbers of all words and character n-grams (over UTF-8 bytes, case kept), block by block."""
    data = (text or "").encode("utf-8", "surrogatepass")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end + 1
        words = data[start:end].split()
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
        hashes[1:][hashes[1:] == hashes[:-1]] = REPEATED_WORD
        yield hashes >> np.uint32(32 - BUCKET_BITS)
        codes = np.frombuffer(data, np.uint8, end - start, start).astype(np.uint32) + np.uint32(1)
        for size in NGRAM_SIZES:
            if len(codes) >= size:
                mixed = codes[: len(codes) - size + 1] * np.uint32(size)
                for i in range(1, size):
                    mixed = mixed * np.uint32(0x01000193) + codes[i : len(codes) - size + 1 + i]
                mixed ^= mixed >> np.uint32(15)
                yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        start = end


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and each one's share of all its features."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for buckets in text_features(text):
        counts += np.bincount(buckets, minlength=len(counts))
    used = np.flatnonzero(counts)
    return used.astype(np.uint32), (counts[used] / max(1, counts.sum())).astype(np.float32)


@dataclass
class QualityModel:
    """The model in the form used for scoring: what one occurrence of each feature adds to the log-odds of "keep"."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for buckets in text_features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(1, n), -30, 30))))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Stochastic gradient descent on (buckets, shares, label) triples; the order of samples and the seed fix the result.

    Without any sample nothing speaks against a text, and the model scores 1.
    """
    if not samples:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 30.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(samples), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(samples)):
            buckets, shares, label = samples[i]
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            average = shares @ vectors[buckets]
            odds = average @ output + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            pull = output @ error
            output -= 0.1 * rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            vectors[buckets] -= rate * np.outer(shares, pull)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from up to ``sample_docs`` labelled documents outside the held-out quarter, chosen by a hash of their ids.

    A document with several labels counts as good if at least half of them say so; null labels are ignored.  Of several
    texts with one id the first in code point order is learned from.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(x.tobytes() for x in feature_shares(t)) for t in texts])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = texts.select("doc_id", "label", packed("text").alias("features")).collect()  # at most sample_docs rows, as in ``chosen``
    samples = []
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        half = len(row["features"]) // 2
        samples.append((np.frombuffer(row["features"][:half], np.uint32), np.frombuffer(row["features"][half:], np.float32), row["label"]))
    return train(samples)


def quality_score(text: Column | str, model: QualityModel, spark: SparkSession) -> Column:
    """Column of scores between 0 and 1; empty and null texts get the score that the model's bias alone gives."""
    shipped = spark.sparkContext.broadcast(model)  # one number for each bucket, whatever the tables hold

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.score(t) for t in texts], dtype="float64")

    return scores(text)


def classify_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted (1 from ``threshold`` on).

    Only the text decides a score.  Repeated rows and null ids are kept; an empty table gives an empty result.
    """
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score("text", model, docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns as they are."""
    return docs.where(quality_score("text", fit_quality_model(docs, labels), docs.sparkSession) >= threshold)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the table of labels."""
    return classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
