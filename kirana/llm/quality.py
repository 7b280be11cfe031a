"""Quality scores: logistic regression on hashed word n-grams, trained with FTRL.

Each text becomes a sparse vector of hashed words and neighbouring word pairs, weighted
by how often they occur.  Besides a word as written, its form counts: capitals, digits,
trailing marks, length, and whether it repeats the word before.  Forms let the model
judge words that it never saw.

Training follows the regularised leader (FTRL-proximal): every weight has its own
learning rate, and weights with little evidence stay exactly zero.  The model is fitted
on at most ``max_rows`` labelled texts, the ones with the smallest hash of their id, so
its cost does not grow with the corpus.  Scoring is one sparse dot product per text.

A null, empty or blank text has no n-gram and gets the score of the bias alone.  Rows
without a label are scored but not learned from.  With no usable label, or labels of
one kind, all scores come from the bias.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import chunks, mix, split_words, text_buffer

#: Hash buckets for n-grams; a power of two.
FEATURES = 1 << 18

#: Most labelled texts that a model is fitted on.
TRAINING_ROWS = 8_000

#: Labelled texts turned into features at a time.
FITTED_AT_ONCE = 256

#: A text's n-gram weights add up to four times this, so that short training suffices.
SCALE = 8.0

#: Documents with this score or more count as good.
GOOD = 0.7


@dataclass(frozen=True)
class Ftrl:
    """Learning rates and penalties of FTRL-proximal, and passes over the labelled texts."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 4


def byte_classes() -> np.ndarray:
    """For each byte: 1 capital, 2 small letter or part of one beyond ASCII, 3 digit, 0 mark."""
    kind = np.zeros(256, np.uint8)
    kind[ord("A"):ord("Z") + 1], kind[ord("a"):ord("z") + 1], kind[ord("0"):ord("9") + 1], kind[128:] = 1, 2, 3, 2
    return kind


KIND = byte_classes()


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all texts end to end, each text's weight per feature, and where it begins."""
    words = split_words(*text_buffer(column))
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(column)), np.zeros(len(column) + 1, np.int64)
    text, hashes = words.text, words.hashes()
    kind = KIND[words.data]
    size = words.end - words.start
    capitals, letters, digits = (_per_word(kind == k, words) for k in (1, 2, 3))
    marks = size - capitals - letters - digits
    last = words.data[words.end - 1]
    follows = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])]
    form = ((capitals > 1) & (letters == 0)).astype(np.uint64)
    for part in (np.minimum(digits, 3), np.minimum(marks, 3), np.where(KIND[last] == 0, last, 0),
                 np.minimum(size, 24) // 6, follows):
        form = form * np.uint64(256) + part.astype(np.uint64)
    form = mix(form + np.uint64(1))
    opens = np.r_[True, text[1:] != text[:-1]]

    def pair(x: np.ndarray, salt: int) -> np.ndarray:
        return mix(np.where(opens, 0, np.r_[x[:1], x[:-1]]) * np.uint64(3) + x + np.uint64(salt))

    found = np.stack([hashes, pair(hashes, 1), form, pair(form, 2)], 1)
    numbers = (found % np.uint64(FEATURES)).astype(np.int32).ravel()
    return numbers, SCALE / np.maximum(np.diff(words.first), 1), words.first * 4


def _per_word(flag: np.ndarray, words) -> np.ndarray:
    total = np.r_[0, np.cumsum(flag)]
    return total[words.end] - total[words.start]


def fit(texts: pa.Array, labels: np.ndarray, rule: Ftrl = Ftrl()) -> np.ndarray:
    """Weights of the hashed features, with the bias at the end."""
    rows = []
    for at in range(0, len(labels), FITTED_AT_ONCE):
        numbers, weight, first = features(texts.slice(at, FITTED_AT_ONCE))
        for k in range(len(weight)):
            number, count = np.unique(numbers[first[k]:first[k + 1]], return_counts=True)
            rows.append((np.r_[number, np.int32(FEATURES)], np.r_[count * weight[k], 1.0].astype(np.float32)))
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def current(at: np.ndarray) -> np.ndarray:
        kept = np.abs(z[at]) > rule.l1
        return np.where(kept, (np.sign(z[at]) * rule.l1 - z[at]) / ((rule.beta + np.sqrt(n[at])) / rule.alpha + rule.l2), 0)

    for _ in range(rule.passes):
        for (at, value), label in zip(rows, labels):
            w = current(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rule.alpha * w
            n[at] += slope * slope
    return current(np.arange(FEATURES + 1))


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability that each text is good."""
    numbers, weight, first = features(texts)
    total = np.r_[0, np.cumsum(weights[numbers])]
    return 1 / (1 + np.exp(-np.clip((total[first[1:]] - total[first[:-1]]) * weight + weights[-1], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on the texts of at most ``max_rows`` rows of ``labels`` (doc_id, quality 0 or 1)."""
    chosen = (labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def learn(rows: pa.Table) -> pa.Table:
        order = np.argsort(rows.column("place").to_numpy())
        texts = rows.column("text").combine_chunks().take(pa.array(order))
        weights = fit(texts, rows.column("quality").to_numpy()[order])
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    fitted = (sample.select(F.lit(0).alias("model"), F.xxhash64("doc_id", F.lit(1)).alias("place"), "text", "quality")
              .groupBy("model").applyInArrow(learn, "weights binary").first())
    return np.frombuffer(fitted.weights) if fitted else np.zeros(FEATURES + 1)


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Return (doc_id, score) for every document, by a model fitted on the labelled ones."""
    weights = docs.sparkSession.sparkContext.broadcast(train(docs, labels, max_rows))

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, "text", 1 << 20)):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(batch.column("text"), weights.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.filter(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
