"""Score text quality with a classifier learnt from positive and unlabelled documents.

Documents known to be good are the positives; the corpus itself, a mixture of good and
bad, is the unlabelled set. The share of good documents is estimated from the labelled
rows, and a logistic model minimises the non-negative unbiased risk: the risk that the
unlabelled set has as negatives, less the part that its good documents explain, which
may not fall below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.quality_rules import count_text
from dumpworks.llm.words import Texts, Words, in_document, text_chunks

FIT_ROWS = 20_000
"""Positives and unlabelled documents that the model is fitted on, at most; chosen by hash of the id."""

FOLDS = 5
THRESHOLD = 0.3
STEPS = 1500

_CLASSES = [b"#*$%&", b"|<>", b"!?", b".,;:", bytes(range(48, 58)), bytes(range(65, 91))]


def text_features(texts: Texts) -> np.ndarray:
    """One row of bounded numbers for each document, all 0 for an empty text."""
    counts = count_text(texts)
    words = Words(texts, texts.prefix_hashes(fold_case=True))
    n = np.maximum(words.count, 1)
    _, first = np.unique(in_document(words.doc, words.hash), return_index=True)
    rates = [counts["word_chars"] / n / 10, np.log1p(words.count) / 10,
             1 - np.bincount(words.doc[first], minlength=len(texts)) / n]
    for name in ("n_dup_lines", "n_repeat_words", "n_echoes"):
        rates.append(np.log1p(100 * counts[name] / n))
    for members in _CLASSES:
        table = np.zeros(256, bool)
        table[list(members)] = True
        rates.append(np.log1p(100 * texts.total(table[texts.data]) / n))
    return np.column_stack(rates) * (words.count > 0)[:, None]


class PositiveUnlabelledModel:
    """Logistic regression on standardised features, fitted by full-batch Adam."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float):
        self.mean = unlabelled.mean(0)
        self.scale = unlabelled.std(0) + 1e-3
        good, mixed = self._inputs(positive), self._inputs(unlabelled)
        self.weights = np.zeros(good.shape[1])
        speed, size = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            at_good, at_mixed = good @ self.weights, mixed @ self.weights
            excess = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
            as_negative = self._share(at_mixed) @ mixed / len(mixed) - prior * self._share(at_good) @ good / len(good)
            if excess >= 0:
                slope = as_negative - prior * self._share(-at_good) @ good / len(good)
            else:  # the model has begun to fit noise: step back until the risk is valid again
                slope = -as_negative
            slope = slope + 1e-3 * self.weights
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            self.weights = self.weights - 0.03 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)

    @staticmethod
    def _share(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack((scaled, np.ones(len(scaled))))

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        return self._share(self._inputs(features) @ self.weights)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing; one without an id is not, and has no label either."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> PositiveUnlabelledModel | None:
    """Fit on documents outside the held-out fold; None when there is no positive document."""
    train = labels.filter(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = train.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    by_hash = F.xxhash64(F.col("doc_id"))

    def chosen(ids: DataFrame) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(FIT_ROWS)

    positive = chosen(train.filter("quality = 1")).withColumn("positive", F.lit(True))
    unlabelled = chosen(docs.filter(~is_held_out(F.col("doc_id")))).withColumn("positive", F.lit(False))
    wanted = positive.unionByName(unlabelled).groupBy("doc_id").agg(
        F.max("positive").alias("positive"), F.min("positive").alias("only_positive"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            features = pa.array(list(text_features(texts)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), features],
                                             names=["positive", "only_positive", "features"])

    # At most two times FIT_ROWS ids, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select(
        "text", "positive", "only_positive")
    rows = sample.mapInArrow(run, "positive boolean, only_positive boolean, features array<double>").toPandas()
    good, mixed = rows[rows.positive], rows[~rows.only_positive]
    if good.empty or mixed.empty:
        return None
    return PositiveUnlabelledModel(np.vstack(good.features), np.vstack(mixed.features), float(prior))


def score_quality(docs: DataFrame, model: PositiveUnlabelledModel | None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row.

    The score depends on the text alone; a NULL text counts as empty. Without a model it is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            score = model.score(text_features(texts)) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())],
                                             names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def classified_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the folder's ``documents`` table, learnt with its ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_quality(docs, fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
