"""Score documents by masked pseudo-likelihood.

A small network predicts each word class from the two words before it and the two after
it, with the word itself hidden. A document's score is the sum of the log-probabilities
that it gives to the document's own words. The network learns from every word of the
corpus: each task trains on its documents with numpy, and Spark averages the weights.

The most frequent words are classes of their own. The others are dealt into classes by
their hash, so their neighbours tell something about them too, and a table of how often each
word occurs in the corpus gives their probability within a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.words import Texts, Words, text_chunks
from dumpworks.plans.workspace import stored

GROUPS = 20
CLASSES = GROUPS * GROUPS
RARE_CLASSES = 128
"""Classes that the words outside the most frequent ones are dealt into."""

COMMON_WORDS = 1 << 16
"""Counts of so many words, at most, go to every task; those of all others are joined."""

LEVELS = 8
"""Steps in which words are ranked by count, for each doubling of it."""

OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
BATCH = 8192
BLOCK = 64

SHAPES = {"context": (len(OFFSETS), CLASSES + 1, WIDTH), "bias": (WIDTH,), "group": (WIDTH + 1, GROUPS),
          "member": (GROUPS, WIDTH + 1, GROUPS)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: hash and number of occurrences of every word of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, limit=4 << 20):
            words = Words(texts, texts.prefix_hashes(fold_case=True))
            keys, counts = np.unique(words.hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word long, n long")
    return stored(rows.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent words of the whole corpus, most frequent first."""
    top = counts.orderBy(F.desc("n"), "word").limit(CLASSES - RARE_CLASSES).collect()
    return np.array([row.word for row in top], np.int64).view(np.uint64)


def common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the commonest words, ``COMMON_WORDS`` at most.

    A histogram of the counts shows from which level on they are few enough, so no other word reaches the driver.
    """
    level = F.floor(F.log2("n") * LEVELS)
    words, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > COMMON_WORDS:
            break
        least = row.level
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    common = counts.filter(level >= least).select("word", "n").toPandas()
    hashes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], common["n"].to_numpy(np.int64)[order]


def word_classes(texts: Texts, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and class of every word, the classes around it (``CLASSES`` outside the document), and its hash."""
    words = Words(texts, texts.prefix_hashes(fold_case=True))
    classes = len(frequent) + (words.hash % np.uint64(RARE_CLASSES)).astype(np.int64)
    if len(frequent):
        order = np.argsort(frequent)
        at = np.minimum(np.searchsorted(frequent[order], words.hash), len(frequent) - 1)
        known = frequent[order][at] == words.hash
        classes[known] = order[at[known]]
    around = np.full((len(OFFSETS), len(classes)), CLASSES)
    for row, offset in zip(around, OFFSETS, strict=True):
        here, there = (slice(-offset, None), slice(None, offset)) if offset < 0 else \
            (slice(None, -offset), slice(offset, None))
        same = words.doc[here] == words.doc[there]
        row[here][same] = classes[there][same]
    return np.column_stack((words.doc, classes)), around, words.hash


class WindowNetwork:
    """Context embeddings, one hidden layer, and a softmax over word groups and then over a group's members."""

    def __init__(self, values: np.ndarray | None = None):
        if values is None:
            values = np.random.default_rng(7).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values()))
        self.values = values.astype(np.float32)
        self.parts = self._split(self.values)

    @staticmethod
    def _split(values: np.ndarray) -> dict[str, np.ndarray]:
        parts, at = {}, 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            parts[name] = values[at:at + size].reshape(shape)
            at += size
        return parts

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        total = self.parts["bias"] + sum(table[row] for table, row in zip(self.parts["context"], around, strict=True))
        return np.column_stack((np.tanh(total), np.ones(len(total), np.float32)))

    @staticmethod
    def _log_shares(logits: np.ndarray) -> np.ndarray:
        # Logits stay far below 80, where exp() would overflow; a product sums short rows faster than sum().
        return logits - np.log(np.exp(np.minimum(logits, 80)) @ np.ones((logits.shape[1], 1), np.float32))

    def _outputs(self, hidden: np.ndarray, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, str, int]]:
        """For both softmax layers: rows, their log-probabilities, the layer and the group."""
        yield np.arange(len(classes)), self._log_shares(hidden @ self.parts["group"]), "group", -1
        order = np.argsort(classes // GROUPS, kind="stable")
        cuts = np.searchsorted(classes[order] // GROUPS, np.arange(GROUPS + 1))
        for group in range(GROUPS):
            rows = order[cuts[group]:cuts[group + 1]]
            if len(rows):
                yield rows, self._log_shares(hidden[rows] @ self.parts["member"][group]), "member", group

    def log_likelihood(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Log-probability of every word given its neighbours."""
        result = np.zeros(len(classes))
        for start in range(0, len(classes), 8 * BATCH):
            part = slice(start, start + 8 * BATCH)
            own = classes[part]
            for rows, shares, layer, _ in self._outputs(self._hidden(around[:, part]), own):
                wanted = own[rows] // GROUPS if layer == "group" else own[rows] % GROUPS
                result[start + rows] += shares[np.arange(len(rows)), wanted]
        return result

    def train(self, classes: np.ndarray, around: np.ndarray, sizes: np.ndarray, rate: float = 0.1) -> None:
        """One pass of Adagrad; ``sizes`` keeps the squared slopes seen so far."""
        for start in range(0, len(classes), BATCH):
            own, near = classes[start:start + BATCH], around[:, start:start + BATCH]
            hidden = self._hidden(near)
            slopes = np.zeros_like(self.values)
            parts, back = self._split(slopes), np.zeros_like(hidden)
            for rows, shares, layer, group in self._outputs(hidden, own):
                error = np.exp(shares)
                error[np.arange(len(rows)), own[rows] // GROUPS if layer == "group" else own[rows] % GROUPS] -= 1
                weights, slope = (self.parts[layer], parts[layer]) if group < 0 else \
                    (self.parts[layer][group], parts[layer][group])
                slope += hidden[rows].T @ error
                back[rows] += error @ weights.T
            back = (back * (1 - hidden**2))[:, :WIDTH]
            parts["bias"] += back.sum(0)
            for table, row in zip(parts["context"], near, strict=True):
                cells = (row[:, None] * WIDTH + np.arange(WIDTH)).ravel()
                table += np.bincount(cells, back.ravel(), table.size).reshape(table.shape)
            slopes /= len(own)
            sizes += slopes**2
            self.values -= rate * slopes / (np.sqrt(sizes) + 1e-6)


def train_network(docs: DataFrame, frequent: np.ndarray) -> WindowNetwork:
    """Train on all documents, an equal share of them in each round.

    Every round starts from the average of the weights that the tasks of the round before reached,
    weighted by their words. Only that average comes to the driver.
    """
    network = WindowNetwork()
    for turn in range(ROUNDS):
        start = network.values

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            local, sizes, seen = WindowNetwork(start.copy()), np.full(len(start), 1e-4, np.float32), 0
            for _, texts in text_chunks(batches):
                words, around, _ = word_classes(texts, frequent)
                local.train(words[:, 1], around, sizes)
                seen += len(words)
            if seen:
                values = np.pad(local.values.astype(np.float64) * seen, (0, -len(start) % BLOCK)).reshape(-1, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values))), pa.array(list(values), pa.list_(pa.float64())),
                     pa.array(np.full(len(values), seen))], names=["block", "total", "seen"])

        share = docs.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        sums = share.mapInArrow(run, "block long, total array<double>, seen long").groupBy("block").agg(
            F.sum("seen").alias("seen"), *[F.sum(F.get("total", F.lit(i))).alias(f"t{i}") for i in range(BLOCK)])
        rows = sums.orderBy("block").toPandas()
        if len(rows):
            average = rows.iloc[:, 2:].to_numpy() / rows[["seen"]].to_numpy()
            network = WindowNetwork(average.ravel()[:len(start)])
    return network


def score_documents(docs: DataFrame, counts: DataFrame, frequent: np.ndarray, network: WindowNetwork) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every row.

    Within its class, a rare word that occurs ``n`` times in the corpus has a share of ``n + 1``, and
    all words that the corpus lacks have a share of 1 together. A NULL or empty text has no words,
    log-likelihood 0 and a NULL ``per_word``. Repeated rows score alike.
    """
    others = counts.filter(~F.col("word").isin(frequent.view(np.int64).tolist()))
    shares = np.ones(RARE_CLASSES)
    rare_class = F.col("word").bitwiseAND(RARE_CLASSES - 1)  # a power of two, so this is the remainder
    for row in others.groupBy(rare_class.alias("rare_class")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        shares[row.rare_class] += row.n
    hashes, times = common_words(others)
    gains = np.log1p(times)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            words, around, keys = word_classes(texts, frequent)
            scores = network.log_likelihood(words[:, 1], around)
            shared = np.flatnonzero(words[:, 1] >= len(frequent))
            scores[shared] -= np.log(shares)[words[shared, 1] - len(frequent)]
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, keys[shared]), len(hashes) - 1)
                known = hashes[at] == keys[shared]
                scores[shared[known]] += gains[at[known]]
                shared = shared[~known]
            total = np.bincount(words[:, 0], scores, len(texts)).astype(float)
            count = np.bincount(words[:, 0], minlength=len(texts))
            bounds = np.searchsorted(words[shared, 0], np.arange(len(texts) + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[shared].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(count), pa.array(total, pa.float64()), rare],
                names=["row", "doc_id", "n_words", "known", "rare"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    rows = stored(numbered.mapInArrow(
        run, "row long, doc_id long, n_words long, known double, rare array<long>"), "word-scores")
    joined = rows.select("row", F.explode("rare").alias("word")).join(others.select("word", "n"), "word")
    rare = joined.groupBy("row").agg(F.sum(F.log1p("n")).alias("gain"))
    total = F.col("known") + F.coalesce("gain", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("per_word"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of the folder's ``documents`` under a network trained on them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = word_counts(docs)
    frequent = frequent_words(counts)
    return score_documents(docs, counts, frequent, train_network(docs, frequent))
