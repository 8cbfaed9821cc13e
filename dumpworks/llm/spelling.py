"""Group the spelling variants of a corpus: rare words next to a frequent word that differs by one character.

Every word is arranged by how often it holds the letters of each of a few groups. One inserted, deleted or
replaced character adds at most one letter to a group and takes at most one from another. So the words near
a given one are found by walking down a trie of these counts with a budget of one surplus and one deficit,
depth first, and only the words at the leaves reached are compared letter by letter.

The upper levels of the trie deal the words to tasks. A word visits the tasks that its budget can reach, in one
direction only, since both of two near words would find each other. The more words there are, the more levels
it takes to keep the tasks small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.plans.workspace import stored

GROUPS = ["e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "u", "c", "m", "gpv", "bfwy"]
"""Letters counted together, one trie level each, frequent ones first; all other letters form a last group."""

LEVELS = len(GROUPS) + 1
MOST = 9
"""Counts above this are taken as this, which never parts near words."""

TASK_WORDS = 15_000
"""Words of one branch of the trie that a task takes, if more levels can part them."""

STATES = 1 << 16
"""Steps down the trie taken at a time."""

SHORT = 32
"""Length up to which words are compared all at once."""

LEAST_LENGTH, LEAST_COUNT, RATIO = 7, 2, 10

_GROUP_OF = np.full(256, LEVELS - 1)
for _level, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(c) for c in _letters]] = _level


def words_with_slips(docs: DataFrame, least_length: int = LEAST_LENGTH, slip: int = 31) -> DataFrame:
    """Every run of Latin letters in ``docs``, A-Z lower-cased, as ``word``, if it keeps ``least_length`` letters.

    One run in ``slip``, chosen by a checksum of document and run, loses a letter, as if mistyped. With
    ``slip=0`` words stay as written.
    """
    # Shorter runs can't give a word, and the longest possible run is always taken whole.
    runs = F.regexp_extract_all("text", F.lit(rf"([A-Za-zÀ-ÿ]{{{least_length},}})"), 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, lower).alias("run"))
    if not slip:
        return found.select(F.col("run").alias("word"))
    mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (F.col("mark") % F.length("run")).cast("int")
    short = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    word = F.when(F.col("mark") % slip == 0, short).otherwise(F.col("run"))
    return found.withColumn("mark", mark).select(word.alias("word")).where(F.length("word") >= least_length)


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group every word has, one row a word."""
    out = np.empty((len(words), LEVELS), np.int8)
    for first in range(0, len(words), 10_000):
        some = words[first:first + 10_000]
        data = np.frombuffer("".join(some).encode("latin-1"), np.uint8)
        row = np.repeat(np.arange(len(some)), [len(word) for word in some])
        counts = np.bincount(row * LEVELS + _GROUP_OF[data], minlength=len(some) * LEVELS)
        out[first:first + len(some)] = np.minimum(counts, MOST).reshape(-1, LEVELS)
    return out


def reachable(prefix: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Count prefixes after the given one, in order, that a surplus and a deficit of one can reach."""
    found = {prefix}
    for up in range(-1, len(prefix)):
        for down in range(-1, len(prefix)):
            if up != down:
                other = list(prefix)
                if up >= 0:
                    other[up] += 1
                if down >= 0:
                    other[down] -= 1
                if min(other) >= 0 and max(other) <= MOST:
                    found.add(tuple(other))
    return sorted(p for p in found if p > prefix)


class Trie:
    """Words by their letter counts from one level on; a node is a run of neighbours in sorted order."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        counts = counts[self.order]
        node = np.zeros(len(counts), np.int64)
        self.keys = []
        for level in range(counts.shape[1]):
            keys, node = np.unique(node * (MOST + 3) + counts[:, level] + 1, return_inverse=True)
            self.keys.append(keys)
        self.first = np.searchsorted(node, np.arange(node.max(initial=-1) + 2))

    def near(self, counts: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a query, given by its counts and what is left of its budget, and a word that may be near it."""
        every = np.arange(len(counts))
        stack = [(0, every, np.zeros(len(counts), np.int64), surplus, deficit)]
        while stack:
            level, query, node, more, less = stack.pop()
            if len(query) > STATES:
                half = len(query) // 2
                stack += [(level, *(a[:half] for a in (query, node, more, less))),
                          (level, *(a[half:] for a in (query, node, more, less)))]
                continue
            if level == len(self.keys):
                size = self.first[node + 1] - self.first[node]
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(query, size), self.order[np.repeat(self.first[node], size) + place]
                continue
            keys, steps = self.keys[level], []
            for change in (-1, 0, 1):
                able = np.flatnonzero(more >= change) if change > 0 else np.flatnonzero(less >= -change)
                wanted = node[able] * (MOST + 3) + counts[query[able], level] + change + 1
                child = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                there = keys[child] == wanted
                able = able[there]
                steps.append((query[able], child[there], more[able] - (change > 0), less[able] - (change < 0)))
            stack.append((level + 1, *(np.concatenate(column) for column in zip(*steps, strict=True))))


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


class Letters:
    """Words as byte matrices, aligned at their first and at their last letter."""

    def __init__(self, words: list[str]):
        self.words, self.size = words, np.array([len(word) for word in words])
        cut = [word.encode("latin-1")[:SHORT] for word in words]
        self.head = np.array(cut, f"S{SHORT}").view(np.uint8).reshape(-1, SHORT)
        self.tail = np.array([word[::-1] for word in cut], f"S{SHORT}").view(np.uint8).reshape(-1, SHORT)

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words numbered ``a`` and ``b`` differ by one character, pair by pair."""
        size, other = self.size[a], self.size[b]
        longer = np.maximum(size, other)
        out = np.zeros(len(a), bool)
        close = np.flatnonzero((np.abs(size - other) <= 1) & (longer <= SHORT))
        # Beyond the shorter word's end padding differs from letters, or both are padding and the words are equal.
        head = (self.head[a[close]] != self.head[b[close]])
        tail = (self.tail[a[close]] != self.tail[b[close]])
        differ = head.any(1)
        out[close] = differ & (head.argmax(1) + tail.argmax(1) >= longer[close] - 1)
        for i in np.flatnonzero(longer > SHORT):
            out[i] = one_apart(self.words[a[i]], self.words[b[i]])
        return out


def branches(words: DataFrame, levels: int) -> DataFrame:
    """``branch, visiting, counts, word, n``: every word in its own branch and in those its budget reaches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[bytes]] = {}
        for batch in batches:
            if not len(batch):
                continue
            counts = letter_counts(batch.column(0).to_pylist())
            row, branch, visiting = [], [], []
            for i, prefix in enumerate(counts[:, :levels]):
                own = prefix.tobytes()
                if own not in known:
                    known[own] = [own, *(bytes(p) for p in reachable(tuple(prefix.tolist())))]
                reached = known[own]
                row += [i] * len(reached)
                branch += reached
                visiting += [False] + [True] * (len(reached) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(branch, pa.binary()), pa.array(visiting), *batch.take(pa.array(row)).columns],
                names=["branch", "visiting", "word", "n"])
    return words.select("word", "n").mapInArrow(run, "branch binary, visiting boolean, word string, n long")


def match_branch(table: pa.Table, levels: int) -> Iterator[pa.Table]:
    """``word, near, near_n`` for the words of one branch and its visitors."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    visiting = table["visiting"].to_numpy(zero_copy_only=False)
    home = np.flatnonzero(~visiting)
    if len(home):
        counts, letters = letter_counts(words), Letters(words)
        prefix = counts[:, :levels]
        step = np.frombuffer(table["branch"][0].as_py(), np.int8)[:levels] - prefix
        trie = Trie(counts[home, levels:])
        surplus, deficit = 1 - (step > 0).sum(1), 1 - (step < 0).sum(1)
        for query, found in trie.near(counts[:, levels:], surplus, deficit):
            found = home[found]
            near = letters.one_apart(query, found)
            query, found = query[near], found[near]
            back = visiting[query]  # words of the same branch find each other
            a, b = np.concatenate((query, found[back])), np.concatenate((found, query[back]))
            yield pa.table({"word": table["word"].take(pa.array(a)), "near": table["word"].take(pa.array(b)), "near_n": n[b]})


def near_words(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """``word, near, near_n``: all pairs of distinct ``word``s that differ by one character, in both directions."""
    def level_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, times = np.unique(letter_counts(batch.column(0).to_pylist()), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in found]), pa.array(times)], ["counts", "n"])

    leaves = stored(words.select("word").mapInArrow(level_sizes, "counts binary, n long")
                    .groupBy("counts").agg(F.sum("n").alias("n")), "letter-counts")
    for levels in range(4, LEVELS):
        branch = F.substring("counts", 1, levels)
        largest = leaves.groupBy(branch).agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
        if largest <= task_words:
            break

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in match_branch(pa.Table.from_batches(batches), levels):
            yield from found.to_batches()

    return branches(words, levels).groupBy("branch").applyInArrow(match, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word gets by following ``form`` to the last; forms must not lead in circles."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(onward, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return steps


def group_variants(words: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO,
                   task_words: int = TASK_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct ``word`` that occurs ``least_count`` times.

    ``form`` is the most frequent word near it (ties: the first in code-point order), if that is ``ratio``
    times as frequent; ``root`` is the last of the chain of forms, or the word itself. NULL words are ignored.
    """
    counts = stored(words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= least_count), "words")
    near = near_words(counts, task_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = counts.join(near, "word", "left")
    frequent = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(joined.select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.order")).alias("form_n")), "forms")
    last = roots(formed.where(F.col("form").isNotNull()))
    return formed.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among the words of the folder's ``documents`` table, some of them with a letter dropped."""
    return group_variants(words_with_slips(spark.read.parquet(f"{folder}/documents.parquet")))
