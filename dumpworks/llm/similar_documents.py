"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

The shingles of a document are dealt into slices by hash, and each slice is folded into one
word by XOR. Shingles that two documents share cancel out of the comparison, so the number of
words in which their sketches differ is at most the number of shingles they don't share. For
documents of one size band that number is bounded, and the slices are as many as leave about one
difference to a slice: linked documents then agree in some slices, and meet there. Sets that
meet are compared by bit sketches, in which each unshared shingle flips one bit at most, and
verified on the full sets, except where both are already linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.words import Texts, Words, in_document, mixed, text_chunks
from dumpworks.operators.graphs import connected_components
from dumpworks.plans.workspace import stored

SHINGLE_WORDS = 5
PERCENT = 80
BAND_RATIO = 100 / PERCENT
"""Linked documents differ in size by this factor at most, so they lie in the same band or in neighbours."""

SLICES = 64
DIFFERENCES = 1.2
"""Unshared shingles per slice, at most, on average. A linked pair then agrees in a given slice with a
probability of 0.26 or more, and in none of ``SLICES`` with one under 1e-8."""

TASK_SHINGLES = 1_000_000
"""Shingles in a part of a group; a task compares two parts."""

LEAST_SHINGLES = 3
"""Slices of larger documents that hold fewer shingles say too little and are left out."""


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, in order of document."""
    words = Words(texts, texts.prefix_hashes(fold_case=True))
    at, keys = words.windows(SHINGLE_WORDS)
    docs = words.doc[at]
    short = np.flatnonzero((words.count > 0) & (words.count < SHINGLE_WORDS))
    if len(short):  # the whole sequence is the only shingle
        first = np.searchsorted(words.doc, short)
        own = np.zeros(len(short), np.uint64)
        for i in range(SHINGLE_WORDS - 1):
            more = words.count[short] > i
            own[more] = mixed(own[more] + words.hash[first[more] + i] + np.uint64(i + 1))
        docs, keys = np.concatenate((docs, short)), np.concatenate((keys, own))
    _, first = np.unique(in_document(docs, keys), return_index=True)
    docs, keys = docs[first], keys[first]
    order = np.lexsort((keys, docs))
    return docs[order], keys[order]


def slice_words(docs: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and value of every sketch word, made for a document's own size band and the next."""
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND_RATIO)).astype(np.int64)
    found_docs, found = [], []
    for above in (0, 1):
        largest = np.floor(BAND_RATIO ** (band + above + 1.0))
        most = np.floor(2 * largest * (100 - PERCENT) / (100 + PERCENT))
        pieces = np.maximum(2, np.ceil(most / DIFFERENCES)).astype(np.int64)
        deals = np.where(most >= 1, -(-SLICES // pieces), 0)
        least = np.where(sizes >= 40, LEAST_SHINGLES, 1)
        for deal in range(int(deals.max(initial=0))):
            rows = np.flatnonzero(deals[docs] > deal)
            own, keys = docs[rows], shingles[rows]
            piece = (mixed(keys + np.uint64(2 * deal + 1)) % pieces[own].astype(np.uint64)).astype(np.int64)
            used = piece < SLICES
            cell, keys = own[used] * SLICES + piece[used], keys[used]
            if not len(cell):
                continue
            order = np.argsort(cell, kind="stable")
            cell, keys = cell[order], keys[order]
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            folded = np.bitwise_xor.reduceat(keys, starts)
            count = np.diff(np.append(starts, len(cell)))
            cell = cell[starts]
            full = count >= least[cell // SLICES]
            cell, folded = cell[full], folded[full]
            place = (band[cell // SLICES] + above) * 4096 + deal * SLICES + cell % SLICES
            found_docs.append(cell // SLICES)
            found.append(mixed(folded ^ mixed(place.astype(np.uint64))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found_docs), np.concatenate(found)


def _lists(docs: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    """The values of each document as an Arrow list column."""
    order = np.argsort(docs, kind="stable")
    bounds = np.searchsorted(docs[order], np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[order].view(np.int64)))


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, words``; documents with equal sets get equal ``set_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            owner, shingles = shingle_sets(texts)
            sizes = np.bincount(owner, minlength=len(texts))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(5)), dtype=np.uint64)))
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            set_id = mixed(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(set_id),
                 _lists(*slice_words(owner, shingles, sizes), len(texts))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "words"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id long, words array<long>")


class SetGroup:
    """Shingle sets held in one task, with parity sketches to rule out most pairs."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(own) for own in sets])
        bits = min(4096, max(256, 1 << int(2 * self.sizes.mean()).bit_length()))
        self.sketches = np.zeros((len(sets), bits // 64), np.uint64)
        for row, own in zip(self.sketches, sets, strict=True):
            odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
            row[:] = np.packbits(odd).view(np.uint64)

    def similar(self, i: int, j: int) -> bool:
        one, two = self.sets[i], self.sets[j]
        at = np.minimum(np.searchsorted(one, two), len(one) - 1)
        shared = int((one[at] == two).sum())
        return 100 * shared >= PERCENT * (len(one) + len(two) - shared)

    def links(self) -> Iterator[tuple[int, int]]:
        """Enough links to connect whatever similar pairs connect: none within a part already connected."""
        part = np.arange(len(self.sets))
        for i in range(len(self.sets) - 1):
            rest = np.flatnonzero(part[i + 1:] != part[i]) + i + 1
            unshared = (self.sizes[rest] + self.sizes[i]) * (100 - PERCENT) // (100 + PERCENT)
            rest = rest[np.abs(self.sizes[rest] - self.sizes[i]) <= unshared]
            # An unshared shingle flips one bit at most, so a greater distance rules a pair out.
            distance = np.bitwise_count(self.sketches[rest] ^ self.sketches[i]).sum(1, dtype=np.int64)
            unshared = (self.sizes[rest] + self.sizes[i]) * (100 - PERCENT) // (100 + PERCENT)
            for j in rest[distance <= unshared]:
                if part[j] != part[i] and self.similar(i, j):
                    part[part == part[j]] = part[i]
                    yield i, int(j)


def links_within(docs: DataFrame, sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Links ``src, dst`` between the set ids of each group; ``groups`` holds ``set_id, weight, component``.

    A group of more than ``TASK_SHINGLES`` shingles is dealt into parts, and every two parts meet in a task
    of their own, so no task holds more than two parts.
    """
    chosen = sketches.join(groups, "set_id").groupBy("set_id", "component", "weight", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"))
    totals = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("parts"))
    chosen = chosen.join(totals, "component").select(
        "set_id", "component", "weight", "parts", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part"),
        F.col("row.doc_id").alias("of_id"), F.col("row.text_hash").alias("of_hash"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            columns = [batch.column(i) for i in range(5)]
            yield pa.RecordBatch.from_arrays([*columns, _lists(*shingle_sets(texts), len(texts))],
                                             names=[*batch.schema.names[:5], "shingles"])

    rows = docs.join(chosen, docs["doc_id"].eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_hash")))
    sets = rows.select("set_id", "component", "weight", "parts", "part", "text").mapInArrow(
        build, "set_id long, component long, weight long, parts long, part long, shingles array<long>")
    others = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    others = F.when(F.col("parts") == 1, others).otherwise(F.array_remove(others, F.col("part")))
    dealt = sets.withColumn("other", F.explode(others)).select(
        "component", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"),
        "set_id", "weight", "shingles")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("weight", "descending"), ("set_id", "ascending")])
        ids = table.column("set_id").to_numpy()
        lists = table.column("shingles").combine_chunks()
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)  # sorted as unsigned
        group = SetGroup([values[s:e] for s, e in zip(bounds, bounds[1:], strict=False)])
        found = np.array(list(group.links()), np.int64).reshape(-1, 2)
        return pa.table({"src": ids[found[:, 0]], "dst": ids[found[:, 1]]})

    return dealt.groupBy("component", "one", "two").applyInArrow(link, "src long, dst long")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Words are compared without regard to the case of A-Z. A document of fewer than five words has its whole
    sequence as one shingle. One without words has none and is linked with nothing. ``component_id`` is the
    smallest id that can be reached by links; repeated rows and documents with equal sets are always linked.
    """
    sketches = stored(document_sketches(docs), "sketches")
    members = sketches.filter("n_shingles > 0").select("set_id", F.explode("words").alias("word"))
    # Copies have one set id, so only words that different sets share bring anything together.
    shared = members.groupBy("word").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low < high")
    met = stored(members.join(shared.select("word", "low"), "word").distinct(), "shared-words")

    # Sets that meet, directly or through others, make a group; links are sought within groups.
    # Every word stands for the smallest set that has it, every set for the smallest of those, so the
    # graph to be connected has an edge for two words that meet in any set, not one for every set.
    nodes = met.groupBy("set_id").agg(F.count(F.lit(1)).alias("weight"), F.min("low").alias("least"))
    edges = met.join(nodes, "set_id").select(F.col("least").alias("src"), F.col("low").alias("dst"))
    edges = stored(edges.filter("src != dst").distinct(), "edges")
    linked = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    groups = nodes.join(connected_components(linked, edges).withColumnRenamed("id", "least"), "least", "left")
    groups = stored(groups.select("set_id", "weight", F.coalesce("component", "least").alias("component")), "groups")
    links = stored(links_within(docs, sketches, groups), "links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    parts = connected_components(linked, links)

    whole = sketches.join(parts.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    least = whole.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return whole.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def without_similar(docs: DataFrame) -> DataFrame:
    """The documents with one of each linked group: that of the smallest id. Rows without an id stay."""
    found = link_similar(docs).filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone"))
    return docs.join(found.distinct(), docs["doc_id"] == F.col("_gone"), "left_anti")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Linked groups of the folder's ``documents`` table."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
