"""Remove every byte of a corpus that lies in a 200-byte string occurring more than once.

The corpus is parsed into phrases by a rolling hash. Among the hashes of all 32-byte strings
inside a 200-byte string, the smallest is its trigger; strings that start one after the other
and share a trigger form a phrase. Equal strings have equal triggers, so they lie in phrases
around the same 32 bytes, and the dictionary of distinct phrases settles nearly everything:

* a phrase that occurs twice consists of repeated strings only;
* a phrase whose trigger occurs nowhere else holds none;
* only phrases that share a trigger and differ are compared, by a suffix array of these dictionary
  entries: strings that are equal for 200 bytes are neighbours in it.

Phrases are counted, not grouped, so a passage that stands in a third of all documents
costs one partial count per task. Long documents are parsed and cut in pieces, so the memory
a task needs doesn't grow with them, apart from the text itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.words import Texts, text_chunks, text_pieces
from dumpworks.plans.workspace import settled

LENGTH = 200
TRIGGER = 32
GROUP_PHRASES = 1_500
"""Phrases compared in one task, about; the strings of a trigger with more distinct phrases are compared as rows."""

PARSE_BYTES = 1 << 18
"""Text parsed at a time: parsing takes about 150 bytes of memory for each byte."""

CUT_PHRASES = 4_000
"""Phrases whose text is handed on at a time."""

_PLACE = np.uint64(28)
_KEY = "doc_id long, text_hash long"


def parse_phrases(texts: Texts) -> dict[str, np.ndarray]:
    """Document, first and last start, trigger and content hash of every phrase.

    ``start`` and ``end`` count from the start of the document or piece; the phrase's text ends ``LENGTH`` bytes after ``end``.
    """
    size, reach = len(texts.data), LENGTH - TRIGGER + 1
    sums = texts.prefix_hashes()
    at = np.arange(max(0, size - TRIGGER + 1))
    keys = texts.span_hashes(sums, at, at + TRIGGER) >> _PLACE << _PLACE | at.astype(np.uint64)
    # The smallest key of every stretch of ``reach`` positions, from running minima of fixed blocks.
    blocks = np.full(-(-max(1, len(keys)) // reach) * reach, np.uint64(2**64 - 1))
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    start = np.arange(max(0, size - LENGTH + 1))
    doc = texts.document_of(start)
    inside = start + LENGTH <= texts.bounds[doc + 1]
    start, doc = start[inside], doc[inside]
    trigger = (np.minimum(behind[start], ahead[start + reach - 1]) & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (trigger[1:] != trigger[:-1]) | (doc[1:] != doc[:-1])))[:len(doc)])
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    low, high, doc, trigger = start[first], start[last], doc[first], trigger[first]
    return {"doc": doc, "start": low - texts.bounds[doc], "end": high - texts.bounds[doc],
            "trigger": texts.span_hashes(sums, trigger, trigger + TRIGGER),
            "phrase": texts.span_hashes(sums, low, high + LENGTH)}


def corpus_phrases(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, end, trigger, phrase`` for all texts of 200 bytes or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A phrase at the edge of two pieces is cut in two that share a trigger, so they are compared like any others.
        for batch, texts, first in text_pieces(batches, LENGTH - 1, PARSE_BYTES):
            found = parse_phrases(texts)
            rows = pa.array(found["doc"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found["start"] + first, pa.int32()),
                 pa.array(found["end"] + first, pa.int32()), pa.array(found["trigger"].view(np.int64)),
                 pa.array(found["phrase"].view(np.int64))],
                names=["doc_id", "text_hash", "start", "end", "trigger", "phrase"])
    return docs.mapInArrow(run, f"{_KEY}, start int, end int, trigger long, phrase long")


def classify_phrases(phrases: DataFrame, group_phrases: int) -> tuple[DataFrame, DataFrame]:
    """The phrases that consist of repeated strings, and one copy of each phrase that has to be compared.

    The second table says for each phrase whether its trigger is ``crowded``: it has too many distinct
    phrases to compare them in one task.
    """
    # The text is parsed twice, which takes less than to keep all phrases between the two steps.
    triggers = phrases.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high"))
    triggers = settled(triggers.filter("n > 1").select("trigger", (F.col("low") < F.col("high")).alias("differ")), "triggers")
    recurring = settled(phrases.join(triggers, "trigger"), "recurring-phrases")
    differing = recurring.filter("differ").drop("differ")
    # Any copy can stand for a phrase, so the first that turns up does; no rows are sorted for it.
    distinct = settled(differing.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("doc_id", "text_hash", "start", "end")]),
        "distinct-phrases")
    compared = distinct.groupBy("trigger").agg(
        F.count(F.lit(1)).alias("phrases"), F.count_if(F.col("copies") == 1).alias("singles")).filter("singles > 0")
    opened = distinct.join(compared, "trigger").select(
        "doc_id", "text_hash", "start", "end", "trigger", (F.col("phrases") > group_phrases).alias("crowded"))
    copied = differing.join(distinct.filter("copies > 1").select("trigger", "phrase"), ["trigger", "phrase"])
    place = ["doc_id", "text_hash", "start", "end"]
    return recurring.filter("not differ").select(place).unionByName(copied.select(place)), settled(opened, "open-phrases")


def _with_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = lists.withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash")), how)


def phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases listed in ``found`` with their text, for documents ``doc_id, text_hash, text, found``."""
    for batch, texts in text_chunks(batches, limit=PARSE_BYTES):
        rows, each, data = pc.list_parent_indices(batch.column("found")), batch.column("found").flatten(), memoryview(texts.data)
        for first in range(0, len(rows), CUT_PHRASES):
            row, some = rows.slice(first, CUT_PHRASES), each.slice(first, CUT_PHRASES)
            base = texts.bounds[row.to_numpy()]
            start, end = base + some.field(0).to_numpy(), base + some.field(1).to_numpy() + LENGTH
            pieces = [data[s:e] for s, e in zip(start.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row), some.field(0), some.field(2), some.field(3),
                 pa.array(pieces, pa.binary())],
                names=["doc_id", "text_hash", "start", "trigger", "crowded", "text"])
        pa.default_memory_pool().release_unused()


def phrase_strings(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, offset and hash of every 200-byte string of some phrases' texts."""
    lengths = np.diff(texts.bounds) - LENGTH + 1
    phrase = np.repeat(np.arange(len(texts)), lengths)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    start = texts.bounds[phrase] + offset
    return phrase, offset, texts.span_hashes(texts.prefix_hashes(), start, start + LENGTH)


def repeated_strings(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and offset of every 200-byte string that occurs more than once in some phrases' texts.

    All suffixes of the texts are ranked by their first 8, 16, 32, ... and at last 200 bytes, each time from the
    ranks of two shorter strings. Strings of equal rank are equal, byte by byte.
    """
    lengths = np.diff(texts.bounds) - LENGTH + 1
    phrase = np.repeat(np.arange(len(texts)), lengths)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    data = np.concatenate((texts.data, np.zeros(LENGTH, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    rank = np.unique(np.ascontiguousarray(words).view(np.uint64).ravel(), return_inverse=True)[1]
    size = 8
    while size < LENGTH:
        step = min(size, LENGTH - size)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank, size = np.unique(pairs, return_inverse=True)[1], size + step
    rank = rank[texts.bounds[phrase] + offset]
    same = np.bincount(rank)[rank] > 1
    return phrase[same], offset[same]


def _spans(table: pa.Table | pa.RecordBatch, phrase: np.ndarray, offset: np.ndarray) -> dict[str, pa.Array]:
    """Runs of neighbouring string starts, as first and last start in the document."""
    new = np.concatenate(([True], (phrase[1:] != phrase[:-1]) | (offset[1:] != offset[:-1] + 1)))[:len(phrase)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(phrase))[:len(first)] - 1
    rows = pa.array(phrase[first])
    base = table.column("start").to_numpy()[phrase[first]]
    return {"doc_id": table.column("doc_id").take(rows), "text_hash": table.column("text_hash").take(rows),
            "start": pa.array(base + offset[first], pa.int32()), "end": pa.array(base + offset[last], pa.int32())}


def compare_phrases(docs: DataFrame, phrases: DataFrame, group_phrases: int) -> DataFrame:
    """``doc_id, text_hash, start, end``: the runs of strings that the open phrases share."""
    # All texts are moved to their phrases once; from here on only the phrases' own text is needed.
    lists = phrases.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end", "trigger", "crowded")).alias("found"))
    cut = settled(_with_lists(docs, lists, "inner").select("doc_id", "text_hash", "text", "found").mapInArrow(
        phrase_texts, f"{_KEY}, start int, trigger long, crowded boolean, text binary"), "phrase-texts")

    def compare(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        _, texts = next(text_chunks([batch], limit=1 << 40))
        return pa.table(_spans(batch, *repeated_strings(texts)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, limit=PARSE_BYTES):
            phrase, offset, keys = phrase_strings(texts)
            rows, start = pa.array(phrase), batch.column("start").to_numpy()[phrase] + offset
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_hash").take(rows),
                 pa.array(start, pa.int32()), pa.array(keys.view(np.int64))],
                names=["doc_id", "text_hash", "start", "string"])

    group = F.pmod(F.xxhash64("trigger"), F.lit(phrases.count() // group_phrases + 1))
    few = cut.filter("not crowded").groupBy(group).applyInArrow(compare, f"{_KEY}, start int, end int")
    strings = cut.filter("crowded").mapInArrow(spell, f"{_KEY}, start int, string long")
    twice = strings.groupBy("string").count().filter("count > 1").select("string")
    many = strings.join(twice, "string").select("doc_id", "text_hash", "start", F.col("start").alias("end"))
    return few.unionByName(many)


def merged_spans(found: pa.StructArray | None) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of the stretches that the strings starting in the found spans cover."""
    if found is None or not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, end = (found.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order] + LENGTH)
    first = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
    return start[first], end[np.append(first[1:], len(start)) - 1]


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, group_phrases: int = GROUP_PHRASES, texts: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row.

    ``kept`` is what is left of the text's UTF-8 bytes, which may begin or end inside a character; without ``texts``
    it is left out. A NULL text counts as empty, and texts under 200 bytes lose nothing. Repeated rows repeat each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    whole, opened = classify_phrases(corpus_phrases(docs), group_phrases)
    spans = compare_phrases(docs, opened, group_phrases)
    lists = settled(whole.unionByName(spans).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("found")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, piece in text_chunks(batches):
            out = []
            for i, found in enumerate(batch.column("found")):
                data = memoryview(piece.data[piece.bounds[i]:piece.bounds[i + 1]])
                first, last = merged_spans(found.values if found.is_valid else None)
                kept = [data[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(data)], strict=True)]
                digest = hashlib.sha256()
                for part in kept:
                    digest.update(part)
                row = (len(data), int((last - first).sum()), len(first), digest.hexdigest())
                out.append((*row, b"".join(kept)) if texts else row)
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            columns = [pa.array(column) for column in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *names[:len(columns)]])

    return _with_lists(docs, lists, "left").select("doc_id", "text", "found").mapInArrow(
        remove, RESULT + ", kept binary" * texts)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in the folder's ``documents`` table, and a digest of what is left of each text."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), texts=False)
