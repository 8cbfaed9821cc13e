"""Rule-based quality filtering with thresholds that adapt to each language and source.

Fixed limits count and repetition; everything else is judged against the other
documents of the same language and source. Quantile sketches of each measure (symbols,
exclamations, repeated passages and words that repeat their predecessor) are built per (language, source), merged per language and overall, and a document is
rejected when a measure lies far outside the middle half of its group. A group of
fewer than ``MIN_GROUP`` documents borrows the sketch of its language, and a small
language the sketch of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.llm.rows import free_prefix, with_results
from dumpworks.llm.words import Texts, Words, in_document, repeated, text_chunks
from dumpworks.plans.workspace import stored

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MIN_GROUP = 200

FENCES = {"symbol_rate": (6.0, 0.02), "shout_rate": (6.0, 0.02), "repeat_rate": (6.0, 0.03), "echo_rate": (6.0, 0.03)}
"""Measure: (interquartile ranges above the upper quartile that are accepted, smallest range assumed)."""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts", "n_echoes"]

_SYMBOLS, _SHOUTS = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SHOUTS[list(b"!?")] = True


def count_text(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for every document of a chunk."""
    sums = texts.prefix_hashes()
    words = Words(texts, sums)
    code_points = words.inside & ((texts.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(texts.data == 10)
    line_start = np.sort(np.concatenate((texts.bounds[:-1][np.diff(texts.bounds) > 0], breaks + 1)))
    line_start = np.unique(line_start[line_start < len(texts.data)])
    line_doc = texts.document_of(line_start)
    next_break = np.append(breaks, len(texts.data))[np.searchsorted(breaks, line_start)]
    line_end = np.minimum(next_break, texts.bounds[line_doc + 1])
    has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end, line_doc = line_start[has_word], line_end[has_word], line_doc[has_word]
    lines = in_document(line_doc, texts.span_hashes(sums, line_start, line_end))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_doc, minlength=len(texts))

    at, windows = words.windows(WINDOW_WORDS)
    at = at[repeated(in_document(words.doc[at], windows))]
    steps = np.bincount(at, minlength=len(words.doc) + WINDOW_WORDS + 1) - \
        np.bincount(at + WINDOW_WORDS, minlength=len(words.doc) + WINDOW_WORDS + 1)
    covered = np.cumsum(steps)[:len(words.doc)] > 0
    echo = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    return {
        "n_words": words.count,
        "word_chars": texts.total(code_points),
        "n_symbols": texts.total(_SYMBOLS[texts.data]),
        "n_dup_lines": n_lines - np.bincount(line_doc[first], minlength=len(texts)),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=len(texts)),
        "n_shouts": texts.total(_SHOUTS[texts.data]),
        "n_echoes": np.bincount(words.doc[1:][echo], minlength=len(texts)),
    }


def _counted(docs: DataFrame, keep: list[str], prefix: str) -> DataFrame:
    """The columns ``keep`` and the counts of each text, under prefixed names."""
    columns = list(dict.fromkeys([*keep, "text"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            counts = count_text(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + [pa.array(counts[name], pa.int64()) for name in COUNTS],
                names=keep + [prefix + name for name in COUNTS])

    source = docs.select(*[f"`{name}`" for name in columns])
    schema = source.select(*[f"`{name}`" for name in keep]).schema
    for name in COUNTS:
        schema = schema.add(prefix + name, "long")
    counted = source.mapInArrow(count, schema)
    n = F.greatest(F.col(prefix + "n_words"), F.lit(1))
    return counted.withColumns({
        prefix + "symbol_rate": F.col(prefix + "n_symbols") / n,
        prefix + "shout_rate": F.col(prefix + "n_shouts") / n,
        prefix + "repeat_rate": F.col(prefix + "n_repeat_words") / n,
        prefix + "echo_rate": F.col(prefix + "n_echoes") / n,
        prefix + "failed": (F.col(prefix + "n_words") < MIN_WORDS)
        | (100 * F.col(prefix + "n_repeat_words") > MAX_REPEATED_PERCENT * F.col(prefix + "n_words")),
    })


def group_limits(docs: DataFrame) -> DataFrame:
    """The highest accepted value of each measure for every (lang, source).

    Documents that fail the fixed rules don't shape the limits.
    """
    rows = _counted(docs, ["lang", "source"], "_")
    sketches = rows.groupBy("lang", "source").agg(
        F.sum(F.when(~F.col("_failed"), 1).otherwise(0)).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~F.col("_failed"), F.col(f"_{name}"))).alias(name) for name in FENCES])

    def merged(frame: DataFrame, prefix: str, *keys: str) -> DataFrame:
        return frame.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(name).alias(prefix + name) for name in FENCES])

    by_lang = merged(sketches, "lang_", "lang").withColumnRenamed("lang", "_lang")
    overall = merged(sketches, "all_")
    joined = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(overall))

    def limit(name: str) -> F.Column:
        spread, least = FENCES[name]
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(name)) \
            .when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{name}")).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return F.when(F.col("all_n") > 0, high + spread * F.greatest(high - low, F.lit(least)))

    return joined.select("lang", "source", *[limit(name).alias(f"max_{name}") for name in FENCES])


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the text counts, ``base_failed`` and ``kept`` to every document.

    ``docs`` needs ``text``, ``lang`` and ``source``; the columns ``keep`` (all by default) stay,
    except those named like a result. A NULL or empty text has no words and fails the fixed
    rules. NULL languages and sources form groups of their own. Repeated rows are judged alike.
    """
    keep = docs.columns if keep is None else keep
    prefix = free_prefix(docs)
    carried = list(dict.fromkeys([*keep, "lang", "source"]))
    limits = group_limits(docs)
    # Stored, the limits are known to be small, and the documents don't move to meet them.
    limits = stored(limits.select(*[F.col(name).alias(f"{prefix}of_{name}") for name in limits.columns]), "limits")
    rows = _counted(docs, carried, prefix).join(
        limits, F.col("lang").eqNullSafe(F.col(f"{prefix}of_lang"))
        & F.col("source").eqNullSafe(F.col(f"{prefix}of_source")), "left")
    usual = F.lit(True)
    for name in FENCES:
        usual &= F.coalesce(F.col(prefix + name) <= F.col(f"{prefix}of_max_{name}"), F.lit(True))
    results = {name: F.col(prefix + name) for name in COUNTS[:5]}
    results |= {"base_failed": F.col(prefix + "failed"), "kept": ~F.col(prefix + "failed") & usual}
    return rows.select(*with_results(keep, results))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    prefix = free_prefix(docs, "_in")
    inner = docs.select("text", "lang", "source", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"])
                        .alias(prefix))
    rows = judge_quality(inner).filter("kept")
    return rows.select(*[F.col("text") if c == "text" else F.col(prefix)[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of the folder's ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
