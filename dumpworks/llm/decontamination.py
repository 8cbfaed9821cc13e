"""Find benchmark items inside documents, allowing a few changed characters.

An item with an error budget of ``k`` edits is split into ``k + 1`` pieces. Text that
holds the item with at most ``k`` edits holds at least one piece unchanged, so exact
hits of the pieces find every possible match, and Myers' bit-parallel edit distance
decides each of them. Short items are searched for as they are, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.plans.workspace import stored

ERRORS_PER_100 = 5
"""Edits allowed for every 100 characters of an item."""

MIN_CHARS = 40
"""Shorter items may turn up in ordinary text by chance: they allow no edits, and no document is dropped for them by default."""

BLOCK_CHARS = 8_000_000
"""Benchmark text that one pass over the documents searches for; larger benchmarks take several passes."""


def normal_text(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def allowed_edits(item: str) -> int:
    """Error budget of an item in normal text."""
    return len(item) * ERRORS_PER_100 // 100 if len(item) >= MIN_CHARS else 0


def between_words(text: str, start: int, end: int) -> bool:
    """Whether the span cuts no word of the text in two."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any substring of ``text``, and where the first such substring ends."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << i
    up, down, score = full, 0, size
    best, end = size, 0
    for j, char in enumerate(text):
        equal = places.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise = down | (full & ~(across | up))
        fall = up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        side = equal | down
        up = full & (fall | ~(side | rise))
        down = full & rise & side
        if score < best:
            best, end = score, j + 1
    return best, end


class PieceIndex:
    """Exact search for the pieces of all items of one block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(items):
            count = allowed_edits(text) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, start))
        self.finder = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.finder.add_word(piece, (len(piece), places))
        self.finder.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """``item number, distance, start, end``: the closest match of each item in a normal text."""
        found: dict[int, tuple[int, int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (length, places) in self.finder.iter(text):
            for number, offset in places:
                item = self.items[number][1]
                budget = allowed_edits(item)
                start = last + 1 - length - offset
                if number in found and found[number][0] == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if len(item) < MIN_CHARS and not between_words(text, start, start + len(item)):
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[number] = (0, start, start + len(item))
                    continue
                begin = max(0, start - budget)
                distance, end = best_match(item, text[begin:start + len(item) + budget])
                if distance <= budget and distance < found.get(number, (budget + 1,))[0]:
                    found[number] = (distance, max(0, start), begin + end)
        for number, match in sorted(found.items()):
            yield number, *match


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, min_chars: int = 1) -> DataFrame:
    """``doc_id, item_id, distance, start, end`` for every document that holds a benchmark item.

    Case and white space don't count; positions refer to the text without such differences. Each
    (document, item) appears once, with its closest match. Documents and items without text, and
    items under ``min_chars`` characters, match nothing; repeated document rows each give their rows,
    and rows with the same id and item text count as one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        F.length("text") >= min_chars).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    schema = "doc_id long, item_id long, distance int, start long, end long"

    def search(wanted: list[tuple[int, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PieceIndex(wanted)
            for batch in batches:
                rows = [(doc.as_py(), wanted[number][0], *match)
                        for doc, text in zip(batch.column(0), batch.column(1), strict=True) if text.is_valid
                        for number, *match in index.matches(normal_text(text.as_py()))]
                if rows:
                    columns = list(zip(*rows, strict=True))
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                        names=["doc_id", "item_id", "distance", "start", "end"])
        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    result = None
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = [(row.item_id, text) for row in mine.toLocalIterator()
                  if len(text := normal_text(row.text)) >= min_chars]
        if not wanted:
            continue
        found = stored(search(wanted), "benchmark-matches")
        result = found if result is None else result.unionByName(found)
    return spark.createDataFrame([], schema) if result is None else result


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents that hold no benchmark item of ``min_chars`` characters or more.

    Documents without an id can't be told apart and stay.
    """
    found = find_benchmark_text(docs, benchmark, min_chars).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"] == F.col("_found"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the folder's ``benchmark`` table found in its ``documents`` table."""
    return find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"))
