"""Example record logic: occurrences of words by their length and year."""

from __future__ import annotations

from pyspark.sql import Row


def word_lengths(record: Row) -> list[tuple[str, int]]:
    """``'<characters> <year>' -> match_count`` for a yearly word count."""
    return [(f"{len(record.gram)} {record.year}", record.match_count)]
