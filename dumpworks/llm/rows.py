"""Helpers that carry a document's other columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_prefix(frame: DataFrame, base: str = "_x") -> str:
    """A prefix that no column of the frame starts with, for working columns."""
    while any(name.lower().startswith(base) for name in frame.columns):
        base += "_"
    return base


def with_results(columns: list[str], results: dict[str, Column]) -> list[Column]:
    """Select list of some input columns and the results; a result replaces an input column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(f"`{name}`") for name in columns if name.lower() not in taken]
    return kept + [value.alias(name) for name, value in results.items()]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
