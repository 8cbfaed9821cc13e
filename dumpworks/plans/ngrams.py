"""Runnable n-gram jobs: each takes a session and the folder of dump tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dumpworks.operators import ngrams as ng
from dumpworks.operators.dumps import ingested, valid
from dumpworks.operators.ingest import BIGRAM_COLUMNS, UNIGRAM_COLUMNS
from dumpworks.plans import reports
from dumpworks.plans.records import landed, text_report
from dumpworks.plans.sinks import write_key_values
from dumpworks.plans.workspace import run_dir, stored


def ingest_unigrams(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed rows, the rejected lines and their counts to ``output``; return the typed rows."""
    return landed(spark, folder, "unigram_lines", output).select("file_name", "line_no", *UNIGRAM_COLUMNS)


def ingest_bigrams(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed rows, the rejected lines and their counts to ``output``; return the typed rows."""
    return landed(spark, folder, "bigram_lines", output).select("file_name", "line_no", *BIGRAM_COLUMNS)


def count_unigrams(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the count of accepted records as ``total<TAB>n`` text and return it."""
    return reports.count_report(ingested(spark, folder, "unigram_lines"), output or run_dir(spark, "count_unigrams"), (folder,))


def count_bigrams(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the count of accepted records as ``total<TAB>n`` text and return it."""
    return reports.count_report(ingested(spark, folder, "bigram_lines"), output or run_dir(spark, "count_bigrams"), (folder,))


def match_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ng.match_count_by_year(valid(spark, folder, "unigram_lines"))


def alliterative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ng.alliterative_pairs(valid(spark, folder, "bigram_lines"))


def alliteration_by_year(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write ``letter year<TAB>n`` lines and return the totals."""
    totals = ng.alliteration_by_year(alliterative_pairs(spark, folder))
    return text_report(totals, "alliteration_by_year", output, F.concat_ws(" ", "letter", "year"), F.col("n"), folder)


def anagram_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ng.anagram_pairs(valid(spark, folder, "bigram_lines"))


def anagram_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ng.anagram_totals(anagram_pairs(spark, folder))


def sorted_key_value_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the alliteration totals as ``key<TAB>value`` lines ordered by key bytes and return the report."""
    totals = ng.alliteration_by_year(alliterative_pairs(spark, folder))
    report = stored(ng.key_value_report(totals), "alliteration_rows")
    write_key_values(report, output or run_dir(spark, "alliteration_report"), "key", "value", (folder,), ordered=True)
    return report


def top_words_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return ng.top_words_by_year(valid(spark, folder, "unigram_lines"))


def word_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ng.word_relative_frequency(valid(spark, folder, "unigram_lines"))


def next_word_top3(spark: SparkSession, folder: str) -> DataFrame:
    return ng.next_word_top(valid(spark, folder, "bigram_lines"), 3)


def heavy_hitter_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ng.heavy_hitters(valid(spark, folder, "unigram_lines"))


def distinct_grams_by_year_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ng.distinct_grams_by_year(valid(spark, folder, "unigram_lines"))


def bigram_conditional_probability(spark: SparkSession, folder: str) -> DataFrame:
    return ng.conditional_probability(valid(spark, folder, "bigram_lines"), valid(spark, folder, "unigram_lines"))


def rising_words_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return ng.rising_words(valid(spark, folder, "unigram_lines"))
