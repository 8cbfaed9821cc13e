"""One place that knows how each raw source is framed and ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dumpworks.operators import ingest as ing
from dumpworks.sources.tables import read_table
from dumpworks.sources.xml import frame_records

# Source table -> the ingest job that reads it.
INGESTERS = {
    "price_lines": ing.ingest_prices,
    "dividend_lines": ing.ingest_dividends,
    "fare_lines": ing.ingest_flights,
    "unigram_lines": ing.ingest_unigrams,
    "bigram_lines": ing.ingest_bigrams,
    "song_lines": ing.ingest_songs,
    "station_files": ing.ingest_stations,
    "wiki_files": ing.ingest_wiki_pages,
}
# Source of XML files -> the element that is one record.
RECORD_TAGS = {"station_files": "station", "wiki_files": "page"}
SOURCES = tuple(INGESTERS)


def records(raw: DataFrame, source: str) -> DataFrame:
    """The units an ingest job sees: lines as they are, XML files framed into records."""
    tag = RECORD_TAGS.get(source)
    return frame_records(raw, tag) if tag else raw


def ingest_raw(raw: DataFrame, source: str) -> DataFrame:
    """Frame (for XML files) and ingest a raw source frame."""
    return INGESTERS[source](records(raw, source))


def ingested(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a dump table from ``folder`` and ingest it, keeping rejects marked."""
    return ingest_raw(read_table(spark, folder, source), source)


def valid(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Accepted rows of a dump table."""
    return ing.accepted(ingested(spark, folder, source))
