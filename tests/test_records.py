"""Ingest jobs and reports as users run them: files, counts and replacement. All records are made up."""

import pytest

from dumpworks.plans import fares, markets, ngrams
from dumpworks.plans.sinks import read_key_values
from tests.conftest import files_frame, lines_frame

PRICE = "NYSE,{},2010-01-04,1,2,1,2,100,2"
STATION = "<station><id>{}</id><name>A</name><lat>1</lat><long>2</long><nbBikes>3</nbBikes><nbEmptyDocks>4</nbEmptyDocks></station>"
PAGE = "<page><title>T</title><id>{}</id><revision><id>5</id></revision></page>"

LINES = {
    "price_lines": [PRICE.format("A"), PRICE.format("B"), "bad"],
    "dividend_lines": ["NYSE,A,2010-01-04,0.5", "NYSE,A,2010-02-04,0.25", "x,y"],
    "unigram_lines": ["a\t1990\t1\t1\t1", "b\t1990\t1\t1\t1", "bad"],
    "bigram_lines": ["big bear\t1990\t7\t1\t1", "red fox\t1990\t1\t1\t1", "bad"],
    "song_lines": ["\t".join(["x"] * 54), "\t".join(["y"] * 54), "bad"],
}
FILES = {
    "station_files": STATION.format(1) + STATION.format(2) + STATION.format("x"),
    "wiki_files": PAGE.format(1) + PAGE.format(2) + PAGE.format("x"),
}
NAME = "01_02_2012__03_04_05.xml"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("dumps")
    for name, values in LINES.items():
        lines_frame(spark, values).write.parquet(str(root / f"{name}.parquet"))
    for name, body in FILES.items():
        files_frame(spark, {NAME: body}).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def numbers(spark, path):
    return {r["key"]: int(r["value"]) for r in read_key_values(spark, path).collect()}


@pytest.mark.parametrize("job,text", [
    (markets.dividend_stats, {("A", "0.5,0.375")}),
    (markets.highest_dividend, {("A", "$0.50")}),
    (markets.peak_market_cap, {("A", "$200.00"), ("B", "$200.00")}),
    (ngrams.alliteration_by_year, {("B 1990", "7")}),
], ids=lambda job: getattr(job, "__name__", ""))
def test_reports_write_text(spark, folder, tmp_path, job, text):
    out = str(tmp_path / "report")
    for _ in range(2):
        assert job(spark, folder, output=out).count() == len(text)
        assert {tuple(r) for r in read_key_values(spark, out).collect()} == text


def test_dividend_statistics_count_lines(spark, folder, tmp_path):
    markets.dividend_stats(spark, folder, str(tmp_path / "stats"))
    assert numbers(spark, str(tmp_path / "stats.counts")) == {"mapped": 2, "skipped": 1}


def test_flights_are_landed_too(spark, sf001, tmp_path):
    out = str(tmp_path / "fares")
    rows = fares.ingest_flights(spark, sf001, out).count()
    assert numbers(spark, f"{out}.counts")["mapped"] == rows > 0
