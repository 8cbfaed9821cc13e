"""Text sinks, raw readers and versioned tables. The lines written here are made up for the tests."""

import gzip

import pytest
from pyspark.sql import functions as F

from dumpworks.operators import ingest as ing
from dumpworks.plans import reports
from dumpworks.plans.sinks import read_key_values, refuse_inside, write_key_values
from dumpworks.sources.tables import read_raw_files, read_raw_lines
from tests.conftest import lines_frame


def test_key_values_replace_earlier_output(spark, tmp_path):
    out = str(tmp_path / "kv")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write_key_values(df, out, "k", "v")
    write_key_values(df.where("k = 'b'"), out, "k", "v")
    assert [tuple(r) for r in read_key_values(spark, out).collect()] == [("b", "2")]


def test_key_value_reader_splits_at_first_tab(spark, tmp_path):
    p = tmp_path / "in"
    p.mkdir()
    (p / "part.txt").write_text("a\tb\tc\nnotab\n")
    assert sorted(tuple(r) for r in read_key_values(spark, str(p)).collect()) == [("a", "b\tc"), ("notab", "")]


def test_refuse_inside(spark):
    refuse_inside("/out/x", ["/in"])
    for output in ("/data/in/x", "/data/in", "/data", "file:/data/in/x", "file:///data"):
        with pytest.raises(ValueError):
            refuse_inside(output, ["/data/in"])


def test_count_job_writes_total_and_reports_skips(spark, tmp_path):
    lines = lines_frame(spark, ["a\t1990\t1\t1\t1", "bad", "b\t1991\t2\t2\t2"])
    m = reports.count_job(ing.ingest_unigrams(lines), str(tmp_path / "count"))
    assert (m.records_mapped, m.records_skipped, m.unique_keys) == (2, 1, 1)
    assert [tuple(r) for r in read_key_values(spark, str(tmp_path / "count")).collect()] == [("total", "2")]
    empty = reports.count_job(ing.ingest_unigrams(lines_frame(spark, ["bad"])), str(tmp_path / "none"))
    assert empty.records_mapped == 0 and read_key_values(spark, str(tmp_path / "none")).count() == 0


def test_raw_readers(spark, tmp_path):
    d = tmp_path / "raw"
    d.mkdir()
    (d / "a.csv").write_bytes(b"x,1\r\ny,2\n")
    with gzip.open(d / "b.xml.gz", "wb") as fh:
        fh.write(b"<stations><station><id>1</id></station></stations>")
    lines = read_raw_lines(spark, str(d / "a.csv")).collect()
    assert sorted(r["value"] for r in lines) == ["x,1", "y,2"]
    files = read_raw_files(spark, str(d / "b.xml.gz")).collect()
    assert files[0]["body"].startswith("<stations><station>")


def test_ordered_report_reads_back_in_key_order(spark, tmp_path):
    df = spark.createDataFrame([(f"K{i % 7} {1990 + i}", str(i)) for i in range(50)], "key string, value string")
    out = str(tmp_path / "ordered")
    write_key_values(df.repartition(5), out, "key", "value", ordered=True)
    parts = sorted(p for p in __import__("os").listdir(out) if p.startswith("part-"))
    keys = [line.split("\t", 1)[0] for p in parts for line in open(f"{out}/{p}", encoding="utf-8").read().splitlines()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(keys) == 50


def test_split_parallel_xml_reader_matches_whole_file_framing(spark, tmp_path):
    from dumpworks.sources.xml import frame_records, read_xml_records

    # Made-up station files, one large enough to be cut into several splits.
    big = "<stations>" + "".join(f"<station><id>{i}</id><name>n{i}</name></station>\n" for i in range(20000)) + "</stations>"
    small = "<stations><station><id>1</id></station><station><id>2</id></stations><station><id>3</id></station>"
    d = tmp_path / "xml"
    d.mkdir()
    (d / "big.xml").write_text(big)
    (d / "small.xml").write_text(small)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_xml_records(spark, str(d), "station")
        assert got.inputFiles() and spark.read.option("lineSep", "<station>").text(str(d)).rdd.getNumPartitions() > 1
        rows = {(r["file_name"].rsplit("/", 1)[-1], r["ordinal"], r["xml"]) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = spark.createDataFrame([("big.xml", big), ("small.xml", small)], "file_name string, body string")
    want = {(r["file_name"], r["ordinal"], r["xml"]) for r in frame_records(files.withColumn("file_mtime", F.current_timestamp()), "station").collect()}
    assert rows == want
