"""Streaming jobs over files landing in two waves, with a restart between, against the batch jobs."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from dumpworks.operators import fares as fr
from dumpworks.operators.dumps import valid
from dumpworks.plans import markets
from dumpworks.sources.tables import read_table
from dumpworks.streaming import jobs


def deliver(spark, folder, table, landing, wave, waves=2):
    """Write this wave's delivered files as Parquet files stamped with their landing time."""
    pdf = read_table(spark, folder, table).toPandas()
    order = pdf.groupby("file_name")["file_mtime"].max().sort_values(kind="stable")
    names = list(order.index)
    cut = [names[i * len(names) // waves:(i + 1) * len(names) // waves] for i in range(waves)][wave]
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(cut):
        part = pdf[pdf["file_name"] == name].copy()
        part["file_mtime"] = part["file_mtime"].dt.tz_localize("UTC")
        path = os.path.join(landing, f"w{wave}_{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path, coerce_timestamps="us", allow_truncated_timestamps=True)
        t = order[name].timestamp()
        os.utime(path, (t, t))


def run_waves(spark, folder, table, tmp_path, run):
    landing = str(tmp_path / "landing")
    for wave in (0, 1):
        deliver(spark, folder, table, landing, wave)
        run(landing)


def test_exchange_counts_survive_restart(spark, sf01, tmp_path):
    run_waves(spark, sf01, "price_lines", tmp_path,
              lambda landing: jobs.exchange_line_counts(spark, landing, str(tmp_path / "out"), str(tmp_path / "chk")))
    got = [tuple(r) for r in jobs.read_result(spark, str(tmp_path / "out")).collect()]
    assert got == [tuple(r) for r in markets.count_exchange_lines(spark, sf01).collect()]


def test_incremental_ingest_has_each_line_once(spark, sf01, tmp_path):
    run_waves(spark, sf01, "price_lines", tmp_path, lambda landing: jobs.incremental_price_ingest(
        spark, landing, str(tmp_path / "prices"), str(tmp_path / "rej"), str(tmp_path / "chk")))
    got = jobs.read_price_table(spark, str(tmp_path / "prices"))
    want = markets.ingest_prices(spark, sf01)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_best_dividend_stream(spark, sf01, tmp_path):
    run_waves(spark, sf01, "dividend_lines", tmp_path,
              lambda landing: jobs.best_dividend(spark, landing, str(tmp_path / "best"), str(tmp_path / "chk")))
    got = [tuple(r) for r in jobs.read_result(spark, str(tmp_path / "best")).collect()]
    assert got == [tuple(r) for r in markets.best_dividend_stock(spark, sf01).collect()]


def test_cheapest_fares_stream(spark, sf001, tmp_path):
    run_waves(spark, sf001, "fare_lines", tmp_path, lambda landing: jobs.cheapest_fares(
        spark, landing, str(tmp_path / "fares"), str(tmp_path / "rej"), str(tmp_path / "chk")))
    got = jobs.read_cheapest_fares(spark, str(tmp_path / "fares"))
    want = fr.cheapest_by_route_day(fr.dedupe_quotes(valid(spark, sf001, "fare_lines")))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert spark.read.parquet(str(tmp_path / "rej")).count() == read_table(spark, sf001, "fare_lines").count() - valid(spark, sf001, "fare_lines").count()


def test_quotes_by_hour_set_late_ones_aside(spark, sf001, tmp_path):
    paths = [str(tmp_path / name) for name in ("hours", "late", "rejects", "chk")]
    run_waves(spark, sf001, "fare_lines", tmp_path, lambda landing: jobs.quotes_by_hour(spark, landing, *paths))
    quotes = valid(spark, sf001, "fare_lines").toPandas()
    hour = quotes["observed_ts"].dt.floor("h")
    late = quotes["file_mtime"] > hour + pd.Timedelta("1h") + pd.Timedelta("7D")
    want = {(h, int((~part).sum()), int(part.sum())) for h, part in late.groupby(hour)}
    got = [(pd.Timestamp(r.hour_start), r.quotes, r.late_quotes) for r in jobs.read_quotes_by_hour(spark, paths[0]).collect()]
    assert len(got) == len(want) and set(got) == want
    assert spark.read.parquet(paths[1]).count() == late.sum() > 0


def deliver_tiny(landing, column, text, **more):
    """A hundred and thirty files of one invented row each."""
    os.makedirs(landing)
    for i in range(130):
        row = {"file_name": [f"f{i}"], "file_mtime": pa.array([pd.Timestamp("2012-01-02", tz="UTC")], pa.timestamp("us", "UTC")),
               column: [text], **more}
        pq.write_table(pa.table(row), f"{landing}/{i:03d}.parquet")


QUOTE_LINE = "DPY,ABR,1283770800000,1284807600000,219.77,1275473551855"
LINE_NO = {"line_no": pa.array([1], pa.int32())}


def test_tiny_files_update_the_lowest_fares_together(spark, tmp_path):
    landing, *paths = [str(tmp_path / name) for name in ("landing", "fares", "rejects", "chk")]
    deliver_tiny(landing, "value", QUOTE_LINE, **LINE_NO)
    jobs.cheapest_fares(spark, landing, *paths)
    assert [(r.min_price, r.quotes) for r in jobs.read_cheapest_fares(spark, paths[0]).collect()] == [(219.77, 1)]
    assert len(os.listdir(paths[0])) == 1


def test_tiny_station_files_are_counted_together(spark, sf001, tmp_path):
    landing, *paths = [str(tmp_path / name) for name in ("landing", "n", "rejects", "chk")]
    body = read_table(spark, sf001, "station_files").orderBy("file_name").first().body
    deliver_tiny(landing, "body", body)
    jobs.station_counts(spark, landing, *paths)
    n = jobs.markets.count_records(jobs.ingest_raw(spark.read.parquet(landing), "station_files").where("_error IS NULL")).first().n
    assert [tuple(r) for r in jobs.read_result(spark, paths[0]).collect()] == [("total", n)] and n >= 130
    assert os.listdir(paths[0]) == ["v000001"]


def test_tiny_files_are_counted_by_hour_together(spark, tmp_path):
    landing, *paths = [str(tmp_path / name) for name in ("landing", "hours", "late", "rejects", "chk")]
    deliver_tiny(landing, "value", QUOTE_LINE, **LINE_NO)
    jobs.quotes_by_hour(spark, landing, *paths)
    assert [(r.quotes, r.late_quotes) for r in jobs.read_quotes_by_hour(spark, paths[0]).collect()] == [(0, 130)]
    assert len(os.listdir(paths[0])) == 1


def test_quotes_in_time_are_held_as_hours_only(spark, tmp_path, monkeypatch):
    landing, *paths = [str(tmp_path / name) for name in ("landing", "hours", "late", "rejects", "chk")]
    deliver_tiny(landing, "value", QUOTE_LINE, **LINE_NO, file_mtime=pa.array([pd.Timestamp("2010-06-03", tz="UTC")], pa.timestamp("us", "UTC")))
    held, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df.selectExpr("to_json(struct(*)) AS row").distinct().collect()) or persist(df, *level))
    jobs.quotes_by_hour(spark, landing, *paths)
    assert [(r.quotes, r.late_quotes) for r in jobs.read_quotes_by_hour(spark, paths[0]).collect()] == [(130, 0)]
    assert [len(rows) for rows in held] == [1] and "DPY" not in held[0][0].row
    assert spark.read.parquet(paths[1]).count() == spark.read.parquet(paths[2]).count() == 0
