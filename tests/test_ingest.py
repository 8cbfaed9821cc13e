"""Golden cases for the ingest jobs. All lines and XML records below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from dumpworks.operators import ingest as ing
from dumpworks.sources.xml import frame_stations, frame_wiki_pages
from tests.conftest import files_frame, lines_frame

DIVIDEND_LINES = [
    "exchange,stock_symbol,date,dividends",
    "NASDAQ,AAA,2010-01-05,0.5",
    "NYSE,AAA,2010-4-5,1.5",
    "NASDAQ,BBB,2010-02-30,1.25",
    "NASDAQ,CCC,2010-01-05,-2",
    "NASDAQ,DDD,2010-01-05x,0.125,,",
    "NASDAQ,EEE,2010-01-05,",
    'NASDAQ,"F,F",2010-01-05,1',
    "NASDAQ,GGG,2010-01-05,nan",
    "NASDAQ,HHH,2010-01-05,7\r",
]


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_dividends_accept_and_reject(spark):
    got = by_line(ing.ingest_dividends(lines_frame(spark, DIVIDEND_LINES)))
    ok = [n for n, r in got.items() if r["_error"] is None]
    assert ok == [2, 3, 4, 5, 6, 10]
    assert got[4]["date"] == dt.date(2010, 3, 2)
    assert got[6]["date"] == dt.date(2010, 1, 5) and got[6]["dividend"] == 0.125
    assert got[10]["dividend"] == 7.0
    assert got[7]["_error"] == "expected 4 fields" and got[8]["_error"] == "expected 4 fields"
    assert got[9]["_error"] == "bad dividend" and got[1]["_error"] == "bad date"


def test_prices_reject_overflow_and_blank_volume(spark):
    lines = [
        "NASDAQ,AAA,2010-01-04,10,12,9,11.5,1000,11.4",
        "NASDAQ,AAA,2010-01-05,11,13,10,12,500,11.9",
        "NYSE,BBB,2010-01-04,2,3,1,2.5,2000000,2.5",
        "NASDAQ,CCC,2010-01-04,1,1,1,1,2147483648,1",
        "NASDAQ,DDD,2010-01-04,1,1,1,1, 7,1",
        "NASDAQ,EEE,2010-01-04,x,1,1,1,7,1",
        "",
    ]
    got = by_line(ing.ingest_prices(lines_frame(spark, lines)))
    assert [n for n, r in got.items() if r["_error"] is None] == [1, 2, 3]
    assert got[4]["_error"] == "bad volume" and got[5]["_error"] == "bad volume"
    assert got[6]["_error"] == "bad open" and got[7]["_error"] == "expected 9 fields"
    assert got[1]["volume"] == 1000 and got[1]["close"] == 11.5


def test_flights_need_all_three_times(spark):
    lines = [
        "AAA,BBB,1293840000000,1294444800000,412.5,1291161600000",
        "AAA,BBB,1293840000000,,412.5,1291161600000",
        "AAA,BBB,2011-01-01,2011-01-08,412.5,1291161600000",
        "AAA,BBB,1293840000000,1294444800000,1,234.00,1291161600000",
    ]
    got = by_line(ing.ingest_flights(lines_frame(spark, lines)))
    assert got[1]["_error"] is None
    assert got[1]["departure_ts"] == dt.datetime(2011, 1, 1) and got[1]["observed_ts"] == dt.datetime(2010, 12, 1)
    assert got[2]["_error"] == "bad return_ts"
    assert got[3]["_error"] == "bad departure_ts"
    assert got[4]["_error"] == "expected 6 fields"


BIGRAM_LINES = [
    "Brave bears\t1990\t4\t3\t2",
    "blue Boat\textra\t1990\t6\t5\t1",
    "salt slat mine\t1991\t2\t2\t2",
    "Stone notes\t1991\t3\t1\t1",
    "be bold\t1990\t9\t1\t1",
    "café crème\t1990\t9\t1\t1",
    "solo\t1990\t1\t1\t1",
    "bad row\t1990\t1\t1",
    "   \t1990\t1\t1\t1",
    "a  b\t1990\t1\t1\t1\t",
]


def test_bigrams_split_words(spark):
    got = by_line(ing.ingest_bigrams(lines_frame(spark, BIGRAM_LINES)))
    assert [n for n, r in got.items() if r["_error"] is None] == [1, 2, 3, 4, 5, 6, 7, 10]
    assert (got[3]["gram1"], got[3]["gram2"], got[3]["gram"]) == ("salt", "slat", "salt slat")
    assert got[7]["gram2"] == "" and got[7]["gram"] == "solo "
    assert got[10]["gram2"] == ""
    assert got[9]["_error"] == "blank first field"
    assert got[8]["_error"] == "expected at least 5 fields"


def test_unigrams_take_last_four_fields(spark):
    got = by_line(ing.ingest_unigrams(lines_frame(spark, ["word\t_NOUN_\t1990\t5\t4\t3", "w\t1990\t1.5e3\t1\t1"])))
    assert got[1]["_error"] is None and (got[1]["gram"], got[1]["year"], got[1]["match_count"]) == ("word", 1990, 5)
    assert got[2]["_error"] == "bad match_count"


def song_line(**changes):
    vals = []
    for name, kind in ing.SONG_FIELDS:
        vals.append({"s": name, "i": "1", "d": "0.5", "ls": "a,b", "ld": "1.0,2.0"}[kind])
    idx = {n: i for i, (n, _) in enumerate(ing.SONG_FIELDS)}
    for k, v in changes.items():
        vals[idx[k]] = v
    return "\t".join(vals)


def test_songs_null_and_sentinel_modes(spark):
    lines = [
        song_line(artist_latitude="nan", artist_mbtags_count="2,1", bars_start="0.5,x,1.5,", bars_confidence="",
                  artist_terms=""),
        song_line(year=""),
    ]
    df = lines_frame(spark, lines)
    plain = by_line(ing.ingest_songs(df))
    sent = by_line(ing.ingest_songs(df, sentinels=True))
    r = plain[1]
    assert r["_error"] is None and r["artist_latitude"] is None and r["artist_mbtags_count"] is None
    assert r["bars_start"] == [0.5, None, 1.5] and r["bars_confidence"] == [] and r["artist_terms"] == []
    s = sent[1]
    assert s["artist_latitude"] == 4.9e-324 and s["artist_mbtags_count"] == -2147483648
    assert s["bars_start"] == [0.5, 4.9e-324, 1.5] and s["bars_confidence"] == [4.9e-324] and s["artist_terms"] == [""]
    assert plain[2]["_error"] == "expected 54 fields" and sent[2]["_error"] == "expected 54 fields"


STATION = (
    "<station><id>7</id><name>Mill &amp; Pine</name><terminalName>0042</terminalName>"
    "<lat>10.5</lat><long>-20.25</long><installed>TRUE</installed><locked>yes</locked>"
    "<installDate/><removalDate/><temporary>false</temporary>"
    "<nbBikes>3</nbBikes><nbEmptyDocks>9</nbEmptyDocks>{extra}</station>"
)


def test_station_records_and_snapshot_time(spark):
    body = "<stations>" + "".join(
        STATION.format(extra=e) for e in ["", "<date>1293840000000</date>", "<date>soon</date>"]
    ) + STATION.replace("<nbBikes>3</nbBikes>", "").format(extra="") + STATION.replace(
        "Mill &amp; Pine", "Mill & Pine").format(extra="") + '<station kind="x"><id>1</id></station>' + "</stations>"
    body2 = "<stations>" + STATION.format(extra="") + "</stations><stations>" + STATION.format(extra="") + "</stations>" + "<station><id>9</id>"
    files = files_frame(spark, {"stations/n/03_11_2011__08_15_00.xml": body, "stations/n/dump_1.xml": body2})
    framed = frame_stations(files)
    counts = {r["file_name"]: r["count"] for r in framed.groupBy("file_name").count().collect()}
    assert counts == {"stations/n/03_11_2011__08_15_00.xml": 5, "stations/n/dump_1.xml": 2}
    got = {(r["file_name"], r["ordinal"]): r for r in ing.ingest_stations(framed).collect()}
    a = "stations/n/03_11_2011__08_15_00.xml"
    r1 = got[(a, 1)]
    assert r1["_error"] is None and r1["name"] == "Mill & Pine" and r1["terminal_name"] == "0042"
    assert r1["installed"] is True and r1["locked"] is False and r1["install_ts"] is None
    assert r1["snapshot_ts"] == dt.datetime(2011, 11, 3, 8, 15)
    assert got[(a, 2)]["snapshot_ts"] == dt.datetime(2011, 1, 1)
    assert got[(a, 3)]["_error"] == "bad date"
    assert got[(a, 4)]["_error"] == "bad nbBikes"
    assert got[(a, 5)]["_error"] == "malformed xml"
    assert got[("stations/n/dump_1.xml", 1)]["_error"] == "no snapshot time"


PAGE = (
    "<page><title>Alpha</title><id>1</id>"
    "<revision><id>10</id><timestamp>2011-01-02T03:04:05Z</timestamp>"
    "<contributor><id>99</id></contributor><text xml:space=\"preserve\"> a &amp; b </text></revision>"
    "<revision><id>11</id><text>later</text></revision></page>"
)


def test_wiki_first_revision(spark):
    pages = [
        PAGE,
        "<page><title>NoRev</title><id>2</id></page>",
        "<page><title>BadId</title><id>x</id><revision><id>5</id></revision></page>",
        "<page><title>NoId</title><revision><id>5</id><contributor><id>3</id></contributor></revision></page>",
        "<page><title>BadTs</title><id>4</id><revision><id>5</id><timestamp>yesterday</timestamp></revision></page>",
        "<page><title>NoTs</title><id>6</id><revision><id>7</id></revision></page>",
    ]
    files = files_frame(spark, {"w.xml": "<mediawiki><siteinfo/>" + "".join(pages) + "<page><title>cut"})
    got = {r["ordinal"]: r for r in ing.ingest_wiki_pages(frame_wiki_pages(files)).collect()}
    assert len(got) == 6
    r = got[1]
    assert (r["page_id"], r["title"], r["revision_id"], r["revision_comment"], r["text"]) == (1, "Alpha", 10, None, " a & b ")
    assert r["revision_ts"] == dt.datetime(2011, 1, 2, 3, 4, 5)
    assert got[2]["_error"] == "no revision"
    assert got[3]["_error"] == "bad page id"
    assert got[4]["_error"] == "bad page id"
    assert got[5]["_error"] == "bad timestamp"
    assert got[6]["_error"] is None and got[6]["revision_ts"] is None


def test_every_source_row_is_accepted_or_rejected(spark, sf01):
    from dumpworks.operators.dumps import SOURCES, ingested, records
    from dumpworks.sources.tables import read_table

    for src in SOURCES:
        df = ingested(spark, sf01, src)
        total = records(read_table(spark, sf01, src), src).count()
        ok = ing.accepted(df).count()
        bad = ing.rejected(df, src).count()
        assert ok + bad == total, src


def test_station_fields_at_any_depth(spark):
    from dumpworks.sources.xml import frame_stations
    from tests.conftest import files_frame

    rest = "<lat>45.5</lat><long>-73.5</long><nbBikes>3</nbBikes><nbEmptyDocks>4</nbEmptyDocks><date>1293840000000</date>"
    records = [f"<w><id>7</id></w><name>A</name>{rest}", f"<w a='1'><v><id>7</id></v><name>First</name></w><id>8</id><name>B</name>{rest}",
               f"<id>7</id><name>A<b>B</b></name>{rest}", f"<w><id>7</id></v>{rest}", f"<id>7</id><idx>9</idx><lock/><name/>{rest}",
               f"<w>text<name>C</name></w><id>7</id>{rest}"]
    body = "<stations>" + "".join(f"<station>{r}</station>" for r in records) + "</stations>"
    rows = ing.ingest_stations(frame_stations(files_frame(spark, {"f.xml": body}))).orderBy("ordinal").collect()
    assert [(r["station_id"], r["name"], r["_error"]) for r in rows[:3]] == [(7, "A", None), (7, "First", None), (7, "AB", None)]
    assert rows[3]["_error"] == "malformed xml"
    assert [(r["station_id"], r["name"], r["_error"]) for r in rows[4:]] == [(7, None, None), (7, "C", None)]
