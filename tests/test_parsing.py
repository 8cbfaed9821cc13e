import datetime as dt
import math

from pyspark.sql import functions as F

from dumpworks.functions import parsing as P


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = one_col(spark, ["a,b,,", "", ",,,", "a,,b", ",a"], lambda c: P.split_fields(c, ","))
    assert got == [["a", "b"], [""], [], ["a", "", "b"], ["", "a"]]


def test_split_on_tabs(spark):
    assert one_col(spark, ["a\tb\t\t"], lambda c: P.split_fields(c, "\t")) == [["a", "b"]]


def test_one_line_end_is_removed(spark):
    got = one_col(spark, ["a,\r", "é\r\r", "\r", "", None, "a\r\n", "a\rb"], P.strip_line_end)
    assert got == ["a,", "é\r", "", "", None, "a\r\n", "a\rb"]


def test_int_parse_rejects_blanks_decimals_and_overflow(spark):
    got = one_col(spark, ["12", "+7", "-3", " 7", "1.0", "2147483648", "-2147483648", "", None, "1e3"], P.parse_int)
    assert got == [12, 7, -3, None, None, None, -2147483648, None, None, None]


def test_double_parse_follows_java_spellings(spark):
    vals = ["1.5", " 2 ", "1e3", "1.5d", "2F", "NaN", "-Infinity", "nan", "inf", "N/A", "", "$0.12", ".5", "1.", "."]
    got = one_col(spark, vals, P.parse_double)
    assert got[:5] == [1.5, 2.0, 1000.0, 1.5, 2.0]
    assert math.isnan(got[5]) and got[6] == float("-inf")
    assert got[7:12] == [None] * 5
    assert got[12:] == [0.5, 1.0, None]


def test_lenient_date_rolls_over_and_ignores_trailing_text(spark):
    vals = ["2010-02-30", "2006-3-1x", " 2008-4-3", "2006-03-01 00:00", "04/23/2008", "2010-001-01", "date", "0-1-1"]
    got = one_col(spark, vals, P.lenient_date)
    assert got[:4] == [dt.date(2010, 3, 2), dt.date(2006, 3, 1), dt.date(2008, 4, 3), dt.date(2006, 3, 1)]
    assert got[4:] == [None, None, None, None]


def test_epoch_millis_range_and_format(spark):
    got = one_col(spark, ["1293840000000", "", "2011-01-01", "99999999999999999", "1293840000000000000"], P.epoch_millis)
    assert got[0] == dt.datetime(2011, 1, 1, 0, 0)
    assert got[1:] == [None, None, None, None]


def test_usd_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (11500.0,), (float("nan"),), (float("inf"),), (0.0,)], "x double")
    got = [r[0] for r in df.select(P.usd("x")).collect()]
    assert got == ["$0.12", "$2.67", "$11,500.00", "NaN", "$∞", "$0.00"]


def test_java_bool(spark):
    got = one_col(spark, ["true", "TRUE", "yes", "1", None, "false"], P.java_bool)
    assert got == [True, True, False, False, False, False]


def test_iso_timestamp(spark):
    got = one_col(spark, ["2011-01-02T03:04:05Z", "2011-01-02 03:04:05", "bad"], P.iso_utc_timestamp)
    assert got == [dt.datetime(2011, 1, 2, 3, 4, 5), None, None]


def test_double_text_is_java_style(spark):
    df = spark.createDataFrame([(1e7,), (0.125,), (45.0,), (1e-4,)], "x double")
    assert [r[0] for r in df.select(P.double_text("x")).collect()] == ["1.0E7", "0.125", "45.0", "1.0E-4"]


def test_times_do_not_follow_the_session_zone(spark):
    parts = [F.lit(v) for v in (2011, 8, 3, 14, 5, 6)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Montreal")
    try:
        got = spark.range(1).select(F.unix_seconds(P.lenient_timestamp(*parts))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 1312380306


def test_doubles_print_as_the_shortest_text_that_reads_back(spark):
    import math
    import random
    import struct
    from decimal import Decimal

    rng = random.Random(3)
    values = [2e23, -2e23, 8.41e21, 2.0e-3, 1e7, 1e-3, 9999999.999999998, 0.1 + 0.2, 123456.78900000002, 0.0, -0.0, 1e22, 1.7976931348623157e308]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(20_000)] + [rng.uniform(-1e6, 1e6) for _ in range(5_000)]
    values += [float(f"{rng.randint(1, 99)}e{rng.randint(-300, 300)}") for _ in range(5_000)]
    values = [v for v in values if math.isfinite(v) and not 0 < abs(v) < 1e-300] + [math.inf, math.nan]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", P.double_text("x").alias("t")).collect()
    for x, text in rows:
        if not math.isfinite(x):
            assert text in ("Infinity", "NaN")
            continue
        assert float(text) == x and ("E" in text) == (x != 0 and not 1e-3 <= abs(x) < 1e7), (x, text)
        def size(t):
            return len(Decimal(t).normalize().as_tuple().digits)
        assert size(text) == size(repr(x)), (repr(x), text)
