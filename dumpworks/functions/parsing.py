"""Column expressions that read raw dump text the way the original record classes did.

Every function here builds a JVM-side Catalyst expression, so ingest stays inside
whole-stage codegen; no Python runs per row. Each parser returns NULL where the
original reader would have thrown, and the ingest jobs turn those NULLs into
rejection reasons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal integer, ASCII digits only, no blanks.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal floating-point literal as Java's Double.parseDouble reads it once
# trimmed: optional sign, digits with an optional point, optional exponent and an
# optional float/double suffix; or the words NaN and Infinity.
DOUBLE_PATTERN = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"
# Lenient year-month-day prefix: optional blanks, then three digit runs.
DATE_PREFIX = r"\A[ \t]*([0-9]+)-([0-9]+)-([0-9]+)"
# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(c: Column | str) -> Column:
    """Remove one trailing carriage return, which belongs to a CRLF line ending."""
    s = col(c)
    return F.when(F.endswith(s, F.lit("\r")), F.left(s, F.length(s) - 1)).otherwise(s)


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator and drop trailing empty fields.

    This is Java's ``String.split`` with limit 0: ``''`` gives ``['']`` and a
    string of separators only gives ``[]``. Spark's own ``split`` keeps trailing
    empties, so they are cut from the text first.
    """
    s = col(c)
    esc = "\\t" if sep == "\t" else sep
    trimmed = F.rtrim(s, F.lit(sep))
    return F.when((trimmed == "") & (s != ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, esc, -1))


def parse_int(c: Column | str) -> Column:
    """32-bit integer from sign and digits only; NULL when blank, decimal or out of range."""
    s = col(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """64-bit integer from sign and digits only; NULL otherwise."""
    s = col(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("long"))


# Characters Java's String.trim removes: U+0000 to U+0020.
JAVA_BLANKS = "".join(chr(i) for i in range(0x21))


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's String.trim does."""
    return F.btrim(col(c), F.lit(JAVA_BLANKS))


def parse_double(c: Column | str) -> Column:
    """Double as Java's Double.parseDouble reads it; NULL for text it would reject.

    Accepts ``1e3``, ``1.5d``, ``NaN`` and ``-Infinity``; rejects ``nan``, ``inf``,
    ``N/A``, ``$1`` and the empty string, which Spark's cast alone would let through
    or reject differently.
    """
    return double_from_trimmed(java_trim(c))


def double_from_trimmed(t: Column) -> Column:
    """:func:`parse_double` of text that is already trimmed (pass a column reference)."""
    return F.when(t.rlike(DOUBLE_PATTERN), F.regexp_replace(t, r"[fFdD]\z", "").try_cast("double"))


def date_parts(c: Column | str) -> list[Column]:
    """Year, month and day digit runs of a lenient ``yyyy-MM-dd`` prefix; ``''`` when absent."""
    s = col(c)
    return [F.regexp_extract(s, DATE_PREFIX, i) for i in (1, 2, 3)]


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """January 1 of ``y`` plus ``m - 1`` months plus ``d - 1`` days, before the year-range check.

    Years take one to five digits and months and days one or two; anything else
    gives NULL. Pass column references (the output of :func:`date_parts` in an
    earlier projection) so each part is extracted once.
    """
    yi = F.when(F.length(y).between(1, 5), y.try_cast("int"))
    mi = F.when(F.length(m).between(1, 2), m.try_cast("int"))
    di = F.when(F.length(d).between(1, 2), d.try_cast("int"))
    start = F.make_date(F.when(yi <= 9999, yi), F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, mi - 1), di - 1)


def in_year_range(d: Column) -> Column:
    """The date or timestamp when its year lies in 1 to 9999, else NULL."""
    return F.when(F.year(d).between(1, 9999), d)


def lenient_date(c: Column | str) -> Column:
    """Date from a lenient ``yyyy-MM-dd`` prefix, rolling over months and days.

    ``2010-02-30`` is 2010-03-02 and ``2006-3-1x`` is 2006-03-01. Month and day take
    one or two digits; the result must fall in years 1 to 9999. Ingest jobs use
    :func:`date_parts` and :func:`date_from_parts` in separate projections instead,
    which evaluates each regex once.
    """
    return in_year_range(date_from_parts(*date_parts(c)))


def epoch_millis(c: Column | str) -> Column:
    """Timestamp from epoch milliseconds written as sign and digits, within years 1 to 9999."""
    return millis_to_timestamp(parse_long(c))


def millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of a parsed epoch-millisecond count, NULL outside years 1 to 9999."""
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def lenient_timestamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """UTC timestamp from integer parts, rolling over out-of-range parts like a lenient calendar."""
    date = F.date_add(F.add_months(F.make_date(F.when(y.between(0, 9999), y), F.lit(1), F.lit(1)), mo - 1), d - 1)
    secs = F.unix_date(date).cast("long") * 86400 + h.cast("long") * 3600 + mi.cast("long") * 60 + s.cast("long")
    ts = F.timestamp_seconds(secs)
    return F.when(F.year(ts).between(1, 9999), ts)


def iso_utc_timestamp(c: Column | str) -> Column:
    """Timestamp from ``yyyy-MM-ddTHH:mm:ssZ`` read in UTC; NULL when the text does not match."""
    pat = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"
    s = col(c)
    parts = [F.regexp_extract(s, pat, i).try_cast("int") for i in range(1, 7)]
    strict = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(s.rlike(pat), F.coalesce(strict, lenient_timestamp(*parts)))


def java_bool(c: Column | str) -> Column:
    """True only for the text ``true`` in any case; everything else, NULL included, is false."""
    return F.coalesce(F.lower(col(c)) == F.lit("true"), F.lit(False))


def usd(c: Column | str) -> Column:
    """US-dollar text: ``$`` and the value rounded half-to-even to cents on its exact binary value.

    ``format_number`` rounds the exact double, so 0.125 gives ``$0.12``. NaN prints
    ``NaN`` and infinity prints ``$∞``, as Java's currency format does.
    """
    x = col(c)
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x < 0, F.concat(F.lit("-$"), F.format_number(-x, 2)))
        .otherwise(F.concat(F.lit("$"), F.format_number(x, 2)))
    )


def _rounded_text(x: Column, text: Column, drop: int) -> Column:
    """Java's text of a double with ``drop`` digits less, rounded; NULL unless that reads back as the same double."""
    form = r"\A-?([0-9]+)\.([0-9]+)(?:E(-?[0-9]+))?\z"
    whole, fraction = (F.regexp_extract(text, form, i) for i in (1, 2))
    power = F.coalesce(F.regexp_extract(text, form, 3).try_cast("int"), F.lit(0))
    digits = F.concat(whole, fraction).try_cast("long")
    rounded = F.floor((digits + 5 * 10 ** (drop - 1)) / F.lit(10**drop).cast("decimal(5,0)")).cast("string")
    lowest = power - F.length(fraction) + drop  # power of ten of the last digit
    same = F.concat(rounded, F.lit("E"), lowest.cast("string")).try_cast("double") == F.abs(x)
    first = lowest + F.length(rounded) - 1  # power of ten of the first digit
    short = F.regexp_replace(rounded, r"(?<=.)0+\z", "")
    size = first + 1
    plain = F.when(first < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -first - 1), short)).otherwise(F.concat(
        F.rpad(F.substr(short, F.lit(1), size), size, F.lit("0")), F.lit("."),
        F.when(F.length(short) > size, F.substr(short, size + 1)).otherwise("0")))
    rest = F.substr(short, F.lit(2))
    scientific = F.concat(F.substr(short, F.lit(1), F.lit(1)), F.lit("."), F.when(rest == "", "0").otherwise(rest),
                          F.lit("E"), first.cast("string"))
    sign = F.when(x < 0, "-").otherwise("")
    return F.when(same, F.concat(sign, F.when(first.between(-3, 6), plain).otherwise(scientific)))


def double_text(c: Column | str) -> Column:
    """Shortest text that reads back as the same double, Java style (``1.0E7``, ``0.125``, ``NaN``).

    Java 17 prints up to three digits too many for some doubles, as in ``1.9999999999999998E23``; long texts
    are therefore tried with fewer digits.
    """
    x = col(c)
    text = x.cast("string")
    # Inside an array function the long expression stays out of the generated code, which it would make too large.
    shorter = F.transform(F.array(text), lambda t: F.coalesce(*[_rounded_text(x, t, drop) for drop in (3, 2, 1)], t))
    return F.when(F.length(text) > 16, F.get(shorter, F.lit(0))).otherwise(text)


def xml_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for XML element text."""
    s = F.replace(col(c), F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    return F.replace(s, F.lit(">"), F.lit("&gt;"))


def base_name(c: Column | str) -> Column:
    """The last path component of a file name."""
    return F.regexp_extract(col(c), r"([^/]*)\z", 1)
