"""Ingest jobs: raw dump lines or framed XML records to typed tables.

Each ``ingest_*`` function keeps every input row and adds the typed columns plus
``_raw`` (the unchanged line or fragment) and ``_error`` (NULL when the record is
accepted, else the name of the first check it failed). :func:`accepted` and
:func:`rejected` split the result; nothing is dropped silently, so accepted plus
rejected always equals the input.

All parsing is built from Spark SQL expressions (see ``dumpworks.functions.parsing``),
so an ingest is a single narrow stage with no shuffle and no Python on executors.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dumpworks.functions.parsing import (
    base_name,
    date_from_parts,
    date_parts,
    double_from_trimmed,
    epoch_millis,
    in_year_range,
    iso_utc_timestamp,
    java_bool,
    java_trim,
    lenient_timestamp,
    millis_to_timestamp,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    strip_line_end,
)

LINE_KEYS = ["file_name", "line_no"]
RECORD_KEYS = ["file_name", "ordinal"]

PRICE_COLUMNS = ["exchange", "symbol", "date", "open", "high", "low", "close", "volume", "adj_close"]
DIVIDEND_COLUMNS = ["exchange", "symbol", "date", "dividend"]
FLIGHT_COLUMNS = ["origin", "destination", "departure_ts", "return_ts", "price", "observed_ts"]
UNIGRAM_COLUMNS = ["gram", "year", "match_count", "page_count", "volume_count"]
BIGRAM_COLUMNS = ["gram", "gram1", "gram2", "year", "match_count", "page_count", "volume_count"]
STATION_COLUMNS = [
    "station_id", "name", "terminal_name", "latitude", "longitude", "installed", "locked",
    "install_ts", "removal_ts", "temporary", "bikes", "empty_docks", "snapshot_ts",
]
WIKI_COLUMNS = ["page_id", "title", "revision_id", "revision_ts", "revision_comment", "text"]

# The 54 track fields in file order, with their kind: s string, i int, d double,
# ls list of strings, ld list of doubles.
SONG_FIELDS = [
    ("track_id", "s"), ("analysis_sample_rate", "i"), ("artist_7digitalid", "i"),
    ("artist_familiarity", "d"), ("artist_hotttnesss", "d"), ("artist_id", "s"),
    ("artist_latitude", "d"), ("artist_location", "s"), ("artist_longitude", "d"),
    ("artist_mbid", "s"), ("artist_mbtags", "ls"), ("artist_mbtags_count", "i"),
    ("artist_name", "s"), ("artist_playmeid", "i"), ("artist_terms", "ls"),
    ("artist_terms_freq", "ld"), ("artist_terms_weight", "ld"), ("audio_md5", "s"),
    ("bars_confidence", "ld"), ("bars_start", "ld"), ("beats_confidence", "ld"),
    ("beats_start", "ld"), ("danceability", "d"), ("duration", "d"),
    ("end_of_fade_in", "d"), ("energy", "d"), ("key", "i"),
    ("key_confidence", "d"), ("loudness", "d"), ("mode", "i"),
    ("mode_confidence", "d"), ("release", "s"), ("release_7digitalid", "i"),
    ("sections_confidence", "ld"), ("sections_start", "ld"), ("segments_confidence", "ld"),
    ("segments_loudness_max", "ld"), ("segments_loudness_max_time", "ld"), ("segments_loudness_start", "ld"),
    ("segments_pitches", "ld"), ("segments_start", "ld"), ("segments_timbre", "ld"),
    ("similar_artists", "ls"), ("song_hotttnesss", "d"), ("song_id", "s"),
    ("start_of_fade_out", "d"), ("tatums_confidence", "ld"), ("tatums_start", "ld"),
    ("tempo", "d"), ("time_signature", "i"), ("time_signature_confidence", "d"),
    ("title", "s"), ("track_7digitalid", "i"), ("year", "i"),
]
SONG_COLUMNS = [name for name, _ in SONG_FIELDS]
# Values the original reader substituted for unparseable numbers: Integer.MIN_VALUE
# and Double.MIN_VALUE (the smallest positive double).
INT_SENTINEL = -2147483648
DOUBLE_SENTINEL = 4.9e-324


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    """NULL when every check passes, else the label of the first failing one."""
    expr = None
    for ok, label in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(expr if expr is not None else F.lit(None))
    return expr.cast("string")


# Columns copied from the input unchanged; they stay outside the settling generator
# so that a query which does not use them does not read them.
PASS_THROUGH = ("file_name", "line_no", "ordinal", "file_mtime", "_raw")


def _settle(df: DataFrame, outside: tuple[str, ...] = ()) -> DataFrame:
    """Evaluate the parsed columns once per row.

    Without this, Catalyst pushes a later ``_error IS NULL`` filter beneath the
    projection and inlines every parse expression into it, so each regex would run
    again in the filter. A one-element generator over the parsed columns is
    opaque to that rewrite. Pass-through columns are kept beside the generator,
    where column pruning can still drop them (and their scan) when unused.
    """
    keep = [c for c in df.columns if c in PASS_THROUGH or c in outside]
    parsed = [c for c in df.columns if c not in keep]
    row = df.select(*keep, F.explode(F.array(F.struct(*parsed))).alias("_row"))
    return row.select(*[F.col(c) if c in keep else F.col("_row").getField(c).alias(c) for c in df.columns])


def _line_frame(lines: DataFrame, sep: str) -> DataFrame:
    text = strip_line_end(F.col("value"))
    return lines.select(
        "file_name", "line_no", "file_mtime",
        F.col("value").alias("_raw"),
        split_fields(text, sep).alias("_parts"),
    )


def _field(index: int) -> Column:
    """Field ``index`` of ``_parts`` (negative counts from the end); NULL when missing."""
    if index >= 0:
        return F.get(F.col("_parts"), index)
    return F.try_element_at(F.col("_parts"), F.lit(index))


@functools.cache
def _stage_columns(sep: str, fields: tuple[tuple[str, int, str], ...]) -> tuple[tuple[Column, ...], ...]:
    """Column expressions of the parsing stages, built once per process (they refer to columns by name)."""
    line = (strip_line_end(F.col("value")),)
    split = (split_fields(line[0], sep).alias("_parts"),)
    raw = (F.size("_parts").alias("_n"), *[_field(i).alias(f"_f_{n}") for n, i, _ in fields])
    prep = []
    typed = []
    for name, _, kind in fields:
        f = F.col(f"_f_{name}")
        if kind == "d":
            prep.append(java_trim(f).alias(f"_t_{name}"))
            typed.append(double_from_trimmed(F.col(f"_t_{name}")).alias(name))
        elif kind == "date":
            prep += [c.alias(f"_d{k}_{name}") for k, c in enumerate(date_parts(f))]
            typed.append(date_from_parts(*[F.col(f"_d{k}_{name}") for k in range(3)]).alias(f"_date_{name}"))
        elif kind == "ms":
            prep.append(parse_long(f).alias(f"_l_{name}"))
            typed.append(millis_to_timestamp(F.col(f"_l_{name}")).alias(name))
        elif kind == "i":
            typed.append(parse_int(f).alias(name))
        else:
            typed.append(f.alias(name))
    dates = tuple(in_year_range(F.col(f"_date_{n}")).alias(n) for n, _, k in fields if k == "date")
    return split, raw, tuple(prep), tuple(typed), dates


def _typed_fields(lines: DataFrame, sep: str, fields: list[tuple[str, int, str]]) -> DataFrame:
    """Split lines and type the listed fields in staged projections.

    ``fields`` holds ``(name, index, kind)`` with kind ``s`` (text), ``i`` (int),
    ``d`` (double), ``date`` (lenient date) or ``ms`` (epoch milliseconds). Each
    expensive intermediate (the split, a trimmed field, the date digit runs, a
    parsed long) is its own projection column, referenced by the next stage, so
    Spark evaluates it once per row instead of once per use. The result has the
    line keys, ``file_mtime``, ``_raw``, ``_n`` (field count) and one column per field.
    """
    keep = [*LINE_KEYS, "file_mtime", "_raw"]
    split, raw, prep, typed, dates = _stage_columns(sep, tuple(fields))
    base = lines.select(*LINE_KEYS, "file_mtime", F.col("value").alias("_raw"), *split)
    out = base.select(*keep, *raw).select("*", *prep).select(*keep, "_n", *typed)
    if dates:
        out = out.select(*[c for c in out.columns if not c.startswith("_date_")], *dates)
    return out


def _width_check(n: int) -> tuple[Column, str]:
    return F.col("_n") == n, f"expected {n} fields"


def _finish(typed: DataFrame, columns: list[str], error: Column) -> DataFrame:
    out = typed.withColumn("_error", error)
    return _settle(out.select(*LINE_KEYS, "file_mtime", "_raw", *columns, "_error"))


@functools.cache
def _error_column(source: str) -> Column:
    """The validity expression of a line source, built once per process."""
    if source == "prices":
        checks = [_width_check(9), (F.col("date").isNotNull(), "bad date")]
        checks += [(F.col(c).isNotNull(), f"bad {c}") for c in ("open", "high", "low", "close", "volume", "adj_close")]
    elif source == "dividends":
        checks = [_width_check(4), (F.col("date").isNotNull(), "bad date"), (F.col("dividend").isNotNull(), "bad dividend")]
    elif source == "flights":
        checks = [_width_check(6)]
        checks += [(F.col(c).isNotNull(), f"bad {c}") for c in ("departure_ts", "return_ts", "price", "observed_ts")]
    elif source == "unigrams":
        checks = _gram_checks()
    elif source == "bigrams":
        checks = _gram_checks() + [(F.size("_words") > 0, "blank first field")]
    else:
        checks = [_width_check(54)]
    return _first_error(checks)


def ingest_prices(lines: DataFrame) -> DataFrame:
    """Daily price lines ``exchange,symbol,date,open,high,low,close,volume,adj_close``."""
    kinds = ["s", "s", "date", "d", "d", "d", "d", "i", "d"]
    typed = _typed_fields(lines, ",", [(c, i, k) for i, (c, k) in enumerate(zip(PRICE_COLUMNS, kinds))])
    return _finish(typed, PRICE_COLUMNS, _error_column("prices"))


def ingest_dividends(lines: DataFrame) -> DataFrame:
    """Dividend lines ``exchange,symbol,date,dividend``."""
    kinds = ["s", "s", "date", "d"]
    typed = _typed_fields(lines, ",", [(c, i, k) for i, (c, k) in enumerate(zip(DIVIDEND_COLUMNS, kinds))])
    return _finish(typed, DIVIDEND_COLUMNS, _error_column("dividends"))


def ingest_flights(lines: DataFrame) -> DataFrame:
    """Fare quote lines ``origin,destination,departure_ms,return_ms,price,observed_ms``."""
    kinds = ["s", "s", "ms", "ms", "d", "ms"]
    typed = _typed_fields(lines, ",", [(c, i, k) for i, (c, k) in enumerate(zip(FLIGHT_COLUMNS, kinds))])
    return _finish(typed, FLIGHT_COLUMNS, _error_column("flights"))


# Gram lines: field 1 as text and the last four fields as ints.
_GRAM_FIELDS = [("gram", 0, "s"), ("year", -4, "i"), ("match_count", -3, "i"), ("page_count", -2, "i"),
                ("volume_count", -1, "i")]


def _gram_checks() -> list[tuple[Column, str]]:
    checks = [(F.col("_n") >= 5, "expected at least 5 fields")]
    checks += [(F.col(c).isNotNull(), f"bad {c}") for c in ("year", "match_count", "page_count", "volume_count")]
    return checks


def ingest_unigrams(lines: DataFrame) -> DataFrame:
    """Tab-separated ``gram, [ignored fields], year, match_count, page_count, volume_count``."""
    return _finish(_typed_fields(lines, "\t", _GRAM_FIELDS), UNIGRAM_COLUMNS, _error_column("unigrams"))


def ingest_bigrams(lines: DataFrame) -> DataFrame:
    """As unigrams; the first field holds two words separated by a single space."""
    g = _typed_fields(lines, "\t", _GRAM_FIELDS).withColumnRenamed("gram", "_field1")
    g = g.withColumn("_words", split_fields(F.col("_field1"), " "))
    g = g.select(
        "*",
        F.get(F.col("_words"), 0).alias("gram1"),
        F.coalesce(F.get(F.col("_words"), 1), F.lit("")).alias("gram2"),
    ).withColumn("gram", F.concat_ws(" ", "gram1", "gram2"))
    return _finish(g, BIGRAM_COLUMNS, _error_column("bigrams"))


def _double_list(items: Column, sentinels: bool) -> Column:
    trimmed = F.transform(items, lambda x: java_trim(x))
    if sentinels:
        return F.transform(trimmed, lambda t: F.coalesce(double_from_trimmed(t), F.lit(DOUBLE_SENTINEL)))
    return F.transform(trimmed, lambda t: double_from_trimmed(t))


def _song_field(i: int, kind: str, sentinels: bool) -> Column:
    raw = F.get(F.col("_parts"), i)
    if kind == "s":
        return raw
    if kind == "i":
        c = parse_int(raw)
        return F.coalesce(c, F.lit(INT_SENTINEL)) if sentinels else c
    if kind == "d":
        c = parse_double(raw)
        return F.coalesce(c, F.lit(DOUBLE_SENTINEL)) if sentinels else c
    items = split_fields(raw, ",")
    if not sentinels:
        items = F.when(raw == "", F.array().cast("array<string>")).otherwise(items)
    return _double_list(items, sentinels) if kind == "ld" else items


@functools.cache
def _song_columns(sentinels: bool) -> tuple[Column, ...]:
    """The 54 typed song columns. They refer to ``_parts`` by name only, so they
    are built once per process and reused by every ingest."""
    return tuple(_song_field(i, kind, sentinels).alias(name) for i, (name, kind) in enumerate(SONG_FIELDS))


def ingest_songs(lines: DataFrame, sentinels: bool = False) -> DataFrame:
    """54-field track lines. Only the field count rejects a line.

    Unparseable numbers become NULL (and an empty list field ``[]``). With
    ``sentinels=True`` they take the values the original dumps were read with
    instead: ``-2147483648`` for ints, ``4.9E-324`` for doubles, and an empty list
    field gives one sentinel (or ``''``) element.

    Validity depends on the field count alone, so only the count is settled; the
    54 typed columns are expressions over the split fields above it and are
    computed only when a query uses them (a per-year report never parses the
    thousands of numbers in the segment arrays).
    """
    base = _line_frame(lines, "\t")
    counted = base.select(*LINE_KEYS, "file_mtime", "_raw", "_parts", F.size("_parts").alias("_n"))
    settled = _settle(counted.withColumn("_error", _error_column("songs")), outside=("_parts",))
    return settled.select(*LINE_KEYS, "file_mtime", "_raw", *_song_columns(sentinels), "_error")


# XML records -------------------------------------------------------------

_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "excludeAttribute": "true",
}


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.ArrayType(T.StringType())) for n in names]


STATION_XML_SCHEMA = T.StructType(
    _strings("id", "name", "terminalName", "lat", "long", "installed", "locked", "installDate",
             "removalDate", "temporary", "nbBikes", "nbEmptyDocks", "date")
    + [T.StructField("_corrupt_record", T.StringType())]
)
REVISION_XML_SCHEMA = T.StructType(_strings("id", "timestamp", "comment", "text"))
PAGE_XML_SCHEMA = T.StructType(
    _strings("title", "id")
    + [T.StructField("revision", T.ArrayType(REVISION_XML_SCHEMA)), T.StructField("_corrupt_record", T.StringType())]
)
HISTORY_XML_SCHEMA = T.StructType(
    _strings("id")
    + [T.StructField("revision", T.ArrayType(T.StructType(
        _strings("id", "timestamp") + [T.StructField("contributor", T.ArrayType(T.StructType(_strings("username", "ip"))))]))),
       T.StructField("_corrupt_record", T.StringType())]
)


def parse_xml(c: Column | str, schema: T.StructType) -> Column:
    """Parse one fragment; element texts are entity-decoded and untrimmed, attributes ignored."""
    return F.from_xml(F.col(c) if isinstance(c, str) else c, schema, _XML_OPTIONS)


def first_text(arr: Column) -> Column:
    """Text of the first element with a tag; NULL when it is missing or empty."""
    return F.nullif(F.get(arr, 0), F.lit(""))


FILE_NAME_TIME = r"\A([0-9]+)_([0-9]+)_([0-9]+)__([0-9]+)_([0-9]+)_([0-9]+)"


def file_name_time(file_name: Column) -> Column:
    """Snapshot time from a base file name starting ``dd_MM_yyyy__HH_mm_ss``, read in UTC."""
    b = base_name(file_name)
    parts = [F.regexp_extract(b, FILE_NAME_TIME, i).try_cast("int") for i in (3, 2, 1, 4, 5, 6)]
    return F.when(b.rlike(FILE_NAME_TIME), lenient_timestamp(*parts))


STATION_FIELDS = [name for name in STATION_XML_SCHEMA.fieldNames() if name != "_corrupt_record"]
# A start tag that is followed by another start tag rather than by its end tag.
NESTED_ELEMENT = r"<[^/!?<>][^<>]*(?<!/)>[^<]*+<[^/]"
WRAPPER_TAG = rf"</?+(?!(?:station|{'|'.join(STATION_FIELDS)})[\s/>])[^!?<>][^<>]*>"


def unwrapped(xml: Column) -> Column:
    """A station record without the tags of elements other than its fields, so that every field is a direct child."""
    return F.regexp_replace(xml, WRAPPER_TAG, "")


def ingest_stations(records: DataFrame) -> DataFrame:
    """Station fragments (``file_name, ordinal, xml``) to typed snapshot rows.

    A field may stand at any depth; the first element of its name counts. Only records with elements inside
    others are parsed a second time for it.
    """
    whole = parse_xml("xml", STATION_XML_SCHEMA)
    inside = F.substr("xml", F.instr("xml", ">") + 1)
    deep = inside.rlike(NESTED_ELEMENT) & whole.getField("_corrupt_record").isNull()
    r = records.select(
        *RECORD_KEYS, "file_mtime", F.col("xml").alias("_raw"),
        F.when(deep, parse_xml(unwrapped(F.col("xml")), STATION_XML_SCHEMA)).otherwise(whole).alias("_x")
    )
    t = {k: first_text(F.col("_x").getField(k)) for k in STATION_FIELDS}
    typed = r.select(
        *RECORD_KEYS, "file_mtime", "_raw",
        F.col("_x._corrupt_record").isNull().alias("_well_formed"),
        parse_int(t["id"]).alias("station_id"),
        t["name"].alias("name"),
        t["terminalName"].alias("terminal_name"),
        parse_double(t["lat"]).alias("latitude"),
        parse_double(t["long"]).alias("longitude"),
        java_bool(t["installed"]).alias("installed"),
        java_bool(t["locked"]).alias("locked"),
        t["installDate"].alias("_install_text"),
        epoch_millis(t["installDate"]).alias("install_ts"),
        t["removalDate"].alias("_removal_text"),
        epoch_millis(t["removalDate"]).alias("removal_ts"),
        java_bool(t["temporary"]).alias("temporary"),
        parse_int(t["nbBikes"]).alias("bikes"),
        parse_int(t["nbEmptyDocks"]).alias("empty_docks"),
        t["date"].alias("_date_text"),
        F.when(t["date"].isNotNull(), epoch_millis(t["date"])).otherwise(file_name_time(F.col("file_name"))).alias(
            "snapshot_ts"
        ),
    )
    checks = [
        (F.col("_well_formed"), "malformed xml"),
        (F.col("station_id").isNotNull(), "bad id"),
        (F.col("latitude").isNotNull(), "bad lat"),
        (F.col("longitude").isNotNull(), "bad long"),
        (F.col("bikes").isNotNull(), "bad nbBikes"),
        (F.col("empty_docks").isNotNull(), "bad nbEmptyDocks"),
        (F.col("_install_text").isNull() | F.col("install_ts").isNotNull(), "bad installDate"),
        (F.col("_removal_text").isNull() | F.col("removal_ts").isNotNull(), "bad removalDate"),
        (F.col("_date_text").isNull() | F.col("snapshot_ts").isNotNull(), "bad date"),
        (F.col("snapshot_ts").isNotNull(), "no snapshot time"),
    ]
    out = typed.withColumn("_error", _first_error(checks))
    return _settle(out.select(*RECORD_KEYS, "file_mtime", "_raw", *STATION_COLUMNS, "_error"))


def ingest_wiki_pages(records: DataFrame) -> DataFrame:
    """Page fragments to one row per page with its first revision in document order."""
    r = records.select(
        *RECORD_KEYS, "file_mtime", F.col("xml").alias("_raw"), parse_xml("xml", PAGE_XML_SCHEMA).alias("_x")
    )
    rev = F.get(F.col("_x.revision"), 0)
    typed = r.select(
        *RECORD_KEYS, "file_mtime", "_raw",
        F.col("_x._corrupt_record").isNull().alias("_well_formed"),
        parse_int(first_text(F.col("_x.id"))).alias("page_id"),
        first_text(F.col("_x.title")).alias("title"),
        rev.isNotNull().alias("_has_revision"),
        parse_int(first_text(rev.getField("id"))).alias("revision_id"),
        first_text(rev.getField("timestamp")).alias("_ts_text"),
        iso_utc_timestamp(first_text(rev.getField("timestamp"))).alias("revision_ts"),
        first_text(rev.getField("comment")).alias("revision_comment"),
        first_text(rev.getField("text")).alias("text"),
    )
    checks = [
        (F.col("_well_formed"), "malformed xml"),
        (F.col("page_id").isNotNull(), "bad page id"),
        (F.col("_has_revision"), "no revision"),
        (F.col("revision_id").isNotNull(), "bad revision id"),
        (F.col("_ts_text").isNull() | F.col("revision_ts").isNotNull(), "bad timestamp"),
    ]
    out = typed.withColumn("_error", _first_error(checks))
    return _settle(out.select(*RECORD_KEYS, "file_mtime", "_raw", *WIKI_COLUMNS, "_error"))


# Splitting ---------------------------------------------------------------

def accepted(ingested: DataFrame) -> DataFrame:
    """Rows that passed every check, without the bookkeeping columns."""
    return ingested.where(F.col("_error").isNull()).drop("_raw", "_error")


def rejected(ingested: DataFrame, source: str) -> DataFrame:
    """Quarantine rows: ``source, file_name, position, raw, reason``."""
    pos = "line_no" if "line_no" in ingested.columns else "ordinal"
    return ingested.where(F.col("_error").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", F.col(pos).cast("int").alias("position"),
        F.col("_raw").alias("raw"), F.col("_error").alias("reason"),
    )
