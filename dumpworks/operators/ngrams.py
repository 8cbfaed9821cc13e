"""Word and word-pair count reports over the yearly n-gram dumps.

Per-key sums aggregate map-side first, so very common words do not skew the
shuffle. Top-k per group uses a ranked window followed by a rank filter, which
Spark plans as a group limit applied before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASCII_WORD = r"\A[A-Za-z]{3,}\z"


def _long_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast("long"))


def alliterative_pairs(bigrams: DataFrame) -> DataFrame:
    """Pairs of two ASCII words of 3+ letters sharing their first letter, ignoring case."""
    letter = F.upper(F.substring("gram1", 1, 1))
    ok = (
        F.col("gram1").rlike(ASCII_WORD)
        & F.col("gram2").rlike(ASCII_WORD)
        & (letter == F.upper(F.substring("gram2", 1, 1)))
    )
    return bigrams.where(ok).select("file_name", "line_no", "gram1", "gram2", "year", "match_count", letter.alias("letter"))


def alliteration_by_year(pairs: DataFrame) -> DataFrame:
    """Sum of ``match_count`` of alliterating pairs per initial letter and year."""
    return pairs.groupBy("letter", "year").agg(_long_sum("match_count").alias("n"))


def letter_signature(c: str) -> F.Column:
    """The lower-cased characters of a word sorted by code point."""
    word = F.lower(F.col(c))
    places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
    return F.array_join(F.array_sort(F.transform(places, lambda i: F.substring(word, i, F.lit(1)))), "")


def anagram_pairs(bigrams: DataFrame) -> DataFrame:
    """Pairs whose words have the same lower-cased letters with multiplicity."""
    s1, s2 = letter_signature("gram1"), letter_signature("gram2")
    ok = (F.length("gram1") == F.length("gram2")) & (s1 == s2)
    return bigrams.where(ok).select(
        "file_name", "line_no", "gram1", "gram2", "year", "match_count", s1.alias("signature")
    )


def anagram_totals(pairs: DataFrame) -> DataFrame:
    """Per signature: total ``match_count`` and the number of qualifying rows."""
    return pairs.groupBy("signature").agg(_long_sum("match_count").alias("n"), F.count(F.lit(1)).alias("pairs"))


def key_value_report(totals: DataFrame) -> DataFrame:
    """Alliteration totals as ordered ``key``/``value`` text rows with their 1-based position.

    Keys are ``'<letter> <year>'``; the order is by the key's UTF-8 bytes. The
    numbering window has no partition key, so the rows meet in one task; the report
    has at most one row per letter and year, a bounded size.
    """
    kv = totals.select(
        F.concat_ws(" ", "letter", F.col("year").cast("string")).alias("key"), F.col("n").cast("string").alias("value")
    )
    w = Window.orderBy(F.col("key").cast("binary"))
    return kv.select(F.row_number().over(w).cast("int").alias("position"), "key", "value")


def match_count_by_year(unigrams: DataFrame) -> DataFrame:
    """64-bit sum of ``match_count`` and number of rows per year."""
    return unigrams.groupBy("year").agg(_long_sum("match_count").alias("n"), F.count(F.lit(1)).alias("grams"))


def top_words_by_year(unigrams: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` grams with the largest total per year; ties by gram in code-point order."""
    totals = unigrams.groupBy("year", "gram").agg(_long_sum("match_count").alias("total"))
    w = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("gram"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("year", F.col("rank").cast("int"), "gram", "total")


def word_relative_frequency(unigrams: DataFrame) -> DataFrame:
    """Each (gram, year) total as a share of the year's total."""
    totals = unigrams.groupBy("gram", "year").agg(_long_sum("match_count").alias("total"))
    # Year totals come from the per-word totals, so the input is scanned and parsed once.
    year_totals = totals.groupBy("year").agg(F.sum("total").alias("year_total"))
    j = totals.join(year_totals, "year")
    share = F.when(F.col("year_total") != 0, F.col("total") / F.col("year_total"))
    return j.select("gram", "year", "total", "year_total", share.alias("share"))


def rising_words(unigrams: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` grams whose share of a decade's occurrences grew most since the decade before.

    Each decade's totals are also counted as the next decade's past, so both sides meet in one aggregate and a
    gram that is missing on either side counts as 0 there. Decades without a decade before them give no rows.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("long")
    totals = unigrams.groupBy(decade.alias("decade"), "gram").agg(_long_sum("match_count").alias("n"))
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("decade").alias("decade"), F.col("n").alias("now"), none.alias("before")),
        F.struct((F.col("decade") + 10).alias("decade"), none.alias("now"), F.col("n").alias("before")))
    both = totals.select("gram", F.inline(sides)).groupBy("decade", "gram").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    whole = both.groupBy("decade").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before")).where(
        "all_now > 0 AND all_before > 0")
    share, past = F.col("now") / F.col("all_now"), F.col("before") / F.col("all_before")
    grown = both.join(whole, "decade").select(
        "decade", "gram", share.alias("share"), past.alias("prev_share"), (share - past).alias("growth")).where("growth > 0")
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(F.desc("growth"), F.asc("gram")))
    return grown.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "decade", F.col("rank").cast("int"), "gram", "share", "prev_share", "growth")


def next_word_top(bigrams: DataFrame, k: int = 3) -> DataFrame:
    """For each first word, the ``k`` most frequent following words over all years."""
    totals = bigrams.where(F.col("gram2") != "").groupBy("gram1", "gram2").agg(_long_sum("match_count").alias("total"))
    w = Window.partitionBy("gram1").orderBy(F.desc("total"), F.asc("gram2"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("gram1", F.col("rank").cast("int"), "gram2", "total")


def heavy_hitters(unigrams: DataFrame, share: float = 0.001) -> DataFrame:
    """Grams holding at least ``share`` of all positive occurrences, with their totals.

    The totals are exact. The grand total adds up those of the grams, whose shuffle both
    reuse, so the input is read once.
    """
    pos = unigrams.where(F.col("match_count") > 0)
    totals = pos.groupBy("gram").agg(_long_sum("match_count").alias("est_total"))
    grand = totals.select(_long_sum("est_total")).scalar()
    return totals.where(F.col("est_total") >= F.lit(share) * grand)


def distinct_grams_by_year(unigrams: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct grams per year, with the exact row count."""
    return unigrams.groupBy("year").agg(
        F.approx_count_distinct("gram", rsd).alias("est_distinct"), F.count(F.lit(1)).alias("rows")
    )


def conditional_probability(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """P(second word | first word) per year: pair total over the first word's own total."""
    pairs = bigrams.where(F.col("gram2") != "").groupBy("gram1", "gram2", "year").agg(
        _long_sum("match_count").alias("pair_total")
    )
    words = unigrams.groupBy(F.col("gram").alias("gram1"), "year").agg(_long_sum("match_count").alias("word_total"))
    j = pairs.join(words, ["gram1", "year"])
    p = F.when(F.col("word_total") != 0, F.col("pair_total") / F.col("word_total"))
    return j.select("gram1", "gram2", "year", "pair_total", "word_total", p.alias("probability"))


# Reference SQL (DuckDB, over the raw ``unigram_lines`` / ``bigram_lines`` tables)
# stating the same results from the raw lines; the tests compare the jobs with it.

# Accepted gram lines: fields split on tabs with trailing empty fields dropped,
# at least 5 fields, the last four plain 32-bit integers.
_GRAM_FIELDS_SQL = r"""
  l AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS v FROM {table}),
  p AS (SELECT file_name, line_no,
               CASE WHEN regexp_full_match(v, '\t+') THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(v, '\t+$', ''), chr(9)) END AS f FROM l),
  q AS (SELECT file_name, line_no, f, len(f) AS k FROM p WHERE len(f) >= 5),
  g AS (SELECT file_name, line_no, f[1] AS field1,
               f[k-3] AS y, f[k-2] AS m, f[k-1] AS pc, f[k] AS vc FROM q
        WHERE regexp_full_match(f[k-3], '[+-]?[0-9]+') AND regexp_full_match(f[k-2], '[+-]?[0-9]+')
          AND regexp_full_match(f[k-1], '[+-]?[0-9]+') AND regexp_full_match(f[k], '[+-]?[0-9]+')
          AND TRY_CAST(f[k-3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[k-2] AS INTEGER) IS NOT NULL
          AND TRY_CAST(f[k-1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[k] AS INTEGER) IS NOT NULL),
  uni AS (SELECT file_name, line_no, field1 AS gram, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS match_count,
                 CAST(pc AS INTEGER) AS page_count, CAST(vc AS INTEGER) AS volume_count FROM g)
"""

_BIGRAM_SQL = _GRAM_FIELDS_SQL.format(table="bigram_lines") + r""",
  w AS (SELECT *, CASE WHEN regexp_full_match(gram, ' +') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(gram, ' +$', ''), ' ') END AS words FROM uni),
  bi AS (SELECT file_name, line_no, words[1] || ' ' || coalesce(words[2], '') AS gram, words[1] AS gram1,
                coalesce(words[2], '') AS gram2, year, match_count, page_count, volume_count
         FROM w WHERE len(words) > 0)
"""

INGEST_UNIGRAMS_SQL = "WITH " + _GRAM_FIELDS_SQL.format(table="unigram_lines") + "SELECT * FROM uni"

INGEST_BIGRAMS_SQL = "WITH " + _BIGRAM_SQL + "SELECT * FROM bi"

COUNT_UNIGRAMS_SQL = (
    "WITH " + _GRAM_FIELDS_SQL.format(table="unigram_lines")
    + "SELECT 'total' AS key, count(*)::BIGINT AS n FROM uni HAVING count(*) > 0"
)

COUNT_BIGRAMS_SQL = "WITH " + _BIGRAM_SQL + "SELECT 'total' AS key, count(*)::BIGINT AS n FROM bi HAVING count(*) > 0"

MATCH_COUNT_BY_YEAR_SQL = (
    "WITH " + _GRAM_FIELDS_SQL.format(table="unigram_lines")
    + "SELECT year, sum(match_count)::BIGINT AS n, count(*)::BIGINT AS grams FROM uni GROUP BY year"
)

ALLITERATION_BY_YEAR_SQL = "WITH " + _BIGRAM_SQL + r"""
SELECT upper(gram1[1]) AS letter, year, sum(match_count)::BIGINT AS n FROM bi
WHERE regexp_full_match(gram1, '[A-Za-z]{3,}') AND regexp_full_match(gram2, '[A-Za-z]{3,}')
  AND upper(gram1[1]) = upper(gram2[1])
GROUP BY ALL
"""

ANAGRAM_TOTALS_SQL = "WITH " + _BIGRAM_SQL + r""",
  s AS (SELECT *, array_to_string(list_sort(string_split(lower(gram1), '')), '') AS s1,
               array_to_string(list_sort(string_split(lower(gram2), '')), '') AS s2 FROM bi)
SELECT s1 AS signature, sum(match_count)::BIGINT AS n, count(*)::BIGINT AS pairs FROM s
WHERE length(gram1) = length(gram2) AND s1 = s2
GROUP BY s1
"""

TOP_WORDS_BY_YEAR_SQL = "WITH " + _GRAM_FIELDS_SQL.format(table="unigram_lines") + r""",
  t AS (SELECT year, gram, sum(match_count)::BIGINT AS total FROM uni GROUP BY year, gram),
  r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total DESC, gram COLLATE "binary" ASC) AS rank FROM t)
SELECT year, rank::INTEGER AS rank, gram, total FROM r WHERE rank <= 10
"""

NEXT_WORD_TOP3_SQL = "WITH " + _BIGRAM_SQL + r""",
  t AS (SELECT gram1, gram2, sum(match_count)::BIGINT AS total FROM bi WHERE gram2 <> '' GROUP BY gram1, gram2),
  r AS (SELECT *, row_number() OVER (PARTITION BY gram1 ORDER BY total DESC, gram2 ASC) AS rank FROM t)
SELECT gram1, rank::INTEGER AS rank, gram2, total FROM r WHERE rank <= 3
"""

RISING_WORDS_SQL = "WITH " + _GRAM_FIELDS_SQL.format(table="unigram_lines") + r""",
  t AS (SELECT (floor(year / 10) * 10)::BIGINT AS decade, gram, sum(match_count) AS n FROM uni GROUP BY ALL),
  d AS (SELECT decade, sum(n) AS n FROM t GROUP BY decade HAVING sum(n) > 0),
  s AS (SELECT decade, gram, t.n / d.n AS share FROM t JOIN d USING (decade)),
  growing AS (SELECT d.decade, coalesce(a.gram, b.gram) AS gram, coalesce(a.share, 0) AS share, coalesce(b.share, 0) AS prev_share
        FROM d JOIN d AS e ON e.decade = d.decade - 10
        JOIN (SELECT decade, gram FROM s UNION SELECT decade + 10, gram FROM s) AS k ON k.decade = d.decade
        LEFT JOIN s AS a ON a.decade = d.decade AND a.gram = k.gram
        LEFT JOIN s AS b ON b.decade = d.decade - 10 AND b.gram = k.gram),
  r AS (SELECT *, share - prev_share AS growth, row_number() OVER (PARTITION BY decade
               ORDER BY share - prev_share DESC, gram COLLATE "binary") AS rank FROM growing WHERE share > prev_share)
SELECT decade, rank::INTEGER AS rank, gram, share, prev_share, growth FROM r WHERE rank <= 10
"""
