"""N-gram reports: golden made-up pairs, and tolerance and brute-force checks on the dump tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dumpworks.operators import ingest as ing
from dumpworks.operators import ngrams as ng
from dumpworks.operators.dumps import valid
from dumpworks.plans import ngrams as jobs
from tests.conftest import lines_frame
from tests.test_ingest import BIGRAM_LINES


def bigrams(spark):
    return ing.accepted(ing.ingest_bigrams(lines_frame(spark, BIGRAM_LINES)))


def test_alliteration_golden(spark):
    got = sorted(map(tuple, ng.alliteration_by_year(ng.alliterative_pairs(bigrams(spark))).collect()))
    assert got == [("B", 1990, 10), ("S", 1991, 2)]


def test_anagram_golden(spark):
    got = sorted(map(tuple, ng.anagram_totals(ng.anagram_pairs(bigrams(spark))).collect()))
    # 'solo' pairs with '' (lengths differ); 'a  b' gives ('a', '') which differ too.
    assert got == [("alst", 2, 1), ("enost", 3, 1)]


def test_anagram_accents_and_empty_words(spark):
    rows = [("f", 1, "é", "É", 1990, 2), ("f", 2, "e", "é", 1990, 3), ("f", 3, "", "", 1990, 4)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, gram1 string, gram2 string, year int, match_count int")
    got = sorted(map(tuple, ng.anagram_totals(ng.anagram_pairs(df)).collect()))
    assert got == [("", 4, 1), ("é", 2, 1)]


def test_sorted_report_orders_by_key_bytes(spark):
    df = spark.createDataFrame([("C", 1990, 1), ("B", 2000, 2), ("B", 990, 3), ("B", 1990, 4)], "letter string, year int, n long")
    got = [tuple(r) for r in ng.key_value_report(df).collect()]
    assert got == [(1, "B 1990", "4"), (2, "B 2000", "2"), (3, "B 990", "3"), (4, "C 1990", "1")]


@pytest.fixture(scope="module")
def unigrams(spark, sf01):
    return valid(spark, sf01, "unigram_lines").toPandas()


def test_heavy_hitters_thresholds(spark, sf01, unigrams):
    pos = unigrams[unigrams["match_count"] > 0]
    n = pos["match_count"].sum()
    exact = pos.groupby("gram")["match_count"].sum()
    got = {r["gram"]: r["est_total"] for r in jobs.heavy_hitter_words_approx(spark, sf01).collect()}
    for g, t in exact.items():
        if t >= 0.001 * n:
            assert g in got and abs(got[g] - t) <= 0.0001 * n
        if t < 0.0009 * n:
            assert g not in got


def test_distinct_grams_within_five_percent(spark, sf01, unigrams):
    exact = unigrams.groupby("year")["gram"].nunique()
    rows = unigrams.groupby("year").size()
    for r in jobs.distinct_grams_by_year_approx(spark, sf01).collect():
        assert abs(r["est_distinct"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]
        assert r["rows"] == rows[r["year"]]


def test_relative_frequency_shares(spark, sf01):
    got = jobs.word_relative_frequency(spark, sf01).toPandas()
    sums = got.groupby("year")["share"].sum()
    assert np.allclose(sums, 1.0)


def test_conditional_probability_brute_force(spark, sf01, unigrams):
    bi = valid(spark, sf01, "bigram_lines").toPandas()
    bi = bi[bi["gram2"] != ""]
    pairs = bi.groupby(["gram1", "gram2", "year"])["match_count"].sum().reset_index(name="pair_total")
    words = unigrams.groupby(["gram", "year"])["match_count"].sum().reset_index(name="word_total")
    want = pairs.merge(words, left_on=["gram1", "year"], right_on=["gram", "year"])
    got = jobs.bigram_conditional_probability(spark, sf01).toPandas()
    assert len(got) == len(want)
    m = got.merge(want, on=["gram1", "gram2", "year"], suffixes=("", "_w"))
    assert (m["pair_total"] == m["pair_total_w"]).all() and (m["word_total"] == m["word_total_w"]).all()
    ok = m["word_total"] != 0
    assert np.allclose(m.loc[ok, "probability"], m.loc[ok, "pair_total"] / m.loc[ok, "word_total"])


def test_letter_signature_keeps_characters_outside_the_basic_plane(spark):
    rows = spark.createDataFrame([("b\U0001F601a",), ("\U0001F600",), ("",)], "w string")
    assert [r[0] for r in rows.select(ng.letter_signature("w")).collect()] == ["ab\U0001F601", "\U0001F600", ""]


def test_rising_words_counts_missing_sides_as_zero(spark):
    rows = [("old", 1801, 90), ("both", 1805, 10), ("both", 1810, 15), ("both", 1819, 15), ("new", 1811, 20), ("late", 1835, 5), ("Late", 1842, 5)]
    frame = spark.createDataFrame(rows, "gram string, year int, match_count int")
    got = [(r.decade, r["rank"], r.gram, round(r.growth, 9)) for r in ng.rising_words(frame).orderBy("decade", "rank").collect()]
    assert got == [(1810, 1, "both", 0.5), (1810, 2, "new", 0.4), (1840, 1, "Late", 1.0)]
