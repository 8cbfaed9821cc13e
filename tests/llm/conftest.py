import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _x string"


@pytest.fixture(scope="session")
def frame(spark):
    """Documents from texts made up for the test, with extra columns whose names clash with results."""
    def make(texts, source="web", first=1):
        rows = [(i + first, t, "en", source, None, "big", "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd(spark):
    """NULLs in every column, empty and blank texts, one long text, and repeated rows."""
    rows = [(None, None, None, None, None, None, None), (1, None, "en", "a", 0, "", ""), (2, "", "en", None, 0, "", ""),
            (3, " \n\t\n", None, "a", 4, "", ""), (4, "one", "en", "a", 3, "", ""), (4, "one", "en", "a", 3, "", ""),
            (None, "word " * 60, "en", "a", 1, "", ""), (5, "long é \U0001F600 text\n" * 9000, "en", "a", 1, "", "")]
    return spark.createDataFrame(rows, SCHEMA)
