import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, piece string, chunk int, node long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (doc_id, text) rows with extra columns whose names the jobs use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None, 1.0, "x", 7, 7) for i, t in rows], DOCUMENTS)
    return make
