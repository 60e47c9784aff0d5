import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, copy int, fingerprint string, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text, source) rows, with extra columns whose names clash with results."""

    def build(rows):
        return spark.createDataFrame([(i, text, None, source, None, "x", 1, "y", 0.5) for i, text, source in rows], DOCUMENTS)

    return build
