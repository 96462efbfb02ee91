import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long, value string"


@pytest.fixture
def documents(spark):
    """Builds documents from {doc_id: text} or (doc_id, text) pairs, with
    further columns whose names also occur inside the operators."""

    def build(texts, lang=None, source="a"):
        pairs = texts.items() if isinstance(texts, dict) else texts
        rows = [(i, t, lang(i) if lang else None, source(i) if callable(source) else source, None, 1, "x") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return build
