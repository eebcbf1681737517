import pytest

LONG = " ".join(f"word{i}" for i in range(30_000))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, count int, node string, size double"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, empty and long texts, repeated texts, and extra columns whose names operators use."""
    texts = [None, "", " \n\t ", "one", "One two", LONG, "a b c d e f g h", "a b c d e f g h", "日本語のテキスト", "x" * 5000]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", 1, "7", i, None, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
