import pytest


@pytest.fixture()
def odd_documents(spark):
    """Made-up rows: null, empty, short, long and repeated texts, null metadata, and columns named like results."""
    clean = " ".join(f"word{i} flows" for i in range(60))
    rows = [
        (1, clean, "en", "a", 10, 7),
        (2, clean, "en", "a", None, 7),
        (3, None, None, None, None, None),
        (4, "", "en", "b", 0, 7),
        (5, "...", "en", "b", 3, 7),
        (6, "Once more. " * 3000, "en", None, 33000, 7),
        (7, "x" * 300_000, None, "b", 300_000, 7),
        (8, clean + " and five more words follow", "en", "a", 1, 7),
        (8, clean + " and five more words follow", "en", "a", 1, 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score int")
