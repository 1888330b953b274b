import pytest

# Made up: nulls, empty and blank texts, one word, repeated rows, a long text, other scripts.
ODD_TEXTS = [None, "", "  \n\t", "word", "same text here", "same text here", "x " * 30_000, "日本語 текст ça Ünï İ", "\x1c a\x85b"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with columns whose names clash with the operators' own."""
    rows = [(i, t, None if i % 2 else "en", "s", i, "extra", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None, None, None), (4, "same text here", "en", "s", 4, "extra", 1)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, part int"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
