import os

import pytest

TEXTS = ["", None, " ", "a", "The cat's  sat.\n\n On\t\tthe   mat \n", "naïve café 12,345 <|endoftext|> x", "\x1c!\x1d b\xa0 c", "🙂🙂 ok " * 30, "word " * 3000, "x" * 5000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, very long and repeated texts, a repeated id and columns with clashing names."""
    rows = [(i, t, 7, "s", "en") for i, t in enumerate(TEXTS)] + [(3, "a", 8, "s", None), (None, "a", 9, None, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, source string, lang string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
