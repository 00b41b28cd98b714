import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    # Texts made up for the tests: NULL, empty, blank, repeated and very long ones, and columns whose
    # names an operator might use itself.
    rows = [(1, "one two three four five", "a"), (2, None, "a"), (3, "", None), (4, "   \n\t ", "b"),
            (5, "one two three four five", "b"), (6, "word " * 30000, "c"), (6, "word " * 30000, "c"),
            (7, "x" * 50000, None), (8, "Größe 中文 <|endoftext|> it's\n\nlast", "a")]
    return spark.createDataFrame([(*r, 0.5, 1, "k", 9) for r in rows],
                                 "doc_id long, text string, source string, score double, size int, range string, "
                                 "fingerprint long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
