"""Small document tables made up for the tests, with the odd rows every operator must take."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) pairs; two extra columns clash with working names."""
    def make(*pairs):
        return spark.createDataFrame(
            [(i, t, None, "made-up", len(t or ""), "x", "y") for i, t in pairs], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    words = " ".join(f"word{k}" for k in range(30_000))
    return make_docs((1, None), (2, ""), (None, "lost"), (3, "one"), (3, "one"), (4, words), (5, " \n "),
                     (6, "É Ünïcode 😀\x00"), (None, None))
