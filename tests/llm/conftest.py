import random

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows.

    It has extra columns whose names the operators also use for columns of their own.
    """

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", 0, "x", 1.5, "y") for r in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, text_key string, size double, words string"
        )

    return build


@pytest.fixture()
def prose():
    """Invented sentences; the same seed gives the same words."""

    def write(seed, n_words, vocabulary=4000):
        rng = random.Random(seed)
        return " ".join("w%d%s" % (rng.randrange(vocabulary), "en" * rng.randrange(3)) for _ in range(n_words))

    return write
