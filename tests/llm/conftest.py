"""Small documents with everything that can go wrong in them, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, n_chars long, row string, key long, node string, score double, ids int"


def prose(seed: int, words: int) -> list[str]:
    """Invented words that differ from seed to seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty and very long ones, repeated rows and ids, clashing columns."""
    base = " ".join(prose(1, 120))
    texts = [(1, base), (1, base), (2, base), (2, "another text under a used id"), (3, None), (None, None),
             (None, "no id  here "), (4, ""), (5, " \n\t "), (6, "x" * 300_000), (7, "7 " * 40_000),
             (8, "é日😀".encode("utf-16", "surrogatepass").decode("utf-16") * 50),
             (9, "+" * 50_000 + "@" * 2_000 + "1" * 50_000), (10, base.replace(" ", "  "))]
    rows = [(i, t, None, "a", 1, None, 0.5, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
