"""A small table of odd documents for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vat", "dip") for c in ("", "en", "ist", "or")]

# Columns whose names the operators use themselves; they must not get in the way.
CLASHING = ["row", "size", "name", "print", "hash", "slot", "band", "words", "kept", "count", "ids", "host", "line_id", "mentions", "of"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


def odd_rows() -> list[tuple]:
    """(doc_id, source, text) with nulls, repeated ids and rows, copies, and a very long text."""
    base = prose(1, 120)
    return [
        (1, "a", base),
        (2, "a", base.replace(" ", "\n", 5)),
        (3, "b", base.upper()),
        (4, None, base + " tail"),
        (5, "b", None),
        (6, "b", ""),
        (7, None, " \t\r\n\x0b\x0c "),
        (8, "c", "one"),
        (8, "c", "one"),
        (None, "c", "one two"),
        (None, None, None),
        (9, "a", prose(2, 300_000)),
        (10, "a", "   café \U0001f600 # * $\n\nsame line\nsame line\n same line\nit's we'll 'tis 123 4567"),
        (11, "empty source", ""),
        (12, "b", "a b c a b c a b c " * 40),
        *((20 + i, "hot", prose(3, 60)) for i in range(30)),
        *((60 + i, "d", prose(100 + i, 40 + i)) for i in range(20)),
    ]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return odd_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    """The odd rows as a stored table with further columns."""
    return store(spark, rows, str(tmp_path_factory.mktemp("documents") / "table"))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    return store(spark, [], str(tmp_path_factory.mktemp("documents") / "none"))


def store(spark, rows, path: str):
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    table.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING]).write.parquet(path)
    return spark.read.parquet(path)
