"""Small tables made for these tests, with odd rows, and the folder of the public tokenizers."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, row string, shard string, cluster long, n_chars long"


def made_up_text(seed: int, words: int) -> str:
    """Prose-like text made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def table(spark, texts):
    """Documents numbered from 0, with further columns whose names operators might use themselves."""
    rows = [(i, t, "row", "shard", 7, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_texts():
    base, other = made_up_text(1, 300), made_up_text(2, 150)
    words = base.split()
    return [
        base,
        base,
        " ".join([*words[:100], "changed", *words[101:]]),
        " ".join([*words[:150], *made_up_text(3, 150).split()]),
        None,
        "",
        " \t\n",
        "one",
        "One  two\nthree",
        "one two three",
        other + "\n" + base[:900],
        made_up_text(4, 40_000),
        "Ünï çødé " * 30,
        "a a a a a a a a a a a a a a a a a a a a",
        "x" * 1000,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return table(spark, odd_texts)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
