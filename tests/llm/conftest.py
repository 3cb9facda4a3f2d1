"""A small table of texts with the cases that break text code."""

import os

import pytest

# Executors import the library from the folder that the tests run in.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])

PROSE = "\n".join(" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(30)) for i in range(6))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows, empty and long texts, and columns that clash. All made up for the tests."""
    texts = [
        (1, PROSE),
        (1, PROSE),
        (2, PROSE + " end"),
        (None, PROSE),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, "one"),
        (7, "long text, " * 9000),
        (8, "x" * 50_000),
        (9, PROSE.upper()),
    ]
    rows = [(i, t, "en", "s", len(t or ""), 0.5, "r") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, runs string")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
