"""Made-up documents for the text operators, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, size string, shard string, row string"


def sentence(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random, copied, nearly copied, empty, null, very long and oddly spaced texts."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: sentence(rng, rng.randrange(1, 150)) for i in range(60)}
    shared = sentence(rng, 30)
    for i in range(60, 70):
        out[i] = f"{sentence(rng, 12)} {shared}\n{sentence(rng, 9)}"
    for i in range(70, 76):
        out[i] = out[3 + i % 3]
    base = sentence(rng, 300).split()
    for i in range(76, 86):
        copy = list(base)
        copy[rng.randrange(300)] = f"edit{i}"
        out[i] = " ".join(copy)
    out |= {
        86: None, 87: "", 88: " \t\n\r\x0b\x0c ", 89: "one", 90: "a a a a a a a a a a", 91: "  ÉCOLE x \x1c y\n\n\nÉCOLE x  ",
        92: sentence(rng, 20_000, 3000), 93: "x " * 70, 94: "|#|$|%|" * 40, 95: "\n".join(["same line here"] * 30), 96: None, 97: "漢字 かな 😀😀",
    }
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with missing languages and sources, and with columns whose names operators also use."""
    rows = [
        (i, t, None if i % 11 == 0 else ("en", "de")[i % 2], None if i % 13 == 0 else f"s{min(i % 7, 3)}", None, "n", "s", "h", "r")
        for i, t in texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
