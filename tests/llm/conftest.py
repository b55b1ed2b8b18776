from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, n_tokens int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvwéñ", k=rng.randint(2, 9))) for _ in range(words)).capitalize()


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: unlike ones, copies, near copies, shared passages, repeats within a text, and odd ones."""
    base, passage = prose(1, 200), prose(2, 60)
    near = [base.replace(base.split()[k], "changed", 1) for k in (20, 90, 150)]
    shared = [f"{prose(i, 40)}\n{passage}\n{prose(i + 50, 30)}" for i in range(10, 16)]
    odd = [None, "", " \n\t ", "one", "two words", "é" * 300, "x" * 5000, "a b " * 400, "  a b ", "<|endoftext|> A's \x00"]
    return [base, base, *near, *shared, *odd, f"{passage} {passage}", prose(3, 6000), base.upper(), *["same " * 30] * 40]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ascending ids, a hot and a null source, and extra columns whose names operators use themselves."""
    rows = [(3 * i, t, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
