"""Made-up texts with the odd cases every corpus operator must take: null, empty, repeated and long ones."""

from __future__ import annotations

import random

import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    rng = random.Random(7)
    make = lambda n: " ".join(rng.choices(WORDS, k=n))
    base, shared = make(120), make(50)
    rows = [make(n) for n in (1, 3, 34, 35, 60, 200, 3000)]
    rows += [base, base, base.upper(), base.replace(base.split()[60], "changed", 1) + " end"]
    rows += [f"{make(40)}\n{shared} {make(30)}", f"{shared}\t{make(20)}", "same " * 80, "", "  \n ", None, None]
    return [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", "clash") for i, text in enumerate(rows)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents, with extra columns named like what operators add."""
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, size string").repartition(3)
