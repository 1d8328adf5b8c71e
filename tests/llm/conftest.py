import random

import pytest

from barforge.deploy import ship_package


@pytest.fixture(autouse=True)
def package_in_tasks(spark):
    ship_package(spark)


def words(rng: random.Random, n: int) -> str:
    """Made-up words."""
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and long texts, copies, repeated rows and columns
    whose names operators use themselves. All texts are made up."""
    rng = random.Random(3)
    base = words(rng, 300)
    texts = [base, base, base + " end", None, "", " \n ", "A", "x" * 30_000, words(rng, 20_000)] + [words(rng, rng.randint(1, 400)) for _ in range(20)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), "keep") for i, t in enumerate(texts)]
    rows += [rows[1], (None, "no id at all", "s1", 12, "keep"), (None, None, None, None, None)]
    schema = "doc_id long, text string, source string, n_chars int, {} string"
    names = ["hash", "fp", "part", "leaks", "times", "shard2", "_x"]
    frame = spark.createDataFrame(rows, schema.format("extra"))
    for name in names:
        frame = frame.withColumn(name, frame["extra"])
    return frame
