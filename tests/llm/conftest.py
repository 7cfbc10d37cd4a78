import random
import string
from contextlib import contextmanager

import pytest

#: Made-up texts with odd traits: null, empty, blank, long, repeated and mixed scripts.
ODD = [
    None,
    "",
    " \n\t ",
    "one",
    "Ünï ΣΑΣ İ <|endoftext|> <|endoftext \x85 \x1c \U0001f600 é",
    "word " * 6000,
    "x" * 50_000,
    "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 3,
    "\n".join(["the same line", "the same line", "", " ", "another line"] * 4),
]


@pytest.fixture(scope="session")
def texts():
    """Odd texts twice over, then made-up prose with copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words).title() if rng.random() < 0.1 else rng.choice(words) for _ in range(n))
    shared = prose(40)
    out = ODD + ODD
    for _ in range(60):
        text = prose(rng.randint(5, 300))
        if rng.random() < 0.3:
            text = f"{text} {shared}\n{prose(20)}"
        out.append(text)
        if rng.random() < 0.4:
            out.append(text)
        if rng.random() < 0.4:
            parts = text.split(" ")
            parts[rng.randrange(len(parts))] = rng.choice(words)
            out.append(" ".join(parts))
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with an extra column whose name may clash."""
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, _spans string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@contextmanager
def resplit(spark, monkeypatch, module):
    """Once ``module`` has written its first table, files are read in other splits."""
    setting, write = "spark.sql.files.maxPartitionBytes", module.written

    def written(df, label):
        out = write(df, label)
        spark.conf.set(setting, "100k")
        return out

    monkeypatch.setattr(module, "written", written)
    try:
        yield
    finally:
        spark.conf.unset(setting)
