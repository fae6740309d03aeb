"""Small corpora that the tests build, and plain versions of what the operators compute."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "Ünïcode wörds ßtay whole 漢字 \U0001f600 here", "a" * 5000, "x " * 3000, "x\x0by\x0cz\r\nend"]


def made_up_texts(count: int, seed: int = 0, vocabulary: int = 400) -> list[str]:
    """Random texts with exact copies, near copies and shared passages."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéöñT", k=draw.randint(1, 7))) for _ in range(vocabulary)]
    passages = [draw.choices(words, k=30) for _ in range(4)]
    texts: list[str] = []
    for _ in range(count):
        chance = draw.random()
        if texts and chance < 0.15:
            texts.append(draw.choice(texts))
        elif texts and chance < 0.5:
            copied = draw.choice(texts).split(" ")
            for _ in range(draw.randint(1, 1 + len(copied) // 40)):
                copied[draw.randrange(len(copied))] = draw.choice(words)
            texts.append(" ".join(copied))
        else:
            own = draw.choices(words, k=draw.randint(1, 150))
            if chance > 0.7:
                at = draw.randint(0, len(own))
                own[at:at] = draw.choice(passages)
            texts.append(draw.choice([" ", "\n"]).join(own))
    return texts


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    texts = made_up_texts(250) + ODD_TEXTS
    return list(enumerate(texts))


def documents(spark, rows, partitions: int = 5):
    """Documents with extra columns whose names operators might use themselves."""
    clashing = [(doc_id, text, "x", 1, None, "y") for doc_id, text in rows]
    schema = "doc_id bigint, text string, source string, n_chars int, spans string, row string"
    return spark.createDataFrame(clashing, schema).repartition(partitions)
