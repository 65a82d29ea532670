"""Small document tables with the odd rows that every corpus operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that the operators use for their own columns.
    "digest string, score double, keep_id long, spans string, fingerprint long, chunk string, removed_chunks string, "
    "row string, body string, ids string, bucket int, found_id long, repeat_id long"
)
CLASHING = 13
LINES = [f"line {i} of a passage that stands in many places, number {i * i}" for i in range(40)]


@pytest.fixture(scope="session")
def odd_rows():
    passage = "\n".join(LINES)
    texts = [
        (1, passage),
        (2, passage),
        (2, passage),
        (3, "Intro.\n" + passage + "\nOutro."),
        (4, None),
        (5, ""),
        (6, " \n\t \n"),
        (7, "Ünïcode ΟΔΟΣ 😀 İ  é <|endoftext|> it's 12 o'clock"),
        (8, "word " * 60_000),
        (9, "a" * 200_000),
        (None, passage.upper()),
        (None, None),
        (10, "!!! ... ???"),
        (11, "one"),
        (12, "one two"),
    ]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    rows = [(i, t, "en" if i and i % 2 else None, "s", None, *[None] * CLASHING) for i, t in odd_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
