"""Made-up texts with the rows that operators must bear: nulls, empty and long texts, repeats and ties."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id string, size long, code long, doc string, n_chars int"


def prose(seed: int, words: int, lines: int = 1) -> str:
    pick = random.Random(seed)
    parts = ["".join(pick.choice(["ka", "lo", "mi", "ne", "ru", "té", "wo"]) for _ in range(pick.randint(1, 4))) for _ in range(words)]
    step = -(-words // lines)
    return "\n".join(" ".join(parts[i : i + step]) for i in range(0, words, step))


def odd_texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 120, 4)
    return [
        (1, base),
        (2, base),
        (2, base),
        (3, base.replace("ka", "ko", 1)),
        (4, None),
        (5, ""),
        (5, " \n\t\r\n"),
        (None, prose(2, 60)),
        (None, None),
        (6, prose(3, 40) + "\n" + base[:260] + "\n" + prose(4, 40)),
        (7, prose(5, 30_000, 900)),
        (8, "é" * 5_000),
        (9, "x"),
        (10, "one, two\x00three \x1c four five \U0001f600 don't  stop!!! 12345"),
        (11, prose(6, 300, 7)),
    ]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table whose other columns have names that operators may use themselves."""
    return spark.createDataFrame([(i, t, "a", None, 1, "b", len(t or "")) for i, t in rows], SCHEMA)
