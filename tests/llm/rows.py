"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words in lines of twelve."""
    pick = random.Random(seed)
    words = ["".join(pick.choice(["the", "an", "ti", "on", "er", "é", "ß", "ing"]) for _ in range(pick.randint(1, 4))) for _ in range(n)]
    return ".\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def odd_texts() -> list[str | None]:
    near = prose(3, 300)
    return [
        prose(1, 120), prose(2, 80), near, near.replace("the", "tha", 2), near, near.upper(), None, "", " \n\t ", "one", "One",
        "don't we'RE  　 x\x1c12٣!?' 漢字😀", "a b c d " * 40, "x" * 3000, prose(4, 5000), "same line\nsame line\n\nsame line",
    ]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """The texts by id, beside columns named like the operators' own results."""
    rows = [(i, t, "clash", -1, False) for i, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int, kept boolean").repartition(3)


def by_id(frame: DataFrame) -> dict:
    return {row.doc_id: row for row in frame.collect()}
