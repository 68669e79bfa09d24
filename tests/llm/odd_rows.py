"""Rows that every operator must take: nulls, empty and long texts, repeated rows, and
columns whose names clash with those the operators use inside."""

import random

WORDS = "the of and river stone light water under over small green house walks sings Über große naïve 東京 café".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def documents(spark, texts):
    """(doc_id, text) with further columns named like the operators' own."""
    rows = [(i, t, None, 1.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, size double, key string")


ODD_TEXTS = [None, "", " \n\t ", "a", "a", sentence(1, 9000), "...", "🙂" * 5, None]
