"""Small made-up tables for the corpus tests, odd rows included."""

import random


def words(n, seed=0, vocabulary=400):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


def edited(text, every, mark="new"):
    """The words with every n-th one replaced."""
    return [f"{mark}{i}" if i % every == 0 else w for i, w in enumerate(text)]


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with columns whose names operators use themselves."""
    rows = [(i, t, None, sources[i] if sources else None, 1, f"row {i}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, component string")
