"""Small document tables made up for the tests."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, sources=("web", "books", None)):
    """One row per text, numbered from 0; ``texts`` may hold None."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "one", "a  b\t c d \n e", "né  à la  fin", "x" * 5000,
            "same text here", "same text here", prose(1, 60), prose(1, 60), prose(2, 20_000), "it's  <|endoftext|> ok"]


def save(spark, root, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)
