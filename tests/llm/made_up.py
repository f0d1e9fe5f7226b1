"""Synthetic test documents and reference implementations used to check the operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' own columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "row",
    "draw",
    "part",
    "content",
    "count",
    "verdict",
    "keep_id",
    "kept",
    "a.b",
    "x`y",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "é ü 世界 🙂",
    "a\x00b \x1c c",
    "\n\nlead and trail \n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def frame(
    spark: SparkSession,
    texts: dict[int, str | None] | list[tuple],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text dict or partial rows, adding columns with conflicting names."""
    rows = texts.items() if isinstance(texts, dict) else texts
    docs_df = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)
    return docs_df.select(
        "*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), "an id has several rows"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def generate_overlapping_texts(
    seed: int, count: int = 60, vocab_size: int = 30
) -> dict[int, str | None]:
    """Generate texts that mix random words, shared passages and repeating patterns, keyed by random ids."""
    rng = random.Random(seed)
    vocabulary = [f"{'wéz'[i % 3]}{i}" for i in range(vocab_size)]
    texts: list[list[str]] = []
    for _ in range(count):
        text: list[str] = []
        for _ in range(rng.randint(1, 4)):
            draw = rng.random()
            if draw < 0.45 and texts:
                source = rng.choice(texts)
                start = rng.randrange(len(source))
                text += source[start : start + rng.randint(1, 90)]
            elif draw < 0.55:
                text += rng.choices(vocabulary, k=rng.randint(1, 3)) * rng.randint(
                    1, 50
                )
            else:
                text += rng.choices(vocabulary, k=rng.randint(1, 70))
        texts.append(text)
    joined = [" ".join(text).replace(" w3 ", "\n w3\t") for text in texts]
    joined += [joined[0], joined[0], *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-50, 10**12), len(joined)), joined))
