"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewright.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block to row size digest copy doc score matches spans host rule piece length".split()

Docs = Sequence[tuple[int | None, str | None]]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that must not affect results."""
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Docs) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_corpus_with_duplicates(seed: int) -> Docs:
    """Generate exact and near duplicates, shared passages, periodic texts and edge-case rows."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(3, 150)) for _ in range(12)]
    texts = [
        rng.choice(" \n\t").join(
            (
                apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))
                if rng.random() < 0.7
                else random_text(rng, rng.randint(1, 60))
            )
            for _ in range(rng.randint(1, 3))
        )
        for _ in range(120)
    ]
    texts += [random_text(rng, rng.randint(1, 80), "ab") for _ in range(10)]
    texts += [" ".join(rng.choices("xy", k=rng.randint(1, 200))) for _ in range(10)]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "one two",
        "\0",
        "\0\0",
    ]
    texts += ["z" * 399, "q" * 400, "w" * 401, "ab" * 700, "é😀" * 300, "la " * 500]
    texts += [f"{'k' * 5000}{suffix} {passages[0]}" for suffix in "ab"]
    texts += [
        f"{random_text(rng, 12_000)} {passages[1]} {random_text(rng, 50)} {passages[1]}",
        "m" * 70_000,
    ]
    rng.shuffle(texts)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    duplicate_text = random_text(rng, 90)
    return [
        *rows,
        *[(2**62, duplicate_text), (2**62, duplicate_text), (2**62, passages[2])],
        *[(None, passages[3]), (None, random_text(rng, 30)), (None, None)],
    ]
