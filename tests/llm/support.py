"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.session import create_small_dataframe

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row key hash word bits page digest node size unit place copies score label draw weight start _salt a.b c`d"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces\n\nand\tmore  ",
    "Ünï côdé 漢字 🏍️ é  wide  blank 　\x00 ▁marker \x1c \x85 end",
    "it's <|endoftext|> <s> 1234 don't 're",
    "y" * 70_000,
    generate_text(99, 60_000),
]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_small_dataframe(spark, list(rows), schema).repartition(3)
    return df.select("*", *(F.lit("other").alias(name) for name in CLASHING_NAMES))


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, a pair of exact duplicates, and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "said twice"),
        (50, "said twice"),
        (None, "has no id"),
    ]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def sorted_tuples(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)
