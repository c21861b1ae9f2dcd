"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hexleaf.operators.joins import BROADCAST_LIMIT_CONFIG_KEY
from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score label size shard slot digest words seed position signature anchor kept start length ids names kind
    value doc row_id text_hash replacements draw terms rank offset payload original dimensions""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "123 456",
    "🙂 ́",
    "東京 タワー",
    "\0",
    "a" * 300_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo di pa zu be"
) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text: str, *positions: int, mark: str = "new") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents(
    spark: SparkSession, texts: Iterable, *extra_rows: tuple
) -> DataFrame:
    """Build a multi-partition DataFrame with conflicting columns from texts (IDs from 0) and extra (doc_id, text) rows."""
    return with_conflicting_columns(
        make_df(
            spark, "doc_id bigint, text string", [*enumerate(texts), *extra_rows]
        ).repartition(3)
    )


@contextmanager
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable broadcast joins so queries are planned as if every join input were large."""
    settings = {
        BROADCAST_LIMIT_CONFIG_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
