"""Test helpers for small synthetic text corpora."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from cupel.operators.frames import local_frame

SYLLABLES = "ka lo mi ne su ta ri po ve du ba che fi go hu ja wy xe zo qua".split()

# Names that could collide with the operators' internal columns, plus one that requires quoting.
COLLIDING_COLUMNS = "row key draw tie stratum bucket count place node total verdict lines kept Rank a.b".split()


def generate_text(
    seed: Hashable, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, by: str = "changed") -> str:
    return " ".join(
        f"{by}{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return local_frame(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in COLLIDING_COLUMNS),
        create_map(lit(1), lit(2)).alias("map"),
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {
        (*(row[name] for name in COLLIDING_COLUMNS), row["map"][1]) for row in rows
    } == {(*COLLIDING_COLUMNS, 2)}


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
