"""Synthetic text data and helpers for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainspark.session import create_local_dataframe

CLASHING_NAMES = (
    "bands bucket count digest gone group_id ids kept language lane length line lines node offset "
    "piece rank repeat row run secrets sequence_id toxicity version words"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = generate_text(99, 60_000, 50_000)
EDGE_CASE_ROWS = [
    (1, "plain words in a row of seven", "en"),
    (1, "plain words in a row of seven", "en"),
    (2, None, "en"),
    (3, "", None),
    (4, " \n\t\n", "de"),
    (5, LONG_TEXT, "en"),
    (6, f"{LONG_TEXT} more", None),
    (-(2**63), "Grüße, 雨 ☔ <|endoftext|> ▁ \x00", "de"),
    (None, "plain words in a row of seven", "en"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns({name: lit(name) for name in names})


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
