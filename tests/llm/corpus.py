"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row spans start end line digest root size copies weight place fingerprint kept labels score "
    "text_hash doc_key hit_words n_words section payload key a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "İ ß ÉÀ 🌱 x y\x00z \x1f",
    "\n\na\n\n",
]


def random_text(seed: object, num_words: int) -> str:
    """Generate random words, varied enough that no sequence repeats by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éß", k=6)) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split(" ")
    for position in positions:
        words[position] = random_text(f"{positions}{position}", 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those the operators use."""
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id bigint, text string{extra_schema}")
    )


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that the result has the input's columns and the conflicting ones are unchanged."""
    assert result_df.columns == docs_df.columns
    actual = (
        result_df.select([f"`{name}`" for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    assert actual == [tuple(f"own {name}" for name in CONFLICTING_COLUMNS)]


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only; return an empty string for null."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_whitespace(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
