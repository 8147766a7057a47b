"""Small test corpora. All texts, insults and credentials here are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollcall.frames import create_local_dataframe

WORDS = [
    "".join(syllables)
    for syllables in product(["ba", "ke", "li", "mo", "nu", "pé", "ro", "ß"], repeat=3)
]
INSULTS = ["dolt", "nitwit", "oaf", "dunce"]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "key",
        "serial",
        "number",
        "count",
        "kept",
        "score",
        "label",
        "weight",
        "size",
        "rate",
        "draw",
    ),
    *(
        "copies",
        "digest",
        "fingerprint",
        "text_hash",
        "blob",
        "rules",
        "length",
        "start",
        "ids",
        "shard",
    ),
    *("_key_hash", "a.b"),
]


def prose(seed: int, words: int = 120) -> str:
    """Generate random sentences with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in sampled_words
    ).strip()


def insulting(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for _ in range(1 + words // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


LONG_TEXT = prose(0, 200_000)

# Edge cases as (doc_id, text, source) tuples.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "word", "é"),
    (5, "Two Words", "Z"),
    (6, "two words", "Z"),
    (7, "ÉCOLE İstanbul 日本語 😀 nul\x00 \x01 <|endoftext|> it's 1234", "😀"),
    (8, "éCOLE İstanbul 日本語 😀 nul\x00 \x01 <|endoftext|> it's 1234", "￮"),
    (9, LONG_TEXT, "a"),
    (10, prose(10), "b"),
    (10, prose(10), "b"),
    (11, prose(11), "b"),
    (11, prose(12), None),
    (None, prose(13), "b"),
    (None, prose(11), "b"),
    (-(2**63), "x" * 3000, ""),
    (2**63 - 1, "word", "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""

    def build_row(
        doc_id: int | None, text: str | None, source: str | None = "web"
    ) -> tuple:
        return (
            (doc_id, text, "en", source, len(text))
            if text
            else (doc_id, text, None, source, None)
        )

    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_dataframe(
        spark, [build_row(*row) for row in rows], schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component using naive set merging."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
