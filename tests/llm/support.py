"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One two three \x1c\x85 four",
    "灯😀 é é ß İ J̌ ΟΔΟΣ.",
    "it's I'LL we've 'd x.'s  \n\n  42,5 <|endoftext|> A<|startoftext|>B <|ENDOFTEXT|>",
    "\x00\x00 \x00",
]

# Columns that share names with the operators' internal columns but have different types.
CONFLICTING_COLUMNS = {
    "block": "map('a', 1)",
    "others": "array(1, NULL)",
    "doc": "timestamp'2020-01-02 03:04:05'",
    "row_key": "NULL",
    "node": "named_struct('a', 1.5)",
    "rest": "'x'",
    "original": "1",
    "count": "2",
    "a.b`c": "true",
}


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_df(
        spark, "doc_id long, text string, lang string", records
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    extra_columns = {**CONFLICTING_COLUMNS, **dict.fromkeys(output_columns, "'stale'")}
    return docs.select(
        "*", *(F.expr(value).alias(name) for name, value in extra_columns.items())
    )


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    expected = docs.first()
    for row in result.collect():
        assert [row[name] for name in CONFLICTING_COLUMNS] == [
            expected[name] for name in CONFLICTING_COLUMNS
        ]


def generate_text(seed: Hashable, num_words: int) -> str:
    rng = random.Random(repr(seed))
    syllables = ["ta", "ro", "mi", "sen", "ul", "ké", "bra", "on", "di", "vu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: Hashable, num_edits: int) -> str:
    tokens = text.split(" ")
    rng = random.Random(repr(seed))
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def build_edge_case_corpus() -> list[tuple]:
    """Build a corpus of deduplication edge cases.

    Covers exact and near duplicates, shared passages, periodic and long texts, null ids and
    duplicate rows.
    """
    base = generate_text("base", 150)
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        base.upper().replace(" ", "\n "),
        *(apply_random_edits(base, n, 1 + n % 5) for n in range(25)),
        *(
            f"{generate_text(n, 3 * n)}\n{passage}\n{generate_text(-n, n)}"
            for n in range(25)
        ),
        *(generate_text(("clean", n), 80) for n in range(10)),
        f"{generate_text('twice', 50)} and {generate_text('twice', 50)}",
        *(
            "a" * 199,
            "b" * 200,
            "c" * 201,
            "灯x" * 400,
            "go " * 300,
            "\x00" * 230 + "z",
        ),
        f"{generate_text('long', 30_000)} {passage}",
    ]
    ids = random.Random(0).sample(range(-50, 10**4), len(texts))
    duplicate_row = (2**63 - 2, generate_text("repeated", 70))
    return [
        *zip(ids, texts),
        *[duplicate_row] * 2,
        (duplicate_row[0], generate_text("same id", 70)),
        (None, base),
        (None, generate_text("nameless", 70)),
        (None, None),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def shingle_set(items: Sequence, width: int) -> frozenset:
    return frozenset(windows(items, width) or ([items] if items else []))


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_by_similarity(
    shingle_sets: Sequence[frozenset], threshold_pct: int = 80
) -> list[int]:
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = (
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return find_connected_components(len(shingle_sets), edges)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def unpacked(token_ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(token_ids, "<u4").tolist())
