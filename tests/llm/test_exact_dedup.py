from __future__ import annotations

from collections import Counter

import pytest

from simcost.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import (
    assert_columns_preserved,
    collect_row_counts,
    documents,
    id_order,
    build_edge_case_corpus,
    with_conflicting_columns,
    words,
)


def expected_groups(records):
    for doc_id, text in records:
        group = [r for r in records if "".join(words(r[1])) == "".join(words(text))]
        keep_id, longest_text = min(
            group, key=lambda r: (-len(r[1] or ""), id_order(r[0]))
        )
        yield doc_id, keep_id, len(group), (doc_id, len(text or "")) == (
            keep_id,
            len(longest_text or ""),
        )


@pytest.mark.parametrize("first_digit_bytes", [1, 128])
def test_groups_match_full_text_comparison(spark, first_digit_bytes):
    boundary_texts = [
        "x" * n + suffix
        for n in (32, 33, 128, 4224, 9000)
        for suffix in ("", " ", "y", "z")
    ]
    records = [*build_edge_case_corpus(), *enumerate(boundary_texts, 20_000)]
    docs = with_conflicting_columns(documents(spark, records), "kept", "group", "digit")
    result = exact_duplicate_groups(docs, first_digit_bytes=first_digit_bytes)
    assert collect_row_counts(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(expected_groups(records))
    assert_columns_preserved(result, docs)


def test_dedup_keeps_single_longest_text_per_group(spark):
    docs = documents(
        spark, [(1, "ab"), (2, "a b"), (2, "a b"), (3, "a\nb"), (4, None), (5, "")]
    )
    assert collect_row_counts(drop_exact_duplicates(docs), "doc_id", "text") == Counter(
        [(2, "a b"), (4, None)]
    )


def test_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
