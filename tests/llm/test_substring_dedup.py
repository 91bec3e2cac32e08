from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from simcost.llm.count_min import CountMin
from simcost.llm.hashing import mix64
from simcost.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import (
    assert_columns_preserved,
    collect_row_counts,
    documents,
    id_order,
    build_edge_case_corpus,
    windows,
    with_conflicting_columns,
    words,
)


def expected_texts(records, width):
    first_doc_by_window = {}
    for doc_id, text in sorted(records, key=lambda record: id_order(record[0])):
        doc_words, removed = tuple(words(text)), set()
        for start, window in enumerate(windows(doc_words, width)):
            if first_doc_by_window.setdefault(window, doc_id) != doc_id:
                removed.update(range(start, start + width))
        yield doc_id, " ".join(
            w for n, w in enumerate(doc_words) if n not in removed
        ), len(doc_words), len(removed)


@pytest.mark.parametrize(
    ("width", "options"),
    [(13, {}), (13, {"block_bytes": 9000, "cells_per_key": 0.01}), (1, {})],
)
def test_dedup_matches_sequential_scan_in_id_order(spark, width, options):
    records = build_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, records), "n_words", "N_REMOVED")
    result = remove_repeated_windows(docs, width, **options).cache()
    expected = Counter(expected_texts(records, width))
    assert (
        collect_row_counts(result, "doc_id", "text", "n_words", "n_removed") == expected
    )
    assert_columns_preserved(result, docs)


def test_keep_layout_preserves_whitespace(spark):
    docs = documents(
        spark, [(1, " a b\nc  d"), (2, "x\n\na\tb c y\n"), (3, "b c d"), (4, " z")]
    )
    result = remove_repeated_windows(docs, 3, keep_layout=True)
    assert dict(collect_row_counts(result, "doc_id", "text").keys()) == {
        1: " a b\nc  d",
        2: "x\n\ny\n",
        3: "",
        4: " z",
    }


@pytest.mark.parametrize("records", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, records):
    result = remove_repeated_windows(documents(spark, records))
    assert list(collect_row_counts(result, "text", "n_words", "n_removed")) == [
        ("", 0, 0)
    ] * len(records)


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    sketch = CountMin(shards=1)
    parts = [
        mix64(np.arange(0, 30_000)),
        mix64(np.append(np.arange(29_000, 60_000), [59_999] * 300)),
    ]
    merged = pa.table(
        sketch.merge(
            pa.concat_tables(pa.table(sketch.sketch(n, p)) for n, p in enumerate(parts))
        )
    )
    first_mask, second_mask = (
        sketch.may_repeat(part, merged.slice(n, 1)) for n, part in enumerate(parts)
    )
    assert (
        first_mask[29_000:].all()
        and second_mask[:1000].all()
        and second_mask[-301:].all()
    )
    assert first_mask[:29_000].mean() < 0.02
