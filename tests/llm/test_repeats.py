from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simcost.llm.ragged import Ragged, concat_ranges
from simcost.llm.repeats import maximal_repeats, remove_repeats
from simcost.llm.segments import Segmenter
from simcost.llm.suffix_array import find_repeats
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    build_edge_case_corpus,
    generate_text,
    windows,
    with_conflicting_columns,
)

short_byte_strings = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes)


def expected_removals(records, width):
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(window for text in texts for window in windows(text, width))
    for (doc_id, _), text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(windows(text, width)):
            if counts[window] > 1:
                removal_mask[start : start + width] = b"\x01" * width
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, len(text), tuple((run[0], len(run)) for run in runs), kept_bytes


@pytest.mark.parametrize(
    ("width", "options"),
    [(200, {}), (200, {"block_bytes": 9000, "bucket_segments": (3, 3)}), (9, {})],
)
def test_remove_repeats_matches_brute_force(spark, width, options):
    records = build_edge_case_corpus()
    docs = with_conflicting_columns(documents(spark, records), "n_bytes", "removed")
    result = remove_repeats(docs, width, **options).cache()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), r.kept_bytes)
        for r in result.collect()
    ]
    assert Counter(actual) == Counter(expected_removals(records, width))
    assert_columns_preserved(result, docs)


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_all_occurrences_share_one_repeat_id(spark):
    passage = (
        generate_text("shared", 60)
        .encode()[:200]
        .decode(errors="ignore")
        .ljust(200, "_")
    )
    passage = passage.encode()[:200].decode()
    records = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2{passage}"),
        (3, passage),
        (4, "other"),
    ]
    occurrences = (
        maximal_repeats(documents(spark, records), 200).where("length = 200").collect()
    )
    assert len({row.repeat_id for row in occurrences}) == 1
    assert sorted((row.doc_id, row.start) for row in occurrences) == [
        (1, 1),
        (2, 2),
        (2, 203),
        (3, 0),
    ]


@settings(deadline=None)
@given(
    st.lists(
        short_byte_strings.filter(lambda text: len(text) >= 3), min_size=1, max_size=4
    )
)
def test_find_repeats_returns_exactly_the_maximal_repeats(texts):
    strings = Ragged.from_binary(pa.array(texts))
    contexts = defaultdict(list)
    for base, text in zip(strings.starts.tolist(), texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                before, after = text[max(start - 1, 0) : start], text[end : end + 1]
                contexts[text[start:end]].append(
                    (base + start, before or base, after or base)
                )
    expected = [
        (len(repeat), [position for position, _, _ in matches])
        for repeat, matches in contexts.items()
        if len({before for _, before, _ in matches}) > 1
        and len({after for _, _, after in matches}) > 1
    ]
    actual = [
        (length, sorted(positions.tolist()))
        for repeats in find_repeats(
            strings, concat_ranges(strings.starts, strings.lengths - 2), 3
        )
        for length, positions in zip(repeats.lengths.tolist(), repeats.occurrences)
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None)
@given(st.lists(short_byte_strings, max_size=5), st.integers(1, 6))
def test_segments_cover_each_window_once_and_colocate_duplicates(texts, max_windows):
    strings = Ragged.from_binary(pa.array(texts, pa.binary()))
    segments = Segmenter(6, max_windows).cut(strings)
    segment_windows = [windows(text, 6) for text in segments.spell(strings).to_pylist()]
    assert [w for part in segment_windows for w in part] == [
        w for text in texts for w in windows(text, 6)
    ]
    window_buckets = {
        (w, bucket)
        for part, bucket in zip(segment_windows, segments.buckets)
        for w in part
    }
    assert len(window_buckets) == len(dict(window_buckets))
    assert all(len(part) <= max_windows for part in segment_windows)
    assert np.all(
        segments.periodic[[len(set(part)) < len(part) for part in segment_windows]]
    )
