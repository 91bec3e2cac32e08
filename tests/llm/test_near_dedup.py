from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from simcost.llm.components import LINKS, connected_components
from simcost.llm.hashing import mix64
from simcost.llm.linking import cluster_similar_texts
from simcost.llm.minhash import SetSketch
from simcost.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from simcost.llm.overlap import intersection_sizes
from simcost.llm.ragged import Ragged
from tests.llm.support import (
    assert_columns_preserved,
    collect_row_counts,
    find_connected_components,
    documents,
    apply_random_edits,
    id_order,
    build_edge_case_corpus,
    generate_text,
    shingle_set,
    cluster_by_similarity,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def word_shingles(text, width=4):
    return shingle_set(tuple(words((text or "").encode().lower().decode())), width)


def expected_groups(records):
    shingle_sets = [word_shingles(text) for _, text in records]
    labels = cluster_by_similarity(shingle_sets)
    for (doc_id, _), shingles, label in zip(records, shingle_sets, labels):
        component_id = min(
            (r[0] for r, other_label in zip(records, labels) if other_label == label),
            key=id_order,
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def test_groups_match_pairwise_comparison(spark):
    boundary_records = [
        (-61, "a b c d e f g h"),
        (-62, "A b c d e f g"),
        (-63, "a b c d e f"),
    ]
    records = build_edge_case_corpus() + boundary_records
    docs = with_conflicting_columns(documents(spark, records), "kept", "digest")
    result = near_duplicate_groups(docs, NearDedupConfig(shingle_words=4))
    actual = collect_row_counts(result, "doc_id", "n_shingles", "component_id", "kept")
    assert actual == Counter(expected_groups(records))
    assert (-61, 5, -62, False) in actual and (-63, 3, -63, True) in actual


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    records = [
        (2, text),
        (2, text),
        (3, apply_random_edits(text, 1, 1)),
        (4, None),
        (5, ""),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(spark, records), "kept", "copy")
    result = drop_near_duplicates(docs).cache()
    assert collect_row_counts(result, "doc_id", "text") == Counter(
        [(2, text), *records[3:]]
    )
    assert result.columns == docs.columns
    assert_columns_preserved(result, docs)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("tile_bytes", [1 << 20, 3000])
def test_finds_all_clusters_in_single_skewed_bucket(spark, tile_bytes):
    edit_chain = [generate_text("chain", 100)]
    for step in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    shared_prefix_texts = [
        f"{generate_text('quote', 60)} {generate_text(n, n)}" for n in range(30)
    ]
    texts = [
        generate_text("stranger", 50),
        *edit_chain,
        *shared_prefix_texts,
        *(apply_random_edits(generate_text(0, 90), n, 2) for n in range(30)),
    ]
    nodes = create_df(spark, "node long, text string", enumerate(texts))
    similarity = NearDedupConfig(shingle_words=4).similarity
    result = cluster_similar_texts(
        nodes.selectExpr("0L AS bucket", "node"), nodes, similarity, None, tile_bytes
    )
    labels = cluster_by_similarity([word_shingles(text) for text in texts])
    assert dict(result.collect()) == {
        n: label for n, label in enumerate(labels) if n != label
    }


def test_union_find_converges_when_edges_exceed_per_task_limit(spark):
    path = random.Random(1).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((249, n) for n in range(150, 249)),
        (250, 250),
        (251, 252),
    ]
    random.Random(2).shuffle(edges)
    result = connected_components(
        create_df(spark, LINKS, edges).repartition(6), links_per_task=20
    )
    assert dict(result.collect()) == {
        n: c for n, c in enumerate(find_connected_components(253, edges)) if n != c
    }


@pytest.mark.parametrize("count", [5, 300])
def test_intersection_sizes_are_exact(count):
    rng = random.Random(count)
    sets = [
        {*rng.sample(range(30), 10), *rng.sample(range(30, 2000), 20)}
        for _ in range(count)
    ]
    hashed_sets = Ragged.from_lengths(
        mix64(np.array([v for s in sets for v in s])), np.full(count, 30)
    )
    for row in hashed_sets:
        row.sort()
    num_leading_rows = count // 2
    expected = np.triu([[len(a & b) for b in sets] for a in sets[:num_leading_rows]], 1)
    assert np.array_equal(intersection_sizes(hashed_sets, num_leading_rows), expected)


def test_sketches_merge_and_estimate_cardinality_and_jaccard():
    sketch = SetSketch(1000)

    def sketch_range(start, stop):
        return sketch.registers(
            Ragged(mix64(np.arange(start, stop)), np.array([0, stop - start]))
        )

    left = sketch_range(0, 9000)
    right = sketch_range(2000, 10_000)
    assert np.array_equal(sketch.merge(left, right), sketch_range(0, 10_000))
    assert np.array_equal(sketch.merge(left, sketch_range(0, 0)), left)
    assert sketch.cardinality(left) == pytest.approx(9000, rel=0.1)
    estimate = sketch.jaccard(left, right, np.array([9000]), np.array([8000]))
    assert estimate == pytest.approx(0.7, abs=0.04)
