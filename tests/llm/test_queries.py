"""Tests for the built-in queries and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from simcost.definitions import definition
from simcost.llm import queries
from tests.llm.support import (
    assert_columns_preserved,
    collect_row_counts,
    documents,
    apply_random_edits,
    build_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.llm.test_repeats import expected_removals
from tests.llm.test_tokens import reference_token_ids
from tests.support import create_arrow_table, assert_matches_sql, data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sample(scale, table="documents"):
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pandas()


@pytest.fixture(scope="module")
def records():
    return list(
        sample("sf0.001")[["doc_id", "text"]].itertuples(index=False, name=None)
    )


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_suffix_array_dedup(spark, records):
    assert collect_row_counts(
        queries.suffix_array_dedup(spark, data_dir("sf0.001")), "*"
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes),
        )
        for doc_id, size, removed_spans, retained_bytes in expected_removals(
            records, 200
        )
    )


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "substring_dedup"])
def test_query_matches_sql_definition(spark, name):
    folder = data_dir("sf0.01")
    sql = f"WITH documents AS (FROM '{folder}/documents.parquet') FROM ({definition(name)})"
    assert assert_matches_sql(getattr(queries, name)(spark, folder), sql, folder) > 0


def test_token_query_digests_match_reference_tokenizer(spark, records):
    def pack_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    folder, texts = data_dir("sf0.001"), dict(records)
    for doc_id, *digests in queries.bpe_round_trip(spark, folder).collect():
        ids = reference_token_ids(texts[doc_id], queries.BYTE_VOCABULARY)
        assert digests == [
            len(ids),
            sha256(pack_ids(*ids)),
            sha256(texts[doc_id].encode()),
        ]

    expected_rows, offset = [], 0
    for doc_id, text in sorted(records):
        ids = (*reference_token_ids(text), 2)
        expected_rows.append((doc_id, offset, len(ids), zlib.crc32(pack_ids(*ids))))
        offset += len(ids)
    assert collect_row_counts(
        queries.token_file_round_trip(spark, folder), "*"
    ) == Counter(expected_rows)

    segments = queries.sequence_packing(spark, folder).collect()
    assert sum(segment.length for segment in segments) == offset
    for segment in segments:
        ids = (*reference_token_ids(texts[segment.doc_id]), 1)[
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(pack_ids(*ids))


def test_toxicity_is_accurate_on_held_out_documents(spark):
    scored = (
        queries.toxicity(spark, data_dir("sf0.1"))
        .toPandas()
        .merge(sample("sf0.1", "labels"))
    )
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scored.doc_id
    ]
    positive_rates = (
        scored[scored.held_out].groupby("toxic")[["predicted", "rejected"]].mean()
    )
    assert positive_rates.loc[0].max() < 0.02 and positive_rates.loc[1].min() > 0.88


def test_quality_rules_agree_with_labels(spark):
    evaluated = (
        queries.quality_rules(spark, data_dir("sf0.01"))
        .toPandas()
        .merge(sample("sf0.01", "labels"))
    )
    pass_rates = evaluated[~evaluated.base_failed].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def write_labeled_corpus(folder, records, labels):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, records), folder / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table("doc_id long, toxic int", labels), folder / "labels.parquet"
    )
    return str(folder)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    # The insult is a synthetic toxicity marker for this test.
    labeled_records = [
        (1000 + n, generate_text(n, 40) + " numpty" * (n % 2)) for n in range(100)
    ]
    base_text = generate_text("first", 300)
    shared_line = generate_text("line", 12)
    injected_texts = {
        1: f"{base_text}\n{shared_line}",
        2: f"{generate_text('a', 30)}\n{shared_line}!",
        3: apply_random_edits(base_text, 0, 1).replace(" ", "  "),
        4: f"{generate_text('b', 90)}\n\n{' '.join(words(base_text)[:60])} {generate_text('c', 90)}",
        5: None,
    }
    folder = write_labeled_corpus(
        tmp_path,
        [*injected_texts.items(), *labeled_records],
        [(i, i % 2) for i, _ in labeled_records],
    )
    docs = queries.read_table(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.dtypes == queries.read_table(spark, folder).dtypes

    expected = {
        1: injected_texts[1],
        2: generate_text("a", 30),
        4: f"{generate_text('b', 90)}\n\n{generate_text('c', 90)}",
        5: "",
    }
    expected |= dict(labeled_records[::2])
    assert set(collect_row_counts(docs, "doc_id", "text", "n_chars")) == {
        (i, t, len(t)) for i, t in expected.items()
    }
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs, folder).collect()
    } == set(expected)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_columns(spark, tmp_path, name):
    docs = with_conflicting_columns(
        documents(spark, build_edge_case_corpus()), "score", "n_removed", "kept"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_labeled_corpus(tmp_path, [], [])
    ).cache()
    assert result.dtypes == docs.dtypes and not result.isEmpty()
    assert_columns_preserved(result, docs)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_labeled_corpus(tmp_path, [], [])).collect()
        == []
    )
