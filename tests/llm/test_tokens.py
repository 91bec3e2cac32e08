"""Test encoding, token files and packing against full-text encoding by the `tokenizers` library."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from simcost.llm import stream_vbyte
from simcost.llm.bpe import ByteBpe, decode_documents, encode_documents
from simcost.llm.differencing import partition_into_windows, partition
from simcost.llm.packing import assemble_sequences, pack_documents
from simcost.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from simcost.llm.ragged import Ragged
from simcost.llm.token_files import read_token_files, write_token_files
from simcost.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    id_order,
    build_edge_case_corpus,
    unpacked,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　aAJISeéÉßΣ'.,!*<|1٣²灯😀̸̌̇՘",
    *(
        "'s",
        "'LL",
        "the",
        " of",
        "aaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ),
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@cache
def library(name):
    return Tokenizer.from_file(vocabulary_path(name))


@cache
def byte_bpe():
    return ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))


@cache
def encoder(name=WORD_VOCABULARY):
    return DocumentEncoder.from_file(vocabulary_path(name), end_id=2)


def reference_token_ids(text, name=WORD_VOCABULARY):
    return tuple(library(name).encode(text or "", add_special_tokens=False).ids)


@settings(deadline=None, max_examples=400)
@given(edge_case_texts)
def test_byte_bpe_matches_reference_tokenizer(texts):
    ids = byte_bpe().encode(Ragged.from_binary(pa.array(texts, pa.string())))
    assert [tuple(row) for row in ids] == [
        reference_token_ids(text, BYTE_VOCABULARY) for text in texts
    ]
    assert byte_bpe().decode(ids).to_pylist() == texts


@settings(deadline=None, max_examples=400)
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = encoder().encode(pa.array(texts, pa.string()))
    assert [tuple(row) for row in ids] == [
        (*reference_token_ids(text), 2) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    ids = encoder(BYTE_VOCABULARY).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert [tuple(row[:-1]) for row in ids] == [
        reference_token_ids(t, BYTE_VOCABULARY) for t in EDGE_CASE_TEXTS[1:]
    ]
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(vocabulary_path(WORD_VOCABULARY))


def test_decoding_arbitrary_ids_matches_reference_tokenizer():
    ids = np.append(
        np.random.default_rng(0).integers(0, 400, 3000), [50256, 10**6]
    ).astype(TOKEN_DTYPE)
    (text,) = byte_bpe().decode(Ragged(ids, np.array([0, len(ids)]))).to_pylist()
    assert text == library(BYTE_VOCABULARY).decode(
        ids.tolist(), skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "records", [[], [*build_edge_case_corpus(), (7, "a" * 100_001)]]
)
def test_document_encoding_round_trip(spark, records):
    docs = with_conflicting_columns(documents(spark, records), "token_ids")
    result = decode_documents(encode_documents(docs, byte_bpe()), byte_bpe()).collect()
    assert Counter(
        (row.doc_id, unpacked(row.token_ids), row.text) for row in result
    ) == Counter(
        (doc_id, reference_token_ids(text, BYTE_VOCABULARY), text or "")
        for doc_id, text in records
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_stream_vbyte_encoding_is_lossless_and_minimal(values):
    control, data = stream_vbyte.encode(np.array(values, TOKEN_DTYPE))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert data == b"".join(
        v.to_bytes(max(-(-v.bit_length() // 8), 1), "little") for v in values
    )


@pytest.mark.parametrize("records", [[], build_edge_case_corpus()])
def test_token_files_store_all_documents_in_id_order(spark, tmp_path, records):
    docs = with_conflicting_columns(documents(spark, records), "position")
    output_dir = f"{tmp_path}/a b"
    write_token_files(docs, encoder(), output_dir, file_text_bytes=10_000)
    stored = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = [(doc_id, (*reference_token_ids(text), 2)) for doc_id, text in records]
    assert Counter((row.doc_id, unpacked(row.token_ids)) for row in stored) == Counter(
        expected
    )
    assert [row.doc_id for row in stored] == sorted(
        (i for i, _ in records), key=id_order
    )
    lengths = (len(unpacked(row.token_ids)) for row in stored)
    assert [row.start for row in stored] == list(accumulate(lengths, initial=0))[:-1]
    counts = Counter(token for _, ids in expected for token in ids)
    ranks = spark.read.parquet(f"{output_dir}/ranks").orderBy("rank").collect()
    assert [row.token_id for row in ranks] == sorted(
        counts, key=lambda t: (-counts[t], t)
    )


def test_token_files_reject_overwrite_and_detect_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "some words")])
    write_token_files(docs, encoder(), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, encoder(), str(tmp_path))
    (file,) = tmp_path.glob("data/*.svb")
    # Simulate an orphaned file from a failed task attempt, then a corrupt data file.
    file.with_name("abandoned.svb").write_bytes(b"half a file")
    assert read_token_files(spark, str(tmp_path)).count() == 1
    file.write_bytes(file.read_bytes()[:-1] + b"\x7f")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("records", "capacity"),
    [([], 8), (build_edge_case_corpus(), 2048), (build_edge_case_corpus(), 100)],
)
def test_every_token_is_packed_exactly_once(spark, records, capacity):
    docs = with_conflicting_columns(documents(spark, records), "task", "start")
    packed = pack_documents(docs, encoder(), capacity).cache()
    chunks = packed.orderBy("sequence_id", "offset").collect()
    encoded_docs = [
        (doc_id, (*reference_token_ids(text), 2)) for doc_id, text in records
    ]
    assert Counter(
        (c.doc_id, c.start, c.doc_tokens, unpacked(c.token_ids)) for c in chunks
    ) == Counter(
        (doc_id, start, len(ids), ids[start : start + capacity])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), capacity)
    )

    sequences = defaultdict(tuple)
    for chunk in chunks:
        assert chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += unpacked(chunk.token_ids)
    for row in assemble_sequences(packed, pad_id=7).collect():
        ids = sequences.pop(row.sequence_id)
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        assert len(ids) <= capacity and unpacked(row.token_ids) == ids + (7,) * padding
    assert not sequences


def test_differencing_on_the_textbook_example():
    assert sorted(total for total, _ in partition([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(total for total, _ in partition([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    assert len(partition_into_windows([8, 7, 6, 5, 4], 15)) == 3


def test_packing_efficiency_is_high_for_hard_to_pack_lengths(spark):
    sizes = random.Random(0).choices(range(1, 1200), k=1000)
    docs = documents(
        spark, [(n, "a " * (size - 1)) for n, size in enumerate(sizes)]
    ).coalesce(1)
    sequence_lengths = [
        n
        for _, n in pack_documents(docs, encoder())
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert sum(sequence_lengths) == sum(sizes) and max(sequence_lengths) <= 2048
    assert sum(sizes) > 0.98 * 2048 * len(sequence_lengths)
