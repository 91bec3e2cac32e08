"""Queries running each corpus operator on the full `documents` table, hashing texts and tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.llm.bpe import ByteBpe, decode_documents, encode_documents
from simcost.llm.exact_dedup import exact_duplicate_groups
from simcost.llm.line_dedup import remove_duplicate_lines
from simcost.llm.near_dedup import NearDedupConfig, near_duplicate_groups
from simcost.llm.packing import pack_documents
from simcost.llm.quality import METRIC_COLUMNS, evaluate_quality
from simcost.llm.repeats import remove_repeats
from simcost.llm.substring_dedup import remove_repeated_windows
from simcost.llm.token_files import read_token_files, write_token_files
from simcost.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder, vocabulary_path
from simcost.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from simcost.session import get_shared_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. A fixed third of the documents is held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def packing_encoder() -> DocumentEncoder:
    return DocumentEncoder.from_file(vocabulary_path(WORD_VOCABULARY), end_id=1)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default (0.7) and per-language thresholds."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    return classify_toxicity(docs, training_labels(spark, data_dir)).select(
        *("doc_id", _is_held_out().alias("held_out"), "score"),
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        *("lang", "threshold", "rejected"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and summarize each document."""
    deduped_df = remove_repeats(
        read_table(spark, data_dir).select("doc_id", "text"), min_length=200
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 80% similarity of 4-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir), NearDedupConfig(shingle_words=4)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and summarize each document."""
    deduped_df = remove_repeated_windows(
        read_table(spark, data_dir).select("doc_id", "text"), width=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_duplicate_lines(read_table(spark, data_dir).select("doc_id", "text"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, then decode it."""
    vocabulary = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    encoded_df = encode_documents(read_table(spark, data_dir), vocabulary)
    return decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        _token_count(),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to binary token files (EOS token ID 2) and read them back."""
    encoder = DocumentEncoder.from_file(vocabulary_path(WORD_VOCABULARY), end_id=2)
    folder = get_shared_folder(spark).new_child("tokens", temporary=True)
    write_token_files(read_table(spark, data_dir), encoder, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", _token_count(), _token_crc()
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents (EOS token ID 1) into 2,048-token sequences, with one row per chunk."""
    return pack_documents(read_table(spark, data_dir), packing_encoder()).select(
        *("doc_id", "start", "length", _token_crc()),
        *("doc_tokens", "sequence_id", "offset", "padded_length"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    groups = exact_duplicate_groups(
        docs, lambda text: F.sha2(text, 256).alias("text_sha256")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes all rules."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _token_count() -> Column:
    return (
        (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )


def _token_crc() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")
