"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input columns.
Documents left with no words by deduplication are dropped; those that were already empty are kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.llm.corpus import checkpoint_result, column
from simcost.llm.line_dedup import remove_duplicate_lines
from simcost.llm.near_dedup import drop_near_duplicates
from simcost.llm.packing import pack_documents
from simcost.llm.queries import packing_encoder, read_table, training_labels
from simcost.llm.substring_dedup import remove_repeated_windows
from simcost.llm.toxicity import classify_toxicity
from simcost.llm.words import WORD_PATTERN


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other."""
    classified = classify_toxicity(
        _carried(docs, "lang"), training_labels(spark, sf_dir)
    )
    return _restore_columns(classified.where("NOT rejected"), docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Duplicate rows count as one document."""
    return _with_cleaned_text(remove_duplicate_lines(_carried(docs)), docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that also occur in a document with a smaller ID."""
    return _with_cleaned_text(
        remove_repeated_windows(_carried(docs), keep_layout=True), docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows as segments of 2,048-token sequences; empty text yields only the EOS token."""
    return pack_documents(docs, packing_encoder()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table, checkpointing to Parquet after each."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _carried(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest all columns except `text` in the `original` struct so a stage cannot overwrite them."""
    passthrough_cols = (column(name) for name in docs.columns if name != "text")
    return docs.select(
        "doc_id", "text", *required_cols, F.struct(*passthrough_cols).alias("original")
    )


def _restore_columns(
    df: DataFrame, source_df: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {"text": F.col("text"), **overrides}
    return df.select(
        [
            columns.get(name, F.col("original")[name]).alias(name)
            for name in source_df.columns
        ]
    )


def _with_cleaned_text(cleaned: DataFrame, source_df: DataFrame) -> DataFrame:
    filtered = cleaned.where(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _restore_columns(filtered, source_df, n_chars=F.length("text").cast("long"))
