"""Score and filter toxic documents with a convolutional classifier.

The model is trained on a bounded sample of the labelled documents, with text as its only input.
It then scores each full text without a shuffle. The rejection threshold is calibrated per language
on all labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simcost.llm.corpus import (
    checkpoint,
    column,
    columns_except,
    doc_id,
    prepare_workers,
    spread,
    valid_utf8_text,
)
from simcost.llm.ragged import ROW_BYTES, Ragged, concatenate
from simcost.llm.text_cnn import TextCnn, TrainingConfig, train, word_hashes
from simcost.operators.skew import broadcast_if_small

DEFAULT_THRESHOLD = 0.7
SAMPLE_BYTES = 16 << 20

_SCORE_BYTES = 1 << 20
_THRESHOLD_STEPS = 100


def join_document_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join `docs` with `labels` (`doc_id`, `toxic`) and return `text`, `lang` and `toxic`.

    Null labels and ids are ignored. A document with conflicting labels counts as toxic.
    """
    toxic = F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    deduped_labels = checkpoint(labels.groupBy(doc_id()).agg(toxic).dropna())
    texts = spread(docs).select(doc_id(), "text", "lang")
    return texts.join(broadcast_if_small(deduped_labels), "doc_id").select(
        valid_utf8_text(), "lang", "toxic"
    )


def sample_training_data(
    labelled_docs: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> pa.Table:
    """Sample full texts by hash, up to `sample_bytes` in total, with half the budget per label.

    Texts are deduplicated so that a heavily repeated text cannot dominate the sample.
    """
    size = F.octet_length("text") + ROW_BYTES
    label_budget = sample_bytes // 2
    # Hash buckets are log-scaled, so a few thousand give a fine cutoff at any corpus size.
    bucket = F.floor(64 * F.log2(F.shiftrightunsigned(F.xxhash64("text"), 2) + 1))
    candidates = labelled_docs.where(size <= label_budget).withColumn("lot", bucket)
    cumulative_bytes = F.sum(F.sum("size")).over(
        Window.partitionBy("toxic").orderBy("lot")
    )
    bucket_cutoffs = (
        candidates.select("toxic", "lot", F.xxhash64("text"), size.alias("size"))
        .distinct()
        .groupBy("toxic", "lot")
        .agg(cumulative_bytes.alias("filled"))
        .where(F.col("filled") <= label_budget)
        .groupBy("toxic")
        .agg(F.max("lot"))
        .collect()
    )
    in_sample = F.lit(False)
    for label, max_bucket in bucket_cutoffs:
        in_sample |= (F.col("toxic") == label) & (F.col("lot") <= max_bucket)
    sample = (
        candidates.where(in_sample)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
    )
    return sample.sort_by("text")


def fit_classifier(
    labelled_docs: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> TextCnn:
    """Train the classifier on a sample of the output of `join_document_labels`."""
    sample = sample_training_data(labelled_docs, sample_bytes)
    batches = Ragged.from_binary(sample["text"]).parts(_SCORE_BYTES)
    words = concatenate((word_hashes(batch.to_text()) for batch in batches), np.uint64)
    return train(words, sample["toxic"].to_numpy(), config)


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a `score` column (0 to 1) based only on the text. Null texts are scored as empty."""
    prepare_workers(docs.sparkSession)
    # Safe to broadcast: the model size depends on `TrainingConfig`, not on the data.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = Ragged.from_binary(texts).parts(_SCORE_BYTES)
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.score(b.to_text()) for b in batches)]
            )
        )

    # Prevent Spark from inlining the UDF into a downstream filter and scoring every text twice.
    score_udf = score.asNondeterministic()
    return docs.select(
        *columns_except(docs, ["score"]), score_udf(valid_utf8_text()).alias("score")
    )


def calibrate_thresholds(scored_docs: DataFrame, min_examples: int = 20) -> DataFrame:
    """Return the `threshold` that minimizes misclassifications for each `lang`, including null.

    Thresholds are searched in steps of 0.01, with ties broken by distance to the default.
    Languages with fewer than `min_examples` rows of either label are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS)
    counts = scored_docs.groupBy("lang", "toxic", score_bin.alias("step")).count()
    is_rejected = F.col("step") >= F.col("cut")
    is_toxic = F.col("toxic") == 1
    threshold = (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    best = F.min(F.struct("errors", F.abs(threshold - DEFAULT_THRESHOLD), threshold))
    return (
        counts.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(F.when(is_rejected != is_toxic, F.col("count")).otherwise(0)).alias(
                "errors"
            ),
            F.sum(F.when(is_toxic, F.col("count"))).alias("toxic_rows"),
            F.sum(F.when(~is_toxic, F.col("count"))).alias("clean_rows"),
        )
        .where(
            (F.col("toxic_rows") >= min_examples)
            & (F.col("clean_rows") >= min_examples)
        )
        .groupBy("lang")
        .agg(best["threshold"].alias("threshold"))
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Train on `labels`, then add `score`, the per-language `threshold` and `rejected` to `docs`.

    `docs` must have a `lang` column. Duplicate rows get the same result, and a score equal to the
    threshold is rejected. With no toxic labels, all texts get the same score and none is rejected.
    """
    labelled_docs = join_document_labels(docs, labels)
    model = fit_classifier(labelled_docs, sample_bytes)
    thresholds = checkpoint(calibrate_thresholds(score_documents(labelled_docs, model)))
    scored_docs = score_documents(spread(docs).drop("threshold", "rejected"), model)
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return (
        scored_docs.select(F.struct(*map(column, scored_docs.columns)).alias("doc"))
        .join(broadcast_if_small(thresholds), F.expr("doc.lang <=> lang"), "left")
        .select("doc.*", threshold.alias("threshold"))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )
