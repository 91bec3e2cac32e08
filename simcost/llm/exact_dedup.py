"""Exact deduplication using most-significant-digit (MSD) radix partitioning of the text.

All documents start in one group. Each pass splits every group by the next bytes of text (a radix
digit). A document is resolved once it is the only one in its group or the group has no bytes left.
Equality is therefore based on byte comparison, never on a hash. Most documents are unique after the
first short digit; the digit width then grows so that long duplicates need few passes. Groups are
counted with map-side aggregation and never collected, so arbitrarily skewed groups are supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simcost.llm.corpus import (
    checkpoint,
    checkpoint_result,
    columns_except,
    doc_id,
    filter_kept_rows,
    prepare_workers,
    row_key,
    text_or_empty,
)
from simcost.llm.words import WHITESPACE

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")
_DIGIT_GROWTH = 32
_MAX_DIGIT_BYTES = 16 << 20


def exact_duplicate_groups(
    docs: DataFrame,
    derive_column: Callable[[Column], Column] | None = None,
    first_digit_bytes: int = 128,
) -> DataFrame:
    """Group exact duplicates, adding `keep_id`, `group_size` and `kept` and dropping `text`.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts form one group. Each group keeps the row with the most code points, breaking ties by
    smallest id; `keep_id` is that id. Identical rows each count towards `group_size`, and rows
    that tie on both length and id are all marked `kept`.

    `derive_column` optionally computes an extra column from the normalised text bytes.
    """
    if first_digit_bytes < 1:
        raise ValueError("first_digit_bytes must be positive")
    rank = F.struct(
        (-F.length(text_or_empty())).alias("brevity"),
        doc_id().isNull().alias("nameless"),
        doc_id(),
    )
    prepare_workers(docs.sparkSession)
    normalised = F.arrow_udf(_remove_whitespace, "binary")(text_or_empty())
    derived_cols = [derive_column(normalised)] if derive_column else []
    excluded_names = ["text", *_RESULT_COLUMNS, *docs.select(*derived_cols).columns]
    rows = docs.select(
        F.struct(*columns_except(docs, excluded_names), *derived_cols).alias("doc"),
        rank.alias("rank"),
        F.lit(0).cast("long").alias("group"),
        normalised.alias("rest"),
    )
    return checkpoint_result(
        docs.sparkSession,
        lambda: reduce(DataFrame.union, _resolve_groups(rows, first_digit_bytes)),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using `exact_duplicate_groups`, keeping one copy of identical rows."""
    return filter_kept_rows(
        docs, exact_duplicate_groups(docs.select("doc_id", "text", row_key()))
    )


def _remove_whitespace(texts: pa.Array) -> pa.Array:
    """Remove whitespace in one pass; Spark's built-ins would need one per whitespace character."""
    whitespace_bytes = WHITESPACE.encode()
    rows = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.array(
        [text.translate(None, whitespace_bytes) for text in rows], pa.binary()
    )


def _resolve_groups(rows: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield the rows resolved by each radix pass until no unresolved groups remain."""
    while True:
        rows = rows.withColumns(
            {
                "digit": F.substring("rest", 1, width),
                "rest": F.substr("rest", F.lit(width + 1)),
            }
        )
        candidate_groups = checkpoint(
            rows.groupBy("group", "digit")
            .agg(
                F.count("*").alias("size"),
                F.min("rank").alias("best"),
                (F.max(F.length("rest")) > 0).alias("goes_on"),
            )
            .where("size > 1")
            .withColumn(
                "child", F.when(F.col("goes_on"), F.monotonically_increasing_id())
            )
        )
        is_unresolved = F.col("child").isNotNull()
        assigned_rows = checkpoint(
            rows.join(
                candidate_groups.hint("shuffle_hash"), ["group", "digit"], "left"
            ).select(
                "doc",
                "rank",
                "size",
                "best",
                "child",
                F.when(is_unresolved, F.col("rest")).alias("rest"),
            )
        )
        best_rank = F.coalesce("best", "rank")
        yield assigned_rows.where(~is_unresolved).select(
            "doc.*",
            best_rank["doc_id"].alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (best_rank == F.col("rank")).alias("kept"),
        )
        if candidate_groups.where(is_unresolved).isEmpty():
            return
        rows = assigned_rows.where(is_unresolved).select(
            "doc", "rank", F.col("child").alias("group"), "rest"
        )
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
