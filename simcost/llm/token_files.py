"""Read and write a tokenized corpus as binary files of frequency-ranked, variable-length ids.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one data
byte each. A corpus directory contains:

* `ranks/`: Parquet with `rank`, `token_id` and `count`.
* `data/*.svb`: a sequence of frames. Each has a header (`SVB1`, then the document, token and data
  byte counts as 64-bit integers and the CRC-32 of the body), an index entry per document (id,
  token count, null-id flag), control bytes and data bytes.
* `manifest/`: Parquet with each file's name, size and `start`, its global token offset.

All integers are little-endian. Executors write the files, using a unique name per task attempt.
The manifest is committed last and lists only successful attempts, so a lost executor leaves at
worst an orphan file that is never read.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simcost.llm import stream_vbyte
from simcost.llm.corpus import (
    checkpoint,
    core_count,
    doc_id,
    map_batches,
    text_bytes,
    text_or_empty,
)
from simcost.llm.ragged import Ragged, run_offsets, rebatch_by_size
from simcost.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder, tokenize
from simcost.session import staging

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sQQQI")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("nameless", "?")])
_FRAME_BYTES = 2 << 20

_RANKS_SCHEMA = "rank long, token_id long, count long"
_FILES_SCHEMA = "file string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    corpus_dir: str,
    file_text_bytes: int = 32 << 20,
) -> None:
    """Tokenize `docs` and write them to `corpus_dir` in ascending `doc_id` order.

    The directory must not already contain a corpus. A null or empty text is encoded as just the
    end-of-document token. Duplicate rows are kept, ties on `doc_id` are broken by text hash, and
    null ids sort last.
    """
    spark = docs.sparkSession
    n_partitions = max(-(-text_bytes(docs) // file_text_bytes), core_count(spark))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = docs.select(doc_id(), text_or_empty()).repartitionByRange(
        n_partitions, *sort_keys
    )
    tokens = tokenize(partitioned.sortWithinPartitions(*sort_keys), encoder)
    with staging(spark):
        tokens = checkpoint(
            tokens.withColumn("position", F.monotonically_increasing_id())
        )
        checkpoint(_rank_tokens(tokens)).write.parquet(f"{corpus_dir}/ranks")
        written_files = checkpoint(
            _write_frames(tokens, _load_ids_by_rank(spark, corpus_dir), corpus_dir)
        )
        _with_start_offsets(written_files).write.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read `doc_id`, `start` (global token offset) and `token_ids` for every stored document."""
    manifest = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{corpus_dir}/manifest"
    )
    ids_by_rank = _load_ids_by_rank(spark, corpus_dir)
    data_uri = _resolve_uri(spark, f"{corpus_dir}/data")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = FileSystem.from_uri(data_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            start = entry["start"]
            with fs.open_input_stream(f"{data_dir}/{entry['file']}") as stream:
                for doc_ids, ids in read_frames(stream, ids_by_rank):
                    columns = [doc_ids, pa.array(start + ids.starts), ids.to_binary()]
                    yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])
                    start += len(ids.values)
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} lacks frames that the manifest lists"
                )

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, token_ids binary",
    )


def read_frames(
    stream: pa.NativeFile, ids_by_rank: np.ndarray
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield the document ids and token ids of each frame in `stream`. Does not require Spark."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("Not a frame of a token file")
        _, n_docs, n_tokens, n_data_bytes, checksum = _HEADER.unpack(header)
        control_start = n_docs * _ENTRY_DTYPE.itemsize
        data_start = control_start + -(-n_tokens // 4)
        body = stream.read(data_start + n_data_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError("A frame of a token file is damaged")
        index = np.frombuffer(body, _ENTRY_DTYPE, n_docs)
        ranks = stream_vbyte.decode(
            body[control_start:data_start], body[data_start:], n_tokens
        )
        doc_ids = pa.array(index["doc_id"].copy(), mask=index["nameless"].copy())
        yield doc_ids, Ragged.from_lengths(
            ids_by_rank.take(ranks), index["n_tokens"].astype(int)
        )


def _encode_frame(doc_ids: pa.Array, ranks: Ragged) -> bytes:
    index = np.empty(len(ranks), _ENTRY_DTYPE)
    index["doc_id"] = doc_ids.fill_null(0).to_numpy()
    index["n_tokens"] = ranks.lengths
    index["nameless"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    control, data = stream_vbyte.encode(ranks.values)
    body = b"".join([index.tobytes(), control, data])
    return (
        _HEADER.pack(_MAGIC, len(ranks), len(ranks.values), len(data), zlib.crc32(body))
        + body
    )


def _rank_tokens(tokens: DataFrame) -> DataFrame:
    """Rank observed token ids by frequency, then id. The vocabulary size bounds the row count."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in rebatch_by_size(batches, "token_ids", _FRAME_BYTES):
            ids = Ragged.from_binary(batch["token_ids"], TOKEN_DTYPE).values
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": seen_ids, "count": totals[seen_ids]})

    counts = map_batches(
        tokens.select("token_ids"), count_tokens, "token_id long, count long"
    )
    rank = (
        F.row_number().over(Window.orderBy(F.desc("count"), "token_id")).cast("long")
        - 1
    )
    totals = counts.groupBy("token_id").agg(F.sum("count").alias("count"))
    return totals.select(rank.alias("rank"), "token_id", "count")


def _load_ids_by_rank(spark: SparkSession, corpus_dir: str) -> np.ndarray:
    ranks = spark.read.schema(_RANKS_SCHEMA).parquet(f"{corpus_dir}/ranks").toArrow()
    return ranks.sort_by("rank")["token_id"].to_numpy().astype(TOKEN_DTYPE)


def _write_frames(
    tokens: DataFrame, ids_by_rank: np.ndarray, corpus_dir: str
) -> DataFrame:
    """Write one file per run of consecutive positions in each task and return file metadata."""
    data_uri = _resolve_uri(tokens.sparkSession, f"{corpus_dir}/data")
    ranks_by_id = np.zeros(int(ids_by_rank.max(initial=0)) + 1, TOKEN_DTYPE)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = FileSystem.from_uri(data_uri)
        fs.create_dir(data_dir)
        runs = _split_consecutive_runs(
            rebatch_by_size(batches, "token_ids", _FRAME_BYTES)
        )
        for position, frames in groupby(runs, key=lambda run: run[0]):
            entry = {
                "file": f"{position:020}-{uuid4().hex}.svb",
                "n_docs": 0,
                "n_tokens": 0,
            }
            with fs.open_output_stream(f"{data_dir}/{entry['file']}") as stream:
                for _, batch in frames:
                    ids = Ragged.from_binary(batch["token_ids"], TOKEN_DTYPE)
                    stream.write(
                        _encode_frame(
                            batch["doc_id"],
                            ids.with_values(ranks_by_id.take(ids.values)),
                        )
                    )
                    entry["n_docs"] += len(ids)
                    entry["n_tokens"] += len(ids.values)
            yield pa.RecordBatch.from_pylist([{**entry, "position": position}])

    return map_batches(tokens, write_partition, f"{_FILES_SCHEMA}, position long")


def _split_consecutive_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in `position`, yielding (run start, slice). Runs may span batches."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        for start, stop in pairwise(
            run_offsets(positions - np.arange(len(batch))).tolist()
        ):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[stop - 1] + 1
            yield run_start, batch.slice(start, stop - start)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add `start` using a two-level prefix sum: within and across buckets of 1,024 partitions."""

    def sum_preceding_tokens(window: Window) -> F.Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    files = files.withColumn("stretch", F.shiftright("position", 33 + 10))
    bucket_offsets = (
        files.groupBy("stretch")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "stretch", sum_preceding_tokens(Window.orderBy("stretch")).alias("base")
        )
    )
    start = F.col("base") + sum_preceding_tokens(
        Window.partitionBy("stretch").orderBy("position")
    )
    return files.join(bucket_offsets, "stretch").select(
        "file", "n_docs", "n_tokens", start.alias("start")
    )


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` with Spark's Hadoop configuration and return an Arrow-compatible URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )
