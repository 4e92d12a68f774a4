"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Planning uses only the length histogram, which has at most one row per possible length. The plan maps rank ranges
within each length to sequences, and Spark then ranks the chunks and assigns them accordingly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlist.llm.arrays import to_binary_array, concat_ranges
from shortlist.llm.frames import compute_bucket_count, text_or_empty
from shortlist.llm.packing_plan import Run, plan_bins
from shortlist.llm.tokens import TokenEncoder, broadcast_tokenizer
from shortlist.session import stage
from shortlist.sources.inputs import create_small_df

_PIECES_PER_BUCKET = 1_000_000
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    docs_df: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``
    within the document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null text is treated as
    empty. Every row is tokenized, even if its ``doc_id`` is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive.")
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_broadcast.value, eos_token_id)
        for batch in batches:
            for rows, ids, bounds in encoder.encode(batch["text"]):
                token_counts = np.diff(bounds)
                chunk_counts = -(-token_counts // capacity)
                row_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
                chunk_idx = concat_ranges(0, chunk_counts)
                end = (
                    token_counts[row_idx]
                    - (chunk_counts[row_idx] - 1 - chunk_idx) * capacity
                )
                start = np.maximum(end - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(row_idx),
                        "piece": chunk_idx.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": to_binary_array(
                            ids.astype("<u4"), np.append(0, bounds[row_idx] + end)
                        ),
                    }
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_sequences(
    chunks_df: DataFrame,
    capacity: int,
    num_groups: int = 512,
    small_item_ratio: float = 1 / 4,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. A higher ``num_groups`` gives tighter packing but slower
    planning; see ``plan_bins``. All other columns are passed through and break ties between rows of equal length.
    """
    staged_df = stage(
        chunks_df.drop("sequence_id", "offset").select(
            F.col("length").cast("long"), F.struct("*").alias("row")
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(staged_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}.")
    slots_df = _build_slots(
        chunks_df.sparkSession,
        plan_bins(counts, capacity, num_groups, small_item_ratio),
    )
    ranked_df = _rank_within_length(staged_df, counts)
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.expr("parts.doc_id AS doc_ids"),
            F.expr("parts.offset AS offsets"),
        )
    )


def _rank_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Frequent lengths are split into hash buckets to avoid skew."""
    spark = df.sparkSession
    total = sum(counts.values())
    num_buckets = compute_bucket_count(spark, total, _PIECES_PER_BUCKET)
    buckets_per_length = [
        (length, math.ceil(num_buckets * n / total)) for length, n in counts.items()
    ]
    joined_df = df.join(
        F.broadcast(
            create_small_df(spark, buckets_per_length, "length long, buckets long")
        ),
        "length",
    )
    bucketed_df = joined_df.withColumn("bucket", F.pmod(F.xxhash64("row"), "buckets"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    offsets_df = (
        bucketed_df.groupBy("length", "bucket")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("row")
    )
    return bucketed_df.join(offsets_df, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _build_slots(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Build a lookup table with the rank range that fills the slots of each length in each run."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, num_sequences in runs:
        offset = 0
        for length, group in groupby(sorted(lengths, reverse=True)):
            per_sequence = len(list(group))
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    return create_small_df(spark, rows, _SLOT_SCHEMA)
