"""Exact substring deduplication against earlier documents, using suffix automata over a sharded reference.

The reference is the corpus itself, excluding segments whose anchor appears in no later document. It is partitioned by
anchor into small shards, so a probe segment can only match in one shard. Each probe is run through its shard's
automaton to compute matching statistics, and the maximal spans that reach the length threshold are removed.

Automata for the most frequently probed shards are broadcast, up to a fixed budget, so their probes need no shuffle.
The reference grows with the corpus, so the remaining shards are shuffled to their probes instead. They are sent as
text, which is much smaller than an automaton, and hot shards are replicated across several salt buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.anchors import split_anchored_segments
from shortlist.llm.arrays import word_hashes
from shortlist.llm.expressions import (
    between,
    split_on_whitespace,
    complement_spans,
    let,
    total_span_length,
)
from shortlist.llm.frames import (
    compute_bucket_count,
    row_key,
    text_or_empty,
    join_findings,
)
from shortlist.llm.suffix_automaton import SuffixAutomaton
from shortlist.operators.joins import SALT, salt_hot_keys, salted_join
from shortlist.session import stage, staged

SEGMENTS_PER_SHARD = 1000
SEGMENTS_PER_LANE = 10_000

# Limits on the number of shards and the bytes of reference text covered by the broadcast automata.
MAX_BROADCAST_SHARDS = 1000
MAX_BROADCAST_BYTES = 2**22

# If an anchor has more segments than this, they are split into single windows, each anchored by its own hash.
MAX_SEGMENTS_PER_ANCHOR = 1000


def remove_copied_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every run of at least ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. The earliest document keeps its copy, and
    repeats within a single document are preserved.

    Returns one row per input row, with ``document`` (the unchanged input row), ``n_words``, ``spans`` (the maximal
    removed spans, as word offsets), ``n_removed`` and ``kept`` (the remaining words, joined by spaces). A null text has
    no words. Rows with the same id are not matched against each other, and rows with a null id are never matched.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    keyed_df = docs.select(row_key().alias("key"), text_or_empty().alias("body"))
    segments_df = _find_shared_segments(
        keyed_df.filter(F.col("key.id").isNotNull()), min_words
    )
    spans_df = _find_matched_spans(segments_df, min_words)
    findings_df = stage(
        spans_df.groupBy("key").agg(
            F.collect_set(F.struct("start", "end")).alias("copied")
        )
    )

    def remove_spans(words: Column) -> Column:
        def build_result(kept_spans: Column) -> Column:
            kept_words = F.flatten(
                F.transform(
                    kept_spans,
                    lambda s: F.slice(words, s["start"] + 1, s["end"] - s["start"]),
                )
            )
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                between(kept_spans).alias("spans"),
                (F.size(words) - total_span_length(kept_spans)).alias("n_removed"),
                F.array_join(kept_words, " ").alias("kept"),
            )

        return let(complement_spans(F.col("copied"), F.size(words)), build_result)

    result = let(split_on_whitespace(text_or_empty("document.text")), remove_spans)
    return join_findings(docs, findings_df).select(
        "document", F.inline(F.array(result))
    )


def _find_shared_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor appears in multiple documents, with the segment text as ``body``.

    ``reference`` is true if a later document has the same anchor, and ``streamed`` (a probe) if an earlier one does.
    """
    doc_id = F.col("key.id")
    anchor_aggs = (
        F.count("*").alias("n"),
        F.min(doc_id).alias("first"),
        F.max(doc_id).alias("last"),
    )
    segment_struct = F.struct(
        "start",
        "windows",
        "anchor",
        (doc_id < F.col("last")).alias("reference"),
        (doc_id > F.col("first")).alias("streamed"),
        (F.col("n") > MAX_SEGMENTS_PER_ANCHOR).alias("crowded"),
    )
    with staged(
        split_anchored_segments(
            texts_df, word_hashes, window, max(1, 2 * window // 5)
        ).drop("recurs")
    ) as segments_df:
        shared_anchors_df = stage(
            segments_df.groupBy("anchor")
            .agg(*anchor_aggs)
            .filter(F.col("first") < F.col("last"))
        )
        candidates_df = salted_join(
            segments_df, shared_anchors_df, "anchor", sizes=shared_anchors_df
        )
        per_doc_df = stage(
            candidates_df.groupBy("key").agg(
                F.sort_array(F.collect_set(segment_struct)).alias("wanted")
            )
        )

    def extract_passages(words: Column) -> Column:
        def expand_segment(segment: Column) -> Column:
            def build_window(start: Column) -> Column:
                body = F.array_join(F.slice(words, start + 1, window), " ")
                return (
                    segment.withField("start", start)
                    .withField("anchor", F.xxhash64(body))
                    .withField("body", body)
                )

            body = F.array_join(
                F.slice(words, segment["start"] + 1, segment["windows"] + window - 1),
                " ",
            )
            windows = F.transform(
                F.sequence(segment["start"], segment["start"] + segment["windows"] - 1),
                build_window,
            )
            return F.when(segment["crowded"], windows).otherwise(
                F.array(segment.withField("body", body))
            )

        return F.flatten(F.transform("wanted", expand_segment))

    passages = let(split_on_whitespace(F.col("body")), extract_passages)
    return stage(
        texts_df.join(per_doc_df, "key")
        .select("key", F.inline(passages))
        .drop("windows", "crowded")
    )


def _find_matched_spans(segments_df: DataFrame, min_words: int) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for spans of at least ``min_words`` words found in an earlier document."""
    n_shards = compute_bucket_count(
        segments_df.sparkSession,
        segments_df.filter("reference").count(),
        SEGMENTS_PER_SHARD,
    )
    sharded_df = segments_df.withColumns(
        {
            "shard": F.pmod("anchor", F.lit(n_shards)),
            "owner": F.col("key.id"),
            "body": F.col("body").cast("binary"),
        }
    )
    reference_df = stage(
        sharded_df.filter("reference")
        .groupBy("shard", "body")
        .agg(F.min("owner").alias("owner"))
    )
    probes_df = sharded_df.filter("streamed").select(
        "shard", "body", "owner", "key", "start"
    )
    probe_counts_df = stage(probes_df.groupBy("shard").agg(F.count("*").alias("n")))
    automata = _broadcast_automata(reference_df, probe_counts_df)

    is_broadcast = F.col("shard").isin(list(automata.value))
    local_probes_df = (
        probes_df.filter(is_broadcast)
        .withColumn(SALT, F.lit(0))
        .sortWithinPartitions("shard")
    )
    salted_probes_df, salted_ref_df = salt_hot_keys(
        probes_df, reference_df, ["shard"], probe_counts_df, SEGMENTS_PER_LANE
    )
    combined_df = salted_probes_df.unionByName(
        salted_ref_df, allowMissingColumns=True
    ).filter(~is_broadcast)
    reference_first = F.col("start").isNotNull()
    shuffled_df = combined_df.repartition("shard", SALT).sortWithinPartitions(
        "shard", SALT, reference_first, "owner"
    )

    def match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, automaton = None, None
        for batch in batches:
            matches = []
            columns = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in ("shard", SALT, "body", "owner")
            )
            starts = batch["start"].fill_null(-1).to_numpy().tolist()
            for row, (shard, salt, body, owner, start) in enumerate(
                zip(*columns, starts)
            ):
                if (shard, salt) != current_bucket:
                    current_bucket = (shard, salt)
                    serialized = automata.value.get(shard)
                    automaton = (
                        SuffixAutomaton.from_bytes(serialized)
                        if serialized
                        else SuffixAutomaton()
                    )
                if start < 0:
                    automaton.add(body.split(), owner)
                elif (
                    max(
                        lengths := automaton.matching_statistics(
                            body.split(), before=owner
                        )
                    )
                    >= min_words
                ):
                    matches += [
                        (row, start + lo, start + hi)
                        for lo, hi in _find_maximal_spans(lengths, min_words)
                    ]
            if matches:
                rows, starts, ends = (
                    pa.array(column, pa.int32()) for column in zip(*matches)
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(rows), "start": starts, "end": ends}
                )

    schema = probes_df.select("key", "start", F.col("start").alias("end")).schema
    return local_probes_df.mapInArrow(match_probes, schema).union(
        shuffled_df.mapInArrow(match_probes, schema)
    )


def _broadcast_automata(
    reference_df: DataFrame, probe_counts_df: DataFrame
) -> Broadcast[dict[int, bytes]]:
    """Build automata on the executors for the most frequently probed shards, and broadcast them."""
    stats_df = (
        reference_df.groupBy("shard")
        .agg(F.sum(F.length("body")).alias("bytes"))
        .join(probe_counts_df, "shard")
    )
    selected_shards = []
    remaining_bytes = MAX_BROADCAST_BYTES
    for row in stats_df.orderBy(F.desc("n"), "shard").take(MAX_BROADCAST_SHARDS):
        if row.bytes <= remaining_bytes:
            selected_shards.append(row.shard)
            remaining_bytes -= row.bytes

    def build_automaton(shard_table: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for passage in shard_table.sort_by("owner").to_pylist():
            automaton.add(passage["body"].split(), passage["owner"])
        return pa.table(
            {"shard": shard_table["shard"][:1], "automaton": [automaton.to_bytes()]}
        )

    grouped_by_shard = reference_df.filter(
        F.col("shard").isin(selected_shards)
    ).groupBy("shard")
    automata_df = grouped_by_shard.applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    return reference_df.sparkSession.sparkContext.broadcast(dict(automata_df.collect()))


def _find_maximal_spans(
    match_lengths: list[int], min_words: int
) -> list[tuple[int, int]]:
    """Convert matching statistics to spans of at least ``min_words`` words that the next word does not extend."""
    matches = (
        (end, match_lengths[end - 1])
        for end in range(min_words, len(match_lengths) + 1)
    )
    return [
        (end - n, end)
        for end, n in matches
        if n >= min_words and match_lengths[end : end + 1] != [n + 1]
    ]
