"""Benchmark decontamination with an Aho-Corasick automaton.

The automaton is built from the normalised benchmark items. Each document is normalised and scanned once, without a
shuffle. Matches are extended to the items' full windows and mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shortlist.llm import folding
from shortlist.llm.expressions import merged, total_span_length
from shortlist.llm.frames import row_key, text_or_empty
from shortlist.operators.joins import union_all
from shortlist.session import stage

# An automaton and its windows use about 50 times as much memory as the item text.
MAX_AUTOMATON_BYTES = 2**22

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HIT_FIELDS = ("words", "chars", "item_ids")
_SCAN_SCHEMA = (
    f"n_words long, words {_SPANS_TYPE}, chars {_SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find passages from ``benchmark`` in the ``text`` of each row, ignoring ASCII case and punctuation.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. Each field is split into
    sliding windows of ``window`` words. A shorter, non-empty field forms a single window.

    Returns one row per input row: ``document``, the unchanged input row; ``n_words``; ``n_hit``, the number of words
    covered by a matching window; ``spans``, the merged matches as code point offsets in the original text; and the
    sorted ``item_ids`` as strings. Null texts have no words. An item with a null id still matches, but is not listed.

    Each broadcast holds at most about ``max_automaton_bytes`` of item text. A larger benchmark is split into shards of
    that size, and each shard requires its own scan.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(text_or_empty, fields))).alias("text"),
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / max_automaton_bytes
    )
    keyed_docs = docs.select(
        row_key().alias("key"),
        F.struct("*").alias("document"),
        text_or_empty().alias("text"),
    )

    def scan_shard(shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return keyed_docs.withColumn(
            "found", _scan_text(F.col("text"), shard_items, window)
        ).select("key", "document", "found.*")

    results = scan_shard(0)
    if num_shards > 1:
        shard_hits = (
            scan_shard(shard).select("key", *_HIT_FIELDS)
            for shard in range(1, num_shards)
        )
        results = _merge_hits(
            results,
            union_all(stage(df.where(F.size("words") > 0)) for df in shard_hits),
        )
    return results.select(
        "document",
        "n_words",
        total_span_length(merged(F.col("words"))).alias("n_hit"),
        merged(F.col("chars")).alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    )


def _merge_hits(results: DataFrame, hits: DataFrame) -> DataFrame:
    hits_by_key = hits.groupBy("key").agg(
        F.collect_set(F.struct(*_HIT_FIELDS)).alias("more")
    )
    merged_columns = {
        name: F.concat(name, F.coalesce(F.flatten(f"more.{name}"), F.array()))
        for name in _HIT_FIELDS
    }
    return results.join(hits_by_key, "key", "left").withColumns(merged_columns)


def _scan_text(text: Column, items: DataFrame, window: int) -> Column:
    broadcast_shard = items.sparkSession.sparkContext.broadcast(
        _BenchmarkShard([tuple(row) for row in items.collect()], window)
    )
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    result_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = broadcast_shard.value.matcher
        for texts in batches:
            yield pa.array(
                [matcher.scan(value.as_py()) for value in texts], result_type
            )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into downstream filters.
    return scan_texts.asNondeterministic()(text.cast("binary"))


@dataclass
class _BenchmarkShard:
    """Benchmark items broadcast as text, which is far smaller than the automaton. Each worker builds the automaton once."""

    items: list[tuple[str | None, str]]
    window: int

    @cached_property
    def matcher(self) -> WindowMatcher:
        return WindowMatcher(self.items, self.window)


class WindowMatcher:
    """An Aho-Corasick matcher for the word windows of ``(item id, text)`` pairs.

    An item that fits in one window is stored as one pattern. Storing every window of a longer item would repeat each
    word ``window`` times, so half-window patterns are stored instead, spaced so that every window fully contains one.
    """

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        self._window = window
        self._half = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._first_owner: dict[bytes, str | None] = {}
        self._further_owners: dict[bytes, set[str | None]] = defaultdict(set)
        for item_id, text in items:
            if words := folding.words(text.encode()):
                self._add(item_id, words)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list, list, list]:
        """Return the word count, the matching spans in words and in code points, and the ids of the matching items."""
        words = folding.words(text)
        hits = self._occurrences(words)
        if not hits:
            return len(words), [], [], []
        offsets = folding.find_word_offsets(text.decode(errors="replace"))
        char_spans = [(offsets[start][0], offsets[end - 1][1]) for start, end in hits]
        item_ids = set()
        for passage in set(hits.values()):
            item_ids.update(
                [self._first_owner[passage]], self._further_owners.get(passage, ())
            )
        return len(words), list(hits), char_spans, list(item_ids)

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        window_size = min(self._window, len(words))
        pattern_length = window_size if window_size == len(words) else self._half
        for start in range(
            window_size - pattern_length,
            len(words) - pattern_length + 1,
            window_size - pattern_length + 1,
        ):
            self._automaton.add_word(
                _to_padded_text(words[start : start + pattern_length]), pattern_length
            )
        for start in range(len(words) - window_size + 1):
            passage = b" ".join(words[start : start + window_size])
            if self._first_owner.setdefault(passage, item_id) != item_id:
                self._further_owners[passage].add(item_id)

    def _occurrences(self, words: list[bytes]) -> dict[tuple[int, int], bytes]:
        """Extend the automaton's matches to full windows and return the matching windows keyed by word span."""
        matches = (
            list(self._automaton.iter(_to_padded_text(words)))
            if self._first_owner
            else []
        )
        if not matches:
            return {}
        space_offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
        candidate_spans = set()
        for end_offset, pattern_length in matches:
            end = bisect_left(space_offsets, end_offset)
            candidate_spans.add((end - pattern_length, end))
            if pattern_length == self._half:
                starts = range(
                    max(0, end - self._window),
                    min(end - pattern_length, len(words) - self._window) + 1,
                )
                candidate_spans.update(
                    (start, start + self._window) for start in starts
                )
        passages = ((span, b" ".join(words[slice(*span)])) for span in candidate_spans)
        return {
            span: passage for span, passage in passages if passage in self._first_owner
        }


def _to_padded_text(words: list[bytes]) -> str:
    """Join and pad words with single spaces so patterns match only whole words. Each byte becomes one character."""
    return (b" %b " % b" ".join(words)).decode("latin-1")
