"""Batch tokenization with a ``tokenizers`` file, encoding each distinct word only once per batch."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shortlist.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flat_bytes,
    concat_ranges,
    iter_row_ranges,
)
from shortlist.sources.files import HadoopFileSystem

# Steps that never cross a word boundary, and the standard regex for contractions, letters, digits and punctuation.
_WORD_LEVEL_TYPES = {
    "Sequence",
    "NFC",
    "NFD",
    "Lowercase",
    "BertNormalizer",
    "BertPreTokenizer",
    "Whitespace",
}
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WORD_DELIMITERS = b" \t\r\n.,;:!?"
_ENCODE_BATCH_SIZE = 2**13


def default_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition, read from a Spark-readable URL or a local path on the driver."""
    content = (
        HadoopFileSystem(spark, path).read(path)
        if "://" in path
        else Path(path).read_bytes()
    )
    return spark.sparkContext.broadcast(content.decode())


class TokenEncoder:
    """Produces the same ids as tokenizing each whole text without special tokens, followed by ``end_id``.

    Most words in a batch occur many times. If the tokenizer provably handles words independently, texts are split at
    word boundaries and each distinct chunk is encoded once. Otherwise each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = _tokenizes_words_independently(json.loads(tokenizer_json))
        self._ends_word = np.isin(np.arange(256), list(_WORD_DELIMITERS))
        self._ends_letter = _build_alnum_ending_table()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.bits = max(1, max_id.bit_length())
        self.id_type = np.min_scalar_type(max_id)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-text offsets for consecutive slices of ``texts``."""
        data, offsets = flat_bytes(texts)
        row_slices = [
            slice(start, end) for start, end in iter_row_ranges(offsets, 2**20)
        ]
        if not row_slices:
            return
        chunks, last_indices = zip(
            *(
                self._chunks(data, offsets[rows.start : rows.stop + 1])
                for rows in row_slices
            )
        )
        dict_encoded = pa.chunked_array(chunks).dictionary_encode()
        dict_ids, dict_offsets = self._encode_each(dict_encoded.chunk(0).dictionary)
        dict_lengths = np.diff(dict_offsets)
        for rows, dict_array, last_chunks in zip(
            row_slices, dict_encoded.chunks, last_indices
        ):
            indices = dict_array.indices.to_numpy()
            lengths = dict_lengths[indices]
            lengths[last_chunks] += 1
            # The last chunk of each text reads one extra id as a placeholder for the end id.
            ids = dict_ids[concat_ranges(dict_offsets[indices], lengths)]
            ends = np.cumsum(lengths)[last_chunks]
            ids[ends - 1] = self._end_id
            yield rows, ids, np.append(0, ends)

    def _chunks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the chunks of the texts at ``offsets`` and each text's last chunk index. Empty text is one chunk."""
        data = data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        splits = self._safe_cuts(data)
        insert_at = np.searchsorted(splits, offsets)
        return to_binary_array(data, np.insert(splits, insert_at, offsets)), insert_at[
            1:
        ] + np.arange(len(offsets) - 1)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets at which text can be split or concatenated without changing its token ids."""
        splits = (
            np.flatnonzero(self._ends_word[data[2:]]) + 2
            if self._by_word
            else np.empty(0, np.int64)
        )
        space_after_printable = (
            (data[splits] == 32) & (data[splits - 1] > 32) & (data[splits - 1] < 127)
        )
        return splits[
            self._ends_letter[data[splits - 2], data[splits - 1]]
            | space_after_printable
        ]

    def _encode_each(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all chunks, with one trailing padding id, and the per-chunk offsets."""
        batch_ranges = iter_row_ranges(flat_bytes(chunks)[1], _ENCODE_BATCH_SIZE)
        ids, lengths = zip(
            *(
                self._encode_joined(*flat_bytes(chunks[start:end]))
                for start, end in batch_ranges
            )
        )
        return np.concatenate([*ids, np.zeros(1, self.id_type)]), counts_to_offsets(
            np.concatenate(lengths)
        )

    def _encode_joined(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a batch of chunks and the token count of each chunk.

        The tokenizer's per-call overhead is about the cost of encoding a word, so chunks are concatenated wherever that
        is safe, and tokens are mapped back to chunks by their offsets.
        """
        joinable = np.zeros(len(data) + 1, bool)
        joinable[self._safe_cuts(data)] = True
        input_offsets = offsets[~joinable[offsets]]
        inputs = to_binary_array(data, input_offsets).view(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch(inputs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), self.id_type
        )
        starts = np.fromiter(
            map(itemgetter(0), chain.from_iterable(enc.offsets for enc in encodings)),
            np.int64,
        )
        char_offsets = counts_to_offsets(data & 0xC0 != 0x80)
        starts += np.repeat(char_offsets[input_offsets[:-1]], list(map(len, encodings)))
        return ids, np.diff(
            np.searchsorted(starts, char_offsets[offsets[:-1]]), append=len(ids)
        )


def _build_alnum_ending_table() -> np.ndarray:
    """Build a lookup table, indexed by the last two bytes of UTF-8 text, of whether it ends in a letter or digit.

    Only one- and two-byte characters that remain a letter or digit when lowercased qualify.
    """
    table = np.zeros((256, 256), bool)
    for char in map(chr, range(0x800)):
        if char.lower().isalpha() or char.isdecimal():
            *lead, last = char.encode()
            table[lead or slice(None), last] = True
    return table


def _tokenizes_words_independently(config: dict) -> bool:
    def flatten_steps(step: dict | None) -> list[dict]:
        children = (
            step.get("normalizers", step.get("pretokenizers", [])) if step else []
        )
        return (
            [step, *chain.from_iterable(map(flatten_steps, children))] if step else []
        )

    def splits_words(step: dict) -> bool:
        if step["type"] == "Split":
            return (step["pattern"], step["behavior"], step["invert"]) == (
                {"Regex": _WORD_SPLIT_PATTERN},
                "Removed",
                True,
            )
        return step["type"] in ("BertPreTokenizer", "Whitespace") or step.get(
            "use_regex", False
        )

    def is_word_level(step: dict) -> bool:
        if step["type"] == "Replace":
            return (step["pattern"], step["content"]) == ({"Regex": r"\s+"}, " ")
        if step["type"] == "ByteLevel":
            return step.get("add_prefix_space") is False
        return step["type"] in _WORD_LEVEL_TYPES or splits_words(step)

    def is_split_safe(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and set(token["content"].encode()).isdisjoint(
            _WORD_DELIMITERS
        )

    pipeline = flatten_steps(config["normalizer"]) + flatten_steps(
        config["pre_tokenizer"]
    )
    added_tokens_are_safe = all(map(is_split_safe, config["added_tokens"]))
    return (
        added_tokens_are_safe
        and all(map(is_word_level, pipeline))
        and any(map(splits_words, pipeline))
    )
