"""Read and write token ids as bit-packed binary files, sorted by document id.

A token folder contains one file per shard and a Parquet ``manifest``. Each file has this little-endian layout:

    blocks            IDS_PER_BLOCK ids each (the last may have fewer), at the minimum bit width for the vocabulary
    block offsets     int64, the byte offset of each block, plus the end offset
    document ids      int64, ascending
    document offsets  int64, the token offset of each document, plus the end offset
    footer            bits per id, ids per block, block count and document count as int64, then the eight MAGIC bytes

Each task attempt writes to a unique file name, and Spark commits only the manifest rows of successful attempts.
Executor loss and retries can therefore leave orphan files, but never corrupt the folder.
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flat_bytes,
    iter_row_ranges,
)
from shortlist.llm.bit_packing import pack_bits, unpack_bits
from shortlist.llm.frames import text_or_empty
from shortlist.llm.tokens import TokenEncoder, broadcast_tokenizer
from shortlist.session import releasing_shuffles, get_parallelism
from shortlist.sources.files import HadoopFileSystem
from shortlist.sources.inputs import create_small_df

MAGIC = b"TOKENS01"
IDS_PER_BLOCK = 2**17

# Writers and readers hold a file's document index in memory, so a larger corpus gets more files, not larger ones.
DOCS_PER_SHARD = 500_000

_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the ids to a new token folder, and return its manifest.

    The folder must be on a file system that the executors share and PyArrow can open. At most ``shards`` files are
    written, each covering a range of ``doc_id``. The default is one per task or one per ``DOCS_PER_SHARD`` documents,
    whichever gives more. Null text is treated as empty. Rows with a null ``doc_id`` are dropped. Rows with a duplicate
    ``doc_id`` are all written, ordered by the bytes of their token ids.
    """
    spark = docs.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    tokenizer_json = broadcast_tokenizer(spark, tokenizer_path)
    driver_encoder = TokenEncoder(tokenizer_json.value, end_id)
    bits = driver_encoder.bits
    id_type = driver_encoder.id_type
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    shards = shards or max(
        get_parallelism(spark), math.ceil(texts.count() / DOCS_PER_SHARD)
    )
    # Range partitioning would tokenize every text again just to sample, so compute shard boundaries from doc_id alone.
    quantiles = [shard / shards for shard in range(1, shards + 1)]
    boundaries = texts.agg(
        F.percentile_approx("doc_id", quantiles, max(10_000, 10 * shards))
    ).first()[0]

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_json.value, end_id)
        for batch in batches:
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                doc_ids = batch["doc_id"][row_slice]
                shard_ids = np.searchsorted(
                    np.array(boundaries[:-1], np.int64), doc_ids
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "doc_id": doc_ids,
                        "ids": to_binary_array(ids, offsets),
                    }
                )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file_name = (
                f"shard-{first_batch['shard'][0].as_py():06d}-{uuid.uuid4().hex}.tokens"
            )
            stats = _write_file(
                f"{folder}/{file_name}", chain([first_batch], batches), bits, id_type
            )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    sanitized = texts.withColumn("text", F.make_valid_utf8("text"))
    encoded = sanitized.mapInArrow(encode_texts, "shard int, doc_id long, ids binary")
    ordered = encoded.repartitionById(shards, "shard").sortWithinPartitions(
        "doc_id", "ids"
    )
    with releasing_shuffles(spark):
        ordered.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a token folder, using one task per file.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``, and ``ids`` as little-endian
    unsigned 32-bit integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    manifest = sorted(
        read_manifest(spark, folder).collect(), key=lambda shard: shard.first_doc_id
    )
    shard_offsets = counts_to_offsets(
        np.array([shard.n_tokens for shard in manifest], np.int64)
    ).tolist()
    file_rows = [
        (index, f"{folder}/{shard.file}", shard_offsets[index])
        for index, shard in enumerate(manifest)
    ]
    files = create_small_df(spark, file_rows, "number int, url string, first long")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFileReader(file_row["url"]) as reader:
                for start, end in iter_row_ranges(reader.doc_offsets, 2**20):
                    offsets = reader.doc_offsets[start : end + 1]
                    ids = to_binary_array(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    metadata = {
                        "start": file_row["first"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": reader.doc_ids[start:end], **metadata, "ids": ids}
                    )

    partitioned = files.repartitionById(max(1, len(file_rows)), "number")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileReader:
    """Random-access reader for one token file, for use in training data loaders. Reads only the requested bytes."""

    def __init__(self, url: str):
        filesystem, path = _resolve_filesystem(url)
        self._file = filesystem.open_input_file(path)
        index_end = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, index_end) if index_end >= 0 else b""
        if not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{url} is not a complete token file.")
        self.bits, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            self._file.read_at(index_size, index_end - index_size), "<i8"
        )
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            index, [n_blocks + 1, n_blocks + 1 + n_docs]
        )

    def __enter__(self) -> TokenFileReader:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, with offsets relative to this file."""
        start, end = int(start), int(end)
        if not 0 <= start <= end <= self.doc_offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {end}.")
        parts = [np.empty(0, "<u4")]
        while start < end:
            block, offset_in_block = divmod(start, self._block_ids)
            count = min(end - start, self._block_ids - offset_in_block)
            byte_offset, bit_offset = divmod(offset_in_block * self.bits, 8)
            packed = self._file.read_at(
                (bit_offset + count * self.bits + 7) // 8,
                self._block_offsets[block] + byte_offset,
            )
            parts.append(unpack_bits(packed, self.bits, count, bit_offset))
            start += count
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(self.doc_offsets[index], self.doc_offsets[index + 1])


def _write_file(
    url: str, batches: Iterable[pa.RecordBatch], bits: int, id_type: np.dtype
) -> dict[str, int]:
    """Stream documents to a file and return its manifest statistics. Buffers at most one block between batches."""
    filesystem, path = _resolve_filesystem(url)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, lengths, block_sizes = [], [], []
    pending = np.empty(0, id_type)
    with filesystem.open_output_stream(path, compression=None) as out:
        for batch in batches:
            data, offsets = flat_bytes(batch["ids"])
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            lengths.append(np.diff(offsets) // id_type.itemsize)
            pending = np.concatenate([pending, data.view(id_type)])
            while len(pending) > IDS_PER_BLOCK:
                block_sizes.append(out.write(pack_bits(pending[:IDS_PER_BLOCK], bits)))
                pending = pending[IDS_PER_BLOCK:]
        block_sizes.append(out.write(pack_bits(pending, bits)))
        doc_ids, doc_offsets = np.concatenate(doc_ids), counts_to_offsets(
            np.concatenate(lengths)
        )
        out.write(
            np.concatenate(
                [counts_to_offsets(np.array(block_sizes)), doc_ids, doc_offsets]
            )
            .astype("<i8")
            .tobytes()
        )
        out.write(
            struct.pack(
                _FOOTER_FORMAT,
                bits,
                IDS_PER_BLOCK,
                len(block_sizes),
                len(doc_ids),
                MAGIC,
            )
        )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_docs": len(doc_ids),
        "n_tokens": doc_offsets[-1],
    }


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))
