"""Fixed-width bit packing. Value ``i`` starts at bit ``i * bit_width``, least significant bit first."""

from __future__ import annotations

import numpy as np

from shortlist.llm.arrays import sliding_uint64_view

# A group of this many values fills a whole number of 64-bit words at any bit width.
_GROUP_SIZE = 64


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values below ``2 ** bit_width`` into as few bytes as possible. Supports widths of 1 to 32 bits."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} doesn't fit {bit_width} bits.")
    lanes = (
        np.pad(values, (0, -len(values) % _GROUP_SIZE))
        .reshape(-1, _GROUP_SIZE)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane_idx, lane_values in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        words[word_idx] |= lane_values << shift
        if shift + bit_width > 64:
            words[word_idx + 1] |= lane_values >> (64 - shift)
    return words.T.tobytes()[: (len(values) * bit_width + 7) // 8]


def unpack_bits(
    packed: bytes, bit_width: int, count: int, skipped_bits: int = 0
) -> np.ndarray:
    """Unpack ``count`` values as little-endian uint32, starting at bit offset ``skipped_bits``."""
    bit_offsets = np.arange(skipped_bits, skipped_bits + count * bit_width, bit_width)
    words = sliding_uint64_view(np.frombuffer(packed, np.uint8))[bit_offsets >> 3]
    return (words >> (bit_offsets & 7).view(np.uint64) & (2**bit_width - 1)).astype(
        "<u4"
    )
