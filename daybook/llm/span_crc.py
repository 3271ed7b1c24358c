"""Vectorised CRC-32 over many spans of a buffer, using a position-indexed lookup table.

A CRC is affine over XOR. Each byte contributes a 32-bit term that depends only on its value and its distance
from the end, and the initial register contributes a term that depends only on the length. Checksumming all
spans therefore takes one table lookup and one ``bitwise_xor.reduceat``. The table covers one block; a longer
span is split into blocks, whose partial CRCs are advanced past the following blocks and combined with XOR.
"""

from itertools import accumulate

import numpy as np

from daybook.llm.text import offsets_of

BLOCK_BYTES = 64

# The reflected polynomial and the initial register of CRC-32 as in zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
_INITIAL = np.uint32(0xFFFFFFFF)


def _zero_byte_crc_states(registers: np.ndarray, max_bytes: int) -> np.ndarray:
    """Return the states of ``registers`` after 0 to ``max_bytes`` zero bytes, one row per byte count."""
    states = accumulate(
        range(8 * max_bytes),
        lambda crc, _: (crc >> 1) ^ (_POLYNOMIAL * (crc & 1)),
        initial=registers,
    )
    return np.array(list(states)[::8])


_CRC_BY_DISTANCE_AND_BYTE = _zero_byte_crc_states(
    np.arange(256, dtype=np.uint32), BLOCK_BYTES
)[1:]
_INITIAL_CRC_BY_LENGTH = _zero_byte_crc_states(_INITIAL, BLOCK_BYTES)


def span_crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of ``data[start:end]`` for each span. Spans may overlap but must not be empty."""
    n_blocks = -((starts - ends) // BLOCK_BYTES)
    first_block, blocks_after = _run_starts_and_remaining(n_blocks)
    block_ends = np.repeat(ends, n_blocks) - blocks_after * BLOCK_BYTES
    block_sizes = np.minimum(block_ends - np.repeat(starts, n_blocks), BLOCK_BYTES)

    first_byte, distances = _run_starts_and_remaining(block_sizes)
    byte_values = data[np.repeat(block_ends - 1, block_sizes) - distances]
    block_crcs = np.bitwise_xor.reduceat(
        _CRC_BY_DISTANCE_AND_BYTE.take(distances << 8 | byte_values), first_byte
    )
    block_crcs[first_block] ^= _INITIAL_CRC_BY_LENGTH[block_sizes[first_block]]

    # A register acts as if XORed into the next block's first four bytes. Each pass doubles the shift distance.
    shift_table = _CRC_BY_DISTANCE_AND_BYTE[:-5:-1]
    for bit in range(int(blocks_after.max(initial=0)).bit_length()):
        indices = np.flatnonzero(blocks_after >> bit & 1)
        block_crcs[indices], shift_table = _advance_crc(
            block_crcs[indices], shift_table
        ), _advance_crc(shift_table, shift_table)
    return ~np.bitwise_xor.reduceat(block_crcs, first_block)


def _run_starts_and_remaining(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start offset and, for each element, the number of elements after it in its run."""
    offsets = offsets_of(run_lengths)
    return offsets[:-1], np.repeat(offsets[1:] - 1, run_lengths) - np.arange(
        offsets[-1]
    )


def _advance_crc(registers: np.ndarray, shift_table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [
            row[registers >> 8 * byte_index & 255]
            for byte_index, row in enumerate(shift_table)
        ]
    )
