"""Vectorized CRC-32C for batches of messages.

Messages are split into fixed-size lanes that are processed in parallel with table lookups. Because the
CRC is linear, the lane remainders can be combined by shifting each one past the lanes that follow it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The reflected Castagnoli polynomial, and the checksum masking constant used by TFRecord and LevelDB.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_BITS = 7
_LANE_BYTES = 1 << _LANE_BITS


def _advance_registers(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    register_bytes = registers.astype("<u4", copy=False).reshape(-1, 1).view(np.uint8)
    low = table[0].take(register_bytes[:, 0]) ^ table[1].take(register_bytes[:, 1])
    return (
        low ^ table[2].take(register_bytes[:, 2]) ^ table[3].take(register_bytes[:, 3])
    )


def _build_zero_shift_tables() -> list[np.ndarray]:
    """Build per-byte lookup tables, where table ``k`` advances a CRC register by ``2**k`` zero bytes."""
    registers = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        registers = (registers >> 1) ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    tables = [registers]
    for _ in range(32):
        tables.append(
            _advance_registers(tables[-1], tables[-1].ravel()).reshape(4, 256)
        )
    return tables


_ZERO_SHIFT_TABLES = _build_zero_shift_tables()


def _shift_by_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    for bit in range(int(byte_counts.max()).bit_length()):
        indices = np.flatnonzero(byte_counts >> bit & 1)
        registers[indices] = _advance_registers(
            _ZERO_SHIFT_TABLES[bit], registers[indices]
        )
    return registers


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message. Requires at least one message."""
    sizes = np.array([len(message) for message in messages])
    lane_counts = sizes // _LANE_BYTES + 1
    # Leading zeros don't change a zero register; the real initial value is applied at the end.
    padded = b"".join(
        m.rjust(n * _LANE_BYTES, b"\0") for m, n in zip(messages, lane_counts.tolist())
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    registers = np.zeros(len(lanes), np.uint32)
    for words in np.ascontiguousarray(lanes.T):
        registers = _advance_registers(_ZERO_SHIFT_TABLES[2], registers ^ words)

    ends = np.cumsum(lane_counts)
    trailing_lanes = np.repeat(ends, lane_counts) - 1 - np.arange(len(lanes))
    crcs = np.bitwise_xor.reduceat(
        _shift_by_zero_bytes(registers, trailing_lanes << _LANE_BITS),
        ends - lane_counts,
    )
    return ~(
        crcs ^ _shift_by_zero_bytes(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes)
    )


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Compute masked (rotated and offset) checksums, safe to embed in data that is itself checksummed."""
    crcs = crc32c(messages)
    return ((crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)).tolist()
