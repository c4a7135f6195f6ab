"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

Based on Vigna, "Quasi-Succinct Indices" (2013). For n values up to u, the low floor(log2(u / n)) bits of each value
are stored verbatim. The high bits are stored as unary-coded gaps, which takes less than three bits per value.
"""

from typing import NamedTuple

import numpy as np

ENCODED_SCHEMA = "struct<size:int,low_bits:int,low:binary,high:binary,samples:binary>"

# The position of every 64th set bit in the unary part is stored in 32 bits, an overhead of half a bit per value.
_SAMPLE_INTERVAL = 64


class EliasFano(NamedTuple):
    """An Elias-Fano encoded sequence, packed most significant bit first."""

    size: int
    low_bits: int
    low: bytes
    high: bytes  # value i sets the bit i + (value >> low_bits)
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, sorted array of non-negative 64-bit integers."""
        low_bits = max(int(values[-1]) // len(values), 1).bit_length() - 1
        low = (values[:, None] >> np.arange(low_bits)[::-1]) & 1
        set_bits = (values >> low_bits) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        samples = set_bits[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            len(values),
            low_bits,
            np.packbits(low).tobytes(),
            np.packbits(high).tobytes(),
            samples.tobytes(),
        )

    def select(self, index: int) -> int:
        """Return the value at ``index``, scanning only the unary bits between two adjacent samples."""
        if not 0 <= index < self.size:
            raise IndexError(f"there is no value {index} among {self.size}")
        sample_idx, offset = divmod(index, _SAMPLE_INTERVAL)
        positions = np.frombuffer(self.samples, "<u4")[
            sample_idx : sample_idx + 2
        ].tolist()
        start = positions[0]
        end = positions[1] if len(positions) > 1 else 8 * len(self.high)
        window = np.unpackbits(
            np.frombuffer(self.high, np.uint8)[start // 8 : end // 8 + 1]
        )[start % 8 :]
        high = start + int(np.flatnonzero(window)[offset]) - index

        low_end = (index + 1) * self.low_bits
        low = int.from_bytes(
            self.low[index * self.low_bits // 8 : (low_end + 7) // 8]
        ) >> (-low_end % 8)
        return (high << self.low_bits) | (low & ((1 << self.low_bits) - 1))
