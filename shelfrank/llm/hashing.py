"""Vectorized character and word hashing. Hashes are deterministic across processes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE, LETTER, DIGIT, IDEOGRAPH, SYMBOL = range(5)

# Kana and the CJK ideograph blocks: scripts without spaces, where each character counts as a word.
_UNSPACED_RANGES = (
    (0x3041, 0x30FA),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0x20000, 0x2FA1F),
)
# An odd base is invertible modulo 2^64, so the polynomial hash of any substring can be computed from prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def bucket_index(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the top ``bits`` bits of each hash as a bucket index."""
    return (hashes >> (64 - bits)).view(np.int64)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    conditions = [
        np.strings.isspace(characters),
        np.strings.isalpha(characters),
        np.strings.isalnum(characters),
    ]
    classes = np.select(conditions, [SPACE, LETTER, DIGIT], SYMBOL).astype(np.uint8)
    for first, last in _UNSPACED_RANGES:
        block = classes[first : last + 1]
        block[block == LETTER] = IDEOGRAPH
    return classes


@dataclass(frozen=True)
class HashedWords:
    """The concatenated word hashes of a batch of texts."""

    hashes: np.ndarray
    counts: np.ndarray  # words per text

    @property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordHasher:
    """Tokenizes texts into lowercase alphanumeric runs, and optionally symbol runs, and hashes each token."""

    def __init__(self, keep_symbols: bool = False) -> None:
        self._keep_symbols = keep_symbols
        # Build the lookup tables lazily so that they are not serialized with the task closure.
        self._classes = None
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: pa.Array) -> HashedWords:
        lowercased = [text.lower() for text in texts.to_pylist()]
        code_points = to_code_points(" ".join(["", *lowercased, ""]))
        self._prepare(len(code_points))
        classes = self._classes.take(code_points)
        boundaries = np.flatnonzero(
            (classes[1:] != classes[:-1]) | (classes[1:] == IDEOGRAPH)
        )
        is_word = classes[boundaries[1:]] != SPACE
        left = boundaries[:-1][is_word]
        right = boundaries[1:][is_word]
        prefix_sums = np.cumsum(code_points * self._powers[: len(code_points)])
        text_ends = np.cumsum([len(text) + 1 for text in lowercased])
        counts = np.diff(np.searchsorted(left, text_ends), prepend=0)
        return HashedWords(
            mix64(
                (prefix_sums[right] - prefix_sums[left]) * self._inverse_powers[left]
            ),
            counts,
        )

    def _prepare(self, length: int) -> None:
        if self._classes is None:
            class_map = np.array(
                [
                    SPACE,
                    LETTER,
                    LETTER,
                    IDEOGRAPH,
                    SYMBOL if self._keep_symbols else SPACE,
                ],
                np.uint8,
            )
            self._classes = class_map[character_classes()]
        if len(self._powers) < length:
            self._powers = np.cumprod(
                np.full(length + length // 8, _HASH_BASE, np.uint64)
            )
            self._inverse_powers = np.cumprod(
                np.full(len(self._powers), pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
