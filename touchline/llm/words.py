"""Cutting a batch of texts into words and hashing them, inside a task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The bytes that separate words: ASCII white space, or all of ASCII but letters and digits.
WHITESPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts.

    ``data`` is the texts one after another, with A-Z lower-cased and every separator made a space. Text ``i``
    begins at ``origins[i]`` and has the words ``bounds[i]:bounds[i + 1]``. Word ``j`` is ``starts[j]:ends[j]``.
    """

    data: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_eight(start: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix_hash64(
                (eights[start] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
                ^ (left.astype(np.uint64) * GOLDEN_GAMMA)
            )

        lengths = (self.ends - self.starts).clip(0, max_bytes)
        hashes = hash_eight(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        further = (lengths[long_words] - 1) // 8
        firsts = np.cumsum(further) - further
        word = np.repeat(long_words, further)
        skip = 8 * (np.arange(len(word)) - np.repeat(firsts, further) + 1)
        hashes[long_words] += np.add.reduceat(
            hash_eight(self.starts[word] + skip, lengths[word] - skip), firsts
        )
        return hashes

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The text that each of ``words`` is in."""
        return np.searchsorted(self.bounds, words, side="right") - 1


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """Find the runs of bytes between ``separators``, which must include the space."""
    normalise = (
        bytes(range(256))
        .translate(bytes.maketrans(separators, b" " * len(separators)))
        .lower()
    )
    data = b" ".join([b"", *texts, b" " * 8]).translate(normalise)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(data, origins, np.searchsorted(starts, origins), starts, ends)


def batch_texts(texts: pa.Array, piece_bytes: int = 2**18) -> Iterator[list[bytes]]:
    """Whole texts as bytes, null as empty, in lists small enough for the processor's cache."""
    piece, size = [], 0
    for text in texts.cast(pa.large_binary()):
        piece.append(text.as_py() or b"")
        size += len(piece[-1])
        if size >= piece_bytes:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive ``hashes``."""
    count = max(len(hashes) - width + 1, 0)
    windows = np.zeros(count, np.uint64)
    for shift in range(width):
        windows *= GOLDEN_GAMMA
        windows += hashes[shift : shift + count]
    return mix_hash64(windows)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one, so that every bit of the input affects every bit of the output."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order, and how often each occurs."""
    ordered = np.sort(values)
    changes = np.ones(len(ordered) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:-1])
    firsts = changes.nonzero()[0]
    return ordered[firsts[:-1]], firsts[1:] - firsts[:-1]
