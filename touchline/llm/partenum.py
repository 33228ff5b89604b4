"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into size *bands* bounded by powers of two, and a pair is compared in the band of its larger set.
Similar sets have a bounded Hamming distance. Each band partitions the feature domain into *parts*, and each part
into three *cells*. A *signature* is a set's projection onto a two-cell subset of a part, and all such subsets are
enumerated. One differing feature leaves one of a part's signatures unchanged; it takes two to change all of them.

Each band has twice as many parts as this bound requires, so a set can skip signatures made of common features.
Prefix filtering selects signatures, rarest and then largest first, until changing all of them would exceed the
maximum Hamming distance. All sets use the same ordering, so two similar sets both select their first shared signature.
"""

from fractions import Fraction
from itertools import combinations

import numpy as np

from touchline.llm.words import GOLDEN_GAMMA

_CELLS_PER_PART = 3
_SUBSETS = np.array(list(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1))).T
# Extra parts spread the features of very small sets over separate cells, so they need no empty signature.
_SPARE_PARTS = 32
_EMPTY = 255
# Unrelated sets rarely share a signature with this many features.
_FULL = 3


def signatures(
    features: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a non-empty set of 64-bit ``features``, and each signature's frequency score.

    ``frequencies`` holds a one-byte score per feature and may be any function of the feature. It affects the
    number of false positives, but never whether similar sets share a signature.
    """
    size = len(features)
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = size * denominator // numerator

    def max_hamming_distance(combined_size: int) -> int:
        return combined_size * (denominator - numerator) // (denominator + numerator)

    band_signatures = []
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        num_parts = max_hamming_distance(2 * 2**band) + _SPARE_PARTS
        hashes, min_freqs, sizes = _enumerate_signatures(
            features, frequencies, band, num_parts
        )
        ranks = (min_freqs.astype(np.uint16) << 8) + (
            _FULL - np.minimum(sizes, _FULL)
        ).astype(np.uint16)
        prefix = _select_signature_prefix(
            ranks, max_hamming_distance(size + min(max_match_size, 2**band))
        )
        band_signatures.append((hashes[prefix], min_freqs[prefix]))
    hashes, min_freqs = zip(*band_signatures, strict=True)
    return np.concatenate(hashes), np.concatenate(min_freqs)


def _enumerate_signatures(
    features: np.ndarray, frequencies: np.ndarray, band: int, num_parts: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, minimum feature frequency and size of every signature, ordered by part."""
    num_cells = _CELLS_PER_PART * num_parts
    cell_ids = ((features >> np.uint64(32)).view(np.int64) * num_cells) >> 32
    cell_sums = np.zeros(num_cells, np.uint64)
    min_freqs = np.full(num_cells, _EMPTY, np.uint8)
    np.add.at(cell_sums, cell_ids, features)
    np.minimum.at(min_freqs, cell_ids, frequencies)

    def reduce_subsets(ufunc: np.ufunc, cell_values: np.ndarray) -> np.ndarray:
        return ufunc.reduce(
            cell_values.reshape(_CELLS_PER_PART, num_parts).take(_SUBSETS, axis=0)
        ).T.ravel()

    hashes = reduce_subsets(np.add, cell_sums)
    salts = (
        np.arange(band << 32, (band << 32) + len(hashes), dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    return (
        hashes + salts,
        reduce_subsets(np.minimum, min_freqs),
        reduce_subsets(np.add, np.bincount(cell_ids, minlength=num_cells)),
    )


def _select_signature_prefix(ranks: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of the shortest prefix by rank that guarantees a shared signature within ``max_distance``."""
    order = ranks.argsort(kind="stable")
    positions = np.empty(len(order), np.int32)
    positions[order] = np.arange(len(order), dtype=np.int32)
    positions_by_part = positions.reshape(-1, _SUBSETS.shape[1]).T.copy()
    # A part's first and last signatures each add one to the distance needed to change every selected signature.
    breakpoints = np.concatenate(
        [positions_by_part.min(axis=0), positions_by_part.max(axis=0)]
    )
    breakpoints.partition(max_distance)
    return order[: breakpoints[max_distance] + 1]
