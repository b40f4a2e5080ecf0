"""Parity sketches of shingle sets, and the bounds that make a similarity join on them exact.

Every shingle is XORed into the sketch, so shingles that two sets share cancel out. The Hamming
distance between their sketches is therefore at most the size of their symmetric difference. This
allows prefix filtering: if the sketch is split into blocks and the sets differ in at most ``d``
shingles, their first ``d + 1`` blocks have one in common under any global ordering of blocks.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyhouse.llm.words import hash_ngrams, hash_words, mix_bits


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct ``width``-word shingles.

    ASCII letters are lower-cased. A text of fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(hash_ngrams(word_hashes, min(width, len(word_hashes)) or 1))
    return hashes[run_starts(hashes)]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value in a sorted array."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


@dataclass(frozen=True)
class Sketcher:
    """Builds blocking keys and verifies candidate pairs for a Jaccard threshold.

    Band ``b`` covers set sizes in ``[2 ** (b - 1), 2 ** b)``. All sets sketched in a band share one
    block layout, and a pair is compared in the band of its smaller set.
    """

    threshold: Fraction

    def bands(self, size: int) -> range:
        """Return the set's own band and the bands of smaller sets that could match it."""
        min_size = -(-size * self.threshold.numerator // self.threshold.denominator)
        return range(max(min_size.bit_length(), 1), size.bit_length() + 1)

    def prefix_length(self, size: int, band: int) -> int:
        """Return one plus the maximum symmetric difference with a matching set in the band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return min(size, 2**band - 1) * (denominator - numerator) // numerator + 1

    def blocks(self, shingles: np.ndarray, band: int) -> np.ndarray:
        """Return a key for each block of the sketch, ordered by descending shingle count.

        Larger blocks come first because they are least likely to match by chance. A key is the XOR
        of the block's shingles and a hash of its position.
        """
        num_blocks = self.prefix_length(2**band, band) * 3 // 2
        block_indices = ((shingles >> np.uint64(32)) % np.uint64(num_blocks)).astype(
            np.intp
        )
        keys = mix_bits(
            np.arange(band << 40, (band << 40) + num_blocks, dtype=np.uint64)
        )
        np.bitwise_xor.at(keys, block_indices, shingles)
        block_order = np.argsort(
            -np.bincount(block_indices, minlength=num_blocks), kind="stable"
        )
        return keys[block_order].view(np.int64)

    def links(self, sets: list[np.ndarray], pair_mask: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of pairs in ``pair_mask`` that reach the threshold, else 0.

        Most pairs are pruned by set size and by the Hamming distance of their bit sketches. The
        rest are verified by exact intersection, using integer arithmetic.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.array([len(shingles) for shingles in sets])
        set_indices = np.repeat(np.arange(len(sets)), sizes)
        shingles = np.concatenate(sets)
        sketch_bits = 4 * int(sizes.max()) * (denominator - numerator) // numerator + 64
        sketches = _parity_rows(
            len(sets), set_indices, shingles % np.uint64(sketch_bits)
        )

        # Giving every shared shingle its own bit turns the parity rows into exact bitsets.
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        bits = np.cumsum(counts > 1)[shingle_ids[is_shared]].astype(np.uint64)
        bitsets = _parity_rows(len(sets), set_indices[is_shared], bits)

        similarity = np.zeros(pair_mask.shape)
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            max_distance = (
                (sizes + sizes[row])
                * (denominator - numerator)
                // (denominator + numerator)
            )
            candidates = np.flatnonzero(
                pair_mask[row] & (np.abs(sizes - sizes[row]) <= max_distance)
            )
            candidates = candidates[
                _bit_counts(sketches[candidates] ^ sketches[row])
                <= max_distance[candidates]
            ]
            intersection = _bit_counts(bitsets[candidates] & bitsets[row])
            union = sizes[candidates] + sizes[row] - intersection
            similarity[row, candidates] = np.where(
                denominator * intersection >= numerator * union, intersection / union, 0
            )
        return similarity


def _parity_rows(
    num_rows: int, row_indices: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """Build rows of 64-bit words, flipping bit ``bits[i]`` in row ``row_indices[i]``."""
    words = np.zeros((num_rows, int(bits.max(initial=0)) // 64 + 1), np.uint64)
    word_indices = row_indices * words.shape[1] + (bits >> np.uint64(6)).astype(np.intp)
    np.bitwise_xor.at(
        words.ravel(), word_indices, np.uint64(1) << (bits & np.uint64(63))
    )
    return words


def _bit_counts(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)
