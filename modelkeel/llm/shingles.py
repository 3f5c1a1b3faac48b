"""Task-local operations on shingle sets: similarity sketching and exact comparison of small candidate groups."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelkeel.llm.ragged import Ragged, hash_tuples, mix64, factorize_rows
from modelkeel.llm.words import WordNgrams, TokenizedTexts

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40
_MAX_FALSE_NEGATIVE_RATE = 1e-4


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    Words are split on whitespace and ASCII-lowercased. A text with fewer than ``width`` words is a single shingle.
    Sketches have ``bands * band_size`` bins. With the defaults, the LSH false negative rate is about one in eight
    million for a pair at exactly 80% similarity, and one in 10^10 at 85%.
    """

    width: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 5

    def __post_init__(self):
        if (
            1 - (self.percent / 100) ** self.band_size
        ) ** self.bands > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"at {self.percent}% these bands would miss links; take more bands or smaller ones"
            )

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes that are consistent across tasks."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        ngrams = WordNgrams(words.codes, self.width)
        return Ragged(
            hash_tuples(ngrams.columns(word_hashes[words.codes.values])),
            ngrams.starts.offsets,
        ).distinct()

    def band_keys(self, sets: Ragged) -> Ragged:
        """Return one hash per LSH band of each set's sketch."""
        bands = fast_similarity_sketch(sets, self.bands * self.band_size).reshape(
            -1, self.band_size
        )
        keys = hash_tuples([np.tile(np.arange(self.bands), len(sets)), *bands.T])
        return Ragged(keys.view(np.int64), np.arange(len(sets) + 1) * self.bands)

    def groups(self, texts: pa.Array) -> np.ndarray:
        """Label each text with the lowest index in its connected component, using exact similarity without hashing.

        The traversal compares component members only with unvisited texts, so near-duplicates need about one
        comparison each.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        ngrams = WordNgrams(words.codes, self.width)
        sets = Ragged(
            factorize_rows(ngrams.columns(words.codes.values + 1)),
            ngrams.starts.offsets,
        ).distinct()
        sizes = sets.lengths
        is_shared = np.bincount(sets.values) > 1
        shared_shingles = sets.where(is_shared[sets.values])
        bitsets = _to_bitsets(
            Ragged(
                (np.cumsum(is_shared) - 1)[shared_shingles.values],
                shared_shingles.offsets,
            )
        )

        component_ids = np.arange(len(sets))
        unvisited = np.flatnonzero(
            (sizes > 0) & (100 * shared_shingles.lengths >= self.percent * sizes)
        )
        while len(unvisited) > 1:
            root = unvisited[0]
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
            while frontier and len(unvisited):
                node = frontier.pop()
                overlap = np.bitwise_count(bitsets[unvisited] & bitsets[node]).sum(
                    axis=1, dtype=np.int64
                )
                is_similar = 100 * overlap >= self.percent * (
                    sizes[unvisited] + sizes[node] - overlap
                )
                component_ids[unvisited[is_similar]] = root
                frontier.extend(unvisited[is_similar])
                unvisited = unvisited[~is_similar]
        return component_ids


def fast_similarity_sketch(sets: Ragged, size: int) -> np.ndarray:
    """Compute each set's fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) as a row of ``size`` bins.

    Each of the first ``size`` rounds hashes every element to a bin and a value. Bins keep their minimum value, and
    earlier rounds produce smaller values. Each remaining round assigns all elements to one bin, so no bin stays empty.
    A set is complete once its bins are filled, which takes O(size log size + elements) time. Two sketches match in a
    bin with probability equal to the sets' Jaccard similarity, and the number of matching bins satisfies Chernoff
    bounds, even for very small sets.
    """
    bins = np.full((len(sets), size), _EMPTY_BIN)
    active_rows = np.flatnonzero(sets.lengths)
    active_sets = None
    for round_idx in range(2 * size):
        if not len(active_rows):
            break
        if active_sets is None or len(active_sets) != len(active_rows):
            active_sets = sets.take(active_rows)
            row_offsets = np.repeat(active_rows * size, active_sets.lengths)
        hashes = mix64(active_sets.values, round_idx)
        bin_indices = (
            ((hashes >> _VALUE_BITS) * size >> 64 - _VALUE_BITS).view(np.int64)
            if round_idx < size
            else round_idx - size
        )
        np.minimum.at(
            bins.ravel(),
            row_offsets + bin_indices,
            hashes & (2**_VALUE_BITS - 1) | round_idx << _VALUE_BITS,
        )
        active_rows = active_rows[bins[active_rows].max(axis=1) == _EMPTY_BIN]
    return bins


def _to_bitsets(sets: Ragged) -> np.ndarray:
    bits = np.zeros((len(sets), sets.values.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        sets.rows * bits.shape[1] + sets.values // 64,
        1 << (sets.values % 64).astype(np.uint64),
    )
    return bits
