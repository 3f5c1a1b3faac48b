"""Exact dot-product nearest neighbour search over sparse, non-negative vectors, using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from modelkeel.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64

# Round scores to this many decimals so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12
_INITIAL_BLOCKS = 4


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors stored as term IDs with a parallel array of weights."""

    terms: Ragged
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        return self.terms[row], Ragged(self.weights, self.terms.offsets)[row]

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(self.terms.where(mask), self.weights[mask])

    def normalized(self) -> "SparseRows":
        rows = self.terms.rows
        return SparseRows(
            self.terms, self.weights / np.sqrt(np.bincount(rows, self.weights**2))[rows]
        )


class BlockMaxIndex:
    """An inverted index that groups rows into blocks and stores each term's maximum weight per block.

    The maxima give an upper bound on the score of every row in a block. Search visits blocks in descending order of
    upper bound and terminates once all remaining bounds are below the k-th best score. Rows are clustered by their
    highest-weighted term to keep the bounds tight.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE):
        terms = vectors.terms.values
        rows = vectors.terms.rows
        nonempty_rows = np.flatnonzero(vectors.terms.lengths)
        top_terms = terms[
            np.lexsort((-vectors.weights, rows))[vectors.terms.offsets[nonempty_rows]]
        ]
        self._rows = nonempty_rows[np.argsort(top_terms, kind="stable")]
        positions = np.zeros(len(vectors), np.int32)
        positions[self._rows] = np.arange(len(nonempty_rows))

        self._n_blocks = -(-len(nonempty_rows) // block_size)
        posting_list_ids = (
            terms.astype(np.int64) * self._n_blocks + positions[rows] // block_size
        )
        order = np.argsort(posting_list_ids, kind="stable")
        self._offsets = lengths_to_offsets(
            np.bincount(posting_list_ids, minlength=n_terms * self._n_blocks)
        )
        self._places = positions[rows][order]
        self._weights = vectors.weights[order]
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.ravel(), posting_list_ids, vectors.weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` rows with the highest positive scores, and their scores. Break ties by lowest row index."""
        rows, scores = np.empty(0, np.int64), np.empty(0)
        if not len(terms):
            return rows, scores
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        step = _INITIAL_BLOCKS
        while len(pending_blocks):
            candidate_rows, candidate_scores = self._score_blocks(
                terms, weights, pending_blocks[:step]
            )
            rows = np.concatenate([rows, candidate_rows])
            scores = np.concatenate([scores, candidate_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = 2 * step
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        posting_list_ids = (terms[:, None] * self._n_blocks + blocks).ravel()
        lengths = self._offsets[posting_list_ids + 1] - self._offsets[posting_list_ids]
        postings = concat_ranges(self._offsets[posting_list_ids], lengths)
        products = self._weights[postings] * np.repeat(
            np.repeat(weights, len(blocks)), lengths
        )
        scores = np.bincount(self._places[postings], products)
        positions = np.flatnonzero(scores > 0)
        return self._rows[positions], scores[positions].round(_DECIMALS)
