"""Exact top-k search over sparse vectors, using the block-max index of Ding and Suel (2011).

Examples are split into blocks, and each term's posting list stores its maximum weight per block. This
gives an upper bound on the score of any example in a block, so most blocks can be skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fundflow.llm import arrays

EXAMPLES_PER_BLOCK = 64


class SparseVector(NamedTuple):
    """Unique term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index of example vectors. Pruning is most effective when similar examples are adjacent."""

    def __init__(
        self,
        examples: Sequence[SparseVector],
        n_terms: int,
        examples_per_block: int = EXAMPLES_PER_BLOCK,
    ):
        terms = np.concatenate(
            [np.empty(0, np.int64), *[example.terms for example in examples]]
        )
        weights = np.concatenate(
            [np.empty(0), *[example.weights for example in examples]]
        )
        example_ids = np.repeat(
            np.arange(len(examples)), [len(example.terms) for example in examples]
        )
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        self._owners = example_ids[term_order]
        self._weights = weights[term_order]

        # A run holds the postings for one term within one block.
        run_offsets = arrays.find_run_offsets(
            terms << 32 | self._owners // examples_per_block
        )
        self._run_starts = run_offsets[:-1]
        self._run_sizes = np.diff(run_offsets)
        self._run_blocks = self._owners[self._run_starts] // examples_per_block
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = np.searchsorted(
            terms[self._run_starts], np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` examples by positive dot product. Lower indices win ties."""
        n_runs = self._term_runs[query.terms + 1] - self._term_runs[query.terms]
        runs = arrays.concat_ranges(self._term_runs[query.terms], n_runs)
        query_weights = query.weights.repeat(n_runs)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                runs[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self._run_sizes[runs]
        postings = arrays.concat_ranges(self._run_starts[runs], sizes)
        example_ids, inverse = np.unique(self._owners[postings], return_inverse=True)
        return example_ids, np.bincount(
            inverse, query_weights.repeat(sizes) * self._weights[postings]
        )
