"""Top-k search in one shard of an inverted index, with block-max WAND pruning (Ding and Suel, 2011).

A shard's documents are split into blocks, and each long posting list stores its maximum impact per
block. A short list rarely has two postings in a block, so each posting serves as its own maximum.
A document's upper bound is the weighted sum of these maxima. Blocks are visited in order. A *pivot* is a
document whose upper bound reaches the query's threshold, its k-th best score so far. If a block has no
pivot, the query skips it without reading its long lists. Otherwise the block is fully scored and the
threshold is updated. The bounds never underestimate a score, so the result is exact.

Cursors would cost one Python iteration per posting. Instead, block boundaries are aligned across all
lists (Dimopoulos et al., 2013), and each numpy call advances many queries by one block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brisa.llm.arrays import chunks, segment_ids, concat_ranges, start_offsets

BLOCK_DOCUMENTS = 32
# Scores are compared at this precision, so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6

_LONG_LIST_SHARE = 1 / 12
_MAX_LONG_LISTS = 1_024
_QUERIES_PER_BATCH = 512
_POSTINGS_PER_BATCH = 1 << 15


class WeightedLists(NamedTuple):
    """Lists of the given ``lengths``, flattened into parallel ``entries`` and ``weights`` arrays."""

    lengths: np.ndarray
    entries: np.ndarray
    weights: np.ndarray


class TopKResults:
    """The running top-k ``ids`` and ``scores`` for each query, best first. A score of 0 marks an empty slot."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.zeros((num_queries, k))
        self.ids = np.zeros((num_queries, k), np.int64)
        self.blocks_seen = self.blocks_scored = 0

    def thresholds(self, query_ids: np.ndarray | slice) -> np.ndarray:
        """Return the minimum score that can still enter each query's top k, allowing for rounding and ties."""
        return np.maximum(
            self.scores[query_ids, -1] - 10.0**-SCORE_DECIMALS, np.finfo(float).tiny
        )

    def offer(self, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge documents ``ids`` into the top k, given one row of scores per query. Ties go to the smaller id."""
        rounded = np.where(
            scores > 0,
            np.maximum(scores.round(SCORE_DECIMALS), 10.0**-SCORE_DECIMALS),
            0,
        )
        scores = np.hstack([self.scores[query_ids], rounded])
        ids = np.hstack([self.ids[query_ids], np.broadcast_to(ids, rounded.shape)])
        top_k = (
            np.arange(len(query_ids))[:, None],
            np.lexsort((ids, -scores))[:, : self.ids.shape[1]],
        )
        self.scores[query_ids], self.ids[query_ids] = scores[top_k], ids[top_k]


class Shard:
    """An index shard with one posting list of document indices and impacts per term, plus block maxima for pruning."""

    def __init__(self, ids: np.ndarray, postings: WeightedLists) -> None:
        self.blocks = -(-len(ids) // BLOCK_DOCUMENTS)
        self.ids = np.resize(ids, (self.blocks, BLOCK_DOCUMENTS))
        self.postings = postings
        self.starts = start_offsets(postings.lengths)

        long_lists = np.flatnonzero(postings.lengths > _LONG_LIST_SHARE * len(ids))
        long_lists = long_lists[
            np.argsort(-postings.lengths[long_lists], kind="stable")[:_MAX_LONG_LISTS]
        ]
        self.long_number = np.full(len(postings.lengths), -1, np.int32)
        self.long_number[long_lists] = np.arange(len(long_lists))
        self.short_lengths = np.where(self.long_number < 0, postings.lengths, 0)

        positions = concat_ranges(self.starts[long_lists], postings.lengths[long_lists])
        block_ids, doc_offsets = np.divmod(postings.entries[positions], BLOCK_DOCUMENTS)
        self.impacts = np.zeros((self.blocks, len(long_lists), BLOCK_DOCUMENTS))
        self.impacts[
            block_ids, segment_ids(postings.lengths[long_lists]), doc_offsets
        ] = postings.weights[positions]
        self.block_maxima = self.impacts.max(axis=2)

    def _short_scores(self, queries: WeightedLists) -> np.ndarray:
        """Return the score contributions of the short posting lists, indexed by query, block and document."""
        width = self.blocks * BLOCK_DOCUMENTS
        lengths = self.short_lengths.take(queries.entries)
        matches = np.flatnonzero(lengths)
        lengths = lengths.take(matches)
        starts = self.starts.take(queries.entries.take(matches))
        query_ids = segment_ids(queries.lengths).take(matches)
        weights = queries.weights.take(matches)
        scores = np.empty((len(queries.lengths), width))
        for rows in chunks(
            np.bincount(query_ids, lengths, len(scores)) + width, _POSTINGS_PER_BATCH
        ):
            chunk = slice(*query_ids.searchsorted([rows.start, rows.stop]))
            positions = concat_ranges(starts[chunk], lengths[chunk])
            indices = ((query_ids[chunk] - rows.start) * width).repeat(
                lengths[chunk]
            ) + self.postings.entries.take(positions)
            contributions = weights[chunk].repeat(
                lengths[chunk]
            ) * self.postings.weights.take(positions)
            scores[rows] = np.bincount(
                indices, contributions, scores[rows].size
            ).reshape(-1, width)
        return scores.reshape(-1, self.blocks, BLOCK_DOCUMENTS)

    def _search_some(
        self, queries: WeightedLists, offset: int, results: TopKResults
    ) -> None:
        num_queries = len(queries.lengths)
        long_list_ids = self.long_number.take(queries.entries)
        long_entries = np.flatnonzero(long_list_ids >= 0)
        weights = np.zeros((num_queries, self.block_maxima.shape[1]))
        weights[
            segment_ids(queries.lengths)[long_entries], long_list_ids[long_entries]
        ] = queries.weights[long_entries]
        short_scores = self._short_scores(queries)
        upper_bounds = self.block_maxima @ weights.T + short_scores.max(axis=2).T

        for block in range(self.blocks):
            thresholds = results.thresholds(slice(offset, offset + num_queries))
            active_queries = np.flatnonzero(upper_bounds[block] >= thresholds)
            scores = (
                weights.take(active_queries, axis=0) @ self.impacts[block]
                + short_scores[active_queries, block]
            )
            competitive = np.flatnonzero(
                scores.max(axis=1) >= thresholds[active_queries]
            )
            if len(competitive):
                results.offer(
                    offset + active_queries[competitive],
                    scores[competitive],
                    self.ids[block],
                )
            results.blocks_scored += len(active_queries)
        results.blocks_seen += num_queries * self.blocks

    def search(
        self, queries: WeightedLists, results: TopKResults, offset: int = 0
    ) -> None:
        """Merge this shard's hits into ``results``, starting at query ``offset``. Queries list distinct weighted terms."""
        boundaries = np.append(0, queries.lengths.cumsum())
        for start in range(0, len(queries.lengths), _QUERIES_PER_BATCH):
            lengths = queries.lengths[start : start + _QUERIES_PER_BATCH]
            chunk = slice(boundaries[start], boundaries[start + len(lengths)])
            self._search_some(
                WeightedLists(lengths, queries.entries[chunk], queries.weights[chunk]),
                offset + start,
                results,
            )
