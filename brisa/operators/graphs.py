"""Connected components and shortest paths on the graph that links points within a given distance.

One Spark job per hop would take thousands of jobs along a road lined with stations. Instead, each task
fully traverses the subgraph of one chunk pair. Components (sites) need only one such traversal, and the
few remaining edges are merged in a logarithmic number of iterations. Hop counts need another iteration
whenever a count propagates into a third chunk, but each iteration reads and writes only the frontier.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, struct, when

from brisa.functions.geo import AXES, chord_km
from brisa.operators.blocks import km_between, map_blocks
from brisa.operators.components import connected_components, contract_to_stars
from brisa.operators.proximity import (
    find_candidate_chunk_pairs,
    assign_chunks,
    with_chunk_rows,
)
from brisa.runtime import checkpoint_df, new_scratch_dir, written
from brisa.schemas import BIGINT, build_schema

# Sentinel cost for points not yet reached from any seed.
_UNREACHED_COST = 2**40
_CANDIDATE_SCHEMA = build_schema(point=BIGINT, cost=BIGINT, label=BIGINT)
# A frontier of up to this many chunks is pushed down as a filter, so the scan skips other chunks' files.
_MAX_FILTER_CHUNKS = 1_000


def _all_pairs_within(km: float) -> Column:
    """Check whether all point pairs across two distinct chunks are within ``km``, so distances can be skipped."""
    return (col("one") != col("other")) & (col("at_most") <= chord_km(km))


def _build_pair_blocks(state: DataFrame, pairs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per unordered chunk pair, with the ``points`` of both chunks."""
    pair_points = when(col("one") == col("other"), col("ones")).otherwise(
        concat("ones", "others")
    )
    blocks = with_chunk_rows(
        pairs.filter(col("one") <= col("other")), state, state, *columns
    )
    return blocks.select("one", "other", pair_points.alias("points"))


def label_components(points: DataFrame, km: float) -> DataFrame:
    """Return each ``point`` with its component's smallest id as ``label``, using edges of at most ``km``."""
    max_chord_km = chord_km(km)

    def find_block_edges(block: np.ndarray) -> tuple[np.ndarray, ...]:
        leaves, roots = contract_to_stars(
            *np.triu(km_between(block, block) <= max_chord_km, 1).nonzero()
        )
        return block["point"][leaves], block["point"][roots]

    chunked = assign_chunks(points)
    pairs = checkpoint_df(find_candidate_chunk_pairs(chunked, chunked, km))
    blocks = _build_pair_blocks(chunked, pairs.filter(~_all_pairs_within(km)))
    block_edges = map_blocks(
        blocks, ["points"], find_block_edges, build_schema(point=BIGINT, root=BIGINT)
    ).select("point", "root")

    chunk_roots = chunked.groupBy("chunk").agg(F.min("point"))
    fully_connected = pairs.filter(_all_pairs_within(km)).join(
        chunk_roots.toDF("other", "root"), "other"
    )
    inter_chunk_edges = fully_connected.join(
        chunk_roots.toDF("one", "point"), "one"
    ).select("point", "root")
    member_edges = chunked.join(
        fully_connected.groupBy("one").agg(F.min("root")).toDF("chunk", "root"), "chunk"
    ).select("point", "root")
    labels = connected_components(
        block_edges.union(inter_chunk_edges).union(member_edges).toDF("one", "other")
    ).toDF("point", "label")
    return chunked.join(labels, "point", "left").select(
        "point", coalesce("label", "point").alias("label")
    )


def _relax_block(points: np.ndarray, max_chord_km: float) -> tuple[np.ndarray, ...]:
    """Run Dijkstra's algorithm on one block, settling all points with the same cost and label at once."""
    adjacency = km_between(points, points) <= max_chord_km
    labels, ranks = np.unique(points["label"], return_inverse=True)
    initial_keys = points["cost"] * len(labels) + ranks
    best_keys = initial_keys.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any() and (
        min_key := best_keys[unvisited].min()
    ) < _UNREACHED_COST * len(labels):
        settled = unvisited & (best_keys == min_key)
        unvisited &= ~settled
        np.minimum(
            best_keys,
            min_key + len(labels),
            out=best_keys,
            where=adjacency[settled].any(axis=0),
        )
    improved = best_keys < initial_keys
    costs, ranks = np.divmod(best_keys[improved], len(labels))
    return points["point"][improved], costs, labels[ranks]


def _generate_candidates(
    state: DataFrame, pairs: DataFrame, km: float, has_fully_connected_pairs: bool
) -> DataFrame:
    """Generate candidate costs and labels by relaxing the edges within each chunk pair."""
    blocks = _build_pair_blocks(
        state, pairs.filter(~_all_pairs_within(km)), "cost", "label"
    )
    max_chord_km = chord_km(km)
    block_candidates = map_blocks(
        blocks,
        ["points"],
        lambda block: _relax_block(block, max_chord_km),
        _CANDIDATE_SCHEMA,
    ).select(_CANDIDATE_SCHEMA.names)
    if not has_fully_connected_pairs:
        return block_candidates
    best_per_chunk = state.groupBy(col("chunk").alias("one")).agg(
        F.min(struct("cost", "label")).alias("best")
    )
    best_incoming = (
        pairs.filter(_all_pairs_within(km))
        .join(best_per_chunk, "one")
        .groupBy("other")
        .agg(F.min("best"))
        .toDF("chunk", "best")
    )
    return block_candidates.union(
        state.join(best_incoming, "chunk").select(
            "point", col("best.cost") + 1, "best.label"
        )
    )


def _select_improved_points(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the points whose best candidate improves on their current (cost, label), with the new values."""
    cost_and_label = struct("cost", "label")
    with_best_candidate = state.join(
        candidates.groupBy("point").agg(F.min(cost_and_label).alias("offer")), "point"
    )
    return with_best_candidate.filter(col("offer") < cost_and_label).select(
        "chunk", "point", *AXES, "offer.*"
    )


def _get_best_state(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the lowest (cost, label) in ``history`` for each point in the chunks of ``pairs``."""
    chunks = pairs.select(col("one").alias("chunk")).distinct()
    if (
        len(runs := chunks.select("chunk.run").take(_MAX_FILTER_CHUNKS + 1))
        <= _MAX_FILTER_CHUNKS
    ):
        history = history.filter(col("chunk.run").isin([run for (run,) in runs]))
    best = F.min(struct("cost", "label")).alias("best")
    points = (
        history.join(chunks, "chunk", "left_semi")
        .groupBy("chunk", "point", *AXES)
        .agg(best)
    )
    return points.select("chunk", "point", *AXES, "best.*")


def shortest_hops_from_seeds(points: DataFrame, km: float) -> DataFrame:
    """Return each ``point`` reachable from a point marked ``is_seed`` in hops of at most ``km``.

    ``cost`` is the minimum hop count, and ``label`` is the smallest seed id at that hop count.
    """
    initial_cost = when(col("is_seed"), 0).otherwise(_UNREACHED_COST).alias("cost")
    state = assign_chunks(points).select(
        "chunk", "point", *AXES, initial_cost, col("point").alias("label")
    )
    pairs = active_pairs = written(find_candidate_chunk_pairs(state, state, km))
    inter_chunk_pairs = pairs.filter(col("one") != col("other")).withColumn(
        "chunk", explode(array("one", "other"))
    )
    has_fully_connected_pairs = not pairs.filter(_all_pairs_within(km)).isEmpty()

    history_dir = new_scratch_dir(points.sparkSession)
    reader = points.sparkSession.read.schema(state.schema)
    state.write.parquet(history_dir)
    while True:
        frontier = written(
            _select_improved_points(
                state,
                _generate_candidates(
                    state, active_pairs, km, has_fully_connected_pairs
                ),
            )
        )
        frontier.write.parquet(history_dir, mode="append")
        active_pairs = checkpoint_df(
            inter_chunk_pairs.join(frontier, "chunk", "left_semi")
            .drop("chunk")
            .distinct()
        )
        if active_pairs.isEmpty():
            break
        state = checkpoint_df(
            _get_best_state(reader.parquet(history_dir), active_pairs)
        )
    reached = reader.parquet(history_dir).filter(col("cost") < _UNREACHED_COST)
    best_per_point = reached.groupBy("point").agg(
        F.min(struct("cost", "label")).alias("best")
    )
    return best_per_point.select(
        "point", col("best.cost").cast("int").alias("cost"), "best.label"
    )
