"""Reshard a Parquet table with minimal data movement.

Resharding is a minimum-cost flow problem: source shard sizes are supplies, target shard capacities
are demands, and bytes that stay in their shard cost nothing. The flow gives the bytes to transfer
between each pair of shards, as one block of consecutive rows. Files containing moved rows are
rewritten without a shuffle; all other files are reused. Nothing is deleted, so the source shards
remain readable. Only shard and file metadata is collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, struct
from pyspark.sql.types import StructType

from brisa.llm.corpus import unique_column_name, text_or_empty
from brisa.operators.joins import lookup_join
from brisa.operators.sequences import add_running_total
from brisa.operators.shapes import quoted


def row_size_bytes() -> Column:
    """Return a row's size: the UTF-8 byte length of its text (0 if null) plus one terminator byte."""
    return octet_length(text_or_empty()).cast("bigint") + 1


class ShardFile(NamedTuple):
    """A non-empty Parquet file, identified by the URI that Spark reports."""

    uri: str
    rows: int
    size: int


def _with_file_positions(df: DataFrame) -> DataFrame:
    """Select each row's file ``uri``, row index (``line``), ``size`` and ``row`` struct from a direct file scan."""
    metadata = df.metadataColumn("_metadata")
    row_struct = struct(*map(quoted, df.columns)).alias("row")
    position_cols = metadata["file_path"].alias("uri"), metadata["row_index"].alias(
        "line"
    )
    return df.select(*position_cols, row_size_bytes().alias("size"), row_struct)


def _list_shard_files(df: DataFrame) -> list[ShardFile]:
    return sorted(
        ShardFile(*row)
        for row in _with_file_positions(df)
        .groupBy("uri")
        .agg(count("*"), F.sum("size"))
        .collect()
    )


@dataclass(frozen=True)
class Shards:
    """A sharded table. Shard ``i`` contains the rows of ``files[i]``, in file order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[Sequence[ShardFile]]

    @classmethod
    def of_table(cls, table: DataFrame) -> Shards:
        """Create one shard per file of an unpartitioned Parquet table.

        Shards are sorted by descending size, so the largest are retained if the shard count is reduced.
        """
        files = sorted(_list_shard_files(table), key=lambda file: -file.size)
        return cls(table.sparkSession, table.schema, [[file] for file in files])

    def sizes(self) -> list[int]:
        """Return each shard's size in bytes, as measured by :func:`row_size_bytes`."""
        return [sum(file.size for file in shard) for shard in self.files]

    def rows_of(self, file_metadata: Sequence[dict]) -> DataFrame:
        """Read each ``uri`` in ``file_metadata`` and return its rows with their positions, joined to that metadata."""
        # Spark expects decoded paths and treats brackets, braces and wildcards as glob patterns, so escape them.
        paths = sorted(
            {
                re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(entry["uri"]))
                for entry in file_metadata
            }
        )
        rows_df = _with_file_positions(
            self.spark.read.schema(self.schema).parquet(*paths)
        )
        return lookup_join(
            rows_df,
            self.spark.createDataFrame(pa.Table.from_pylist(list(file_metadata))),
            ["uri"],
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and zero-based position in it (``slot``), replacing any such columns."""
        file_metadata = [
            {"uri": file.uri, "shard": shard, "first_slot": first_slot}
            for shard, files in enumerate(self.files)
            for file, first_slot in zip(
                files, accumulate((file.rows for file in files), initial=0)
            )
        ]
        data_cols = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        if not file_metadata:
            empty_df = self.spark.createDataFrame([], self.schema).select(
                *map(quoted, data_cols)
            )
            return empty_df.withColumns(
                {"shard": lit(0), "slot": lit(0).cast("bigint")}
            )
        position_cols = col("shard").cast("int"), (
            col("first_slot") + col("line")
        ).alias("slot")
        return self.rows_of(file_metadata).select(
            *(col("row")[name].alias(name) for name in data_cols), *position_cols
        )


def _shortest_paths(
    costs: np.ndarray, flow: np.ndarray, has_supply: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual graph and return each target's distance and each shard's predecessor."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    source_prev = np.full(len(costs), -1)
    target_dist = np.full(costs.shape[1], np.inf)
    target_prev = np.full(costs.shape[1], -1)
    while True:
        forward_dist = source_dist[:, None] + costs
        is_shorter = forward_dist.min(axis=0) < target_dist
        target_dist[is_shorter], target_prev[is_shorter] = (
            forward_dist.min(axis=0)[is_shorter],
            forward_dist.argmin(axis=0)[is_shorter],
        )
        reverse_dist = np.where(flow > 0, target_dist - costs, np.inf)
        is_shorter = reverse_dist.min(axis=1) < source_dist
        if not is_shorter.any():
            return target_dist, target_prev, source_prev
        source_dist[is_shorter], source_prev[is_shorter] = (
            reverse_dist.min(axis=1)[is_shorter],
            reverse_dist.argmin(axis=1)[is_shorter],
        )


def min_cost_flow(
    supplies: Sequence[int], demands: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Compute the minimum-cost flow matrix from supplies to demands using successive shortest paths.

    Unit costs must be non-negative integers, and total demand must be at least total supply.
    """
    supply = np.array(supplies, np.int64)
    demand = np.array(demands, np.int64)
    flow = np.zeros(costs.shape, np.int64)

    def augment_path(sources: list[int], targets: list[int]) -> None:
        """Increase the flow from each source to its target, and decrease its flow to the next target."""
        amount = min(
            supply[sources[-1]], demand[targets[0]], *flow[sources[:-1], targets[1:]]
        )
        flow[sources, targets] += amount
        flow[sources[:-1], targets[1:]] -= amount
        supply[sources[-1]] -= amount
        demand[targets[0]] -= amount

    while supply.any():
        distances, target_prev, source_prev = _shortest_paths(costs, flow, supply > 0)
        targets = [np.where(demand > 0, distances, np.inf).argmin()]
        while (target := source_prev[target_prev[targets[-1]]]) >= 0:
            targets.append(target)
        augment_path(target_prev[targets].tolist(), targets)
        # Distances never decrease, so a direct edge of the same length is also a shortest path.
        for source in np.flatnonzero(supply):
            for target in np.flatnonzero(
                (costs[source] == distances[targets[0]]) & (demand > 0)
            ):
                augment_path([source], [target])
                if not supply[source]:
                    break
    return flow


def plan_transfers(
    sizes: Sequence[int], weights: Sequence[float], costs: np.ndarray | None = None
) -> np.ndarray:
    """Return the bytes to transfer from each source shard to each target, with capacities proportional to ``weights``.

    By default a byte costs 0 if it keeps its shard index, and 1 otherwise. Pass custom ``costs``
    to penalise moves between racks or regions.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    cumulative_weights = list(accumulate(map(Fraction, weights), initial=0))
    capacities = np.diff(
        [sum(sizes) * weight // cumulative_weights[-1] for weight in cumulative_weights]
    )
    return min_cost_flow(
        sizes,
        capacities,
        1 - np.eye(len(sizes), len(weights)) if costs is None else costs,
    )


def _plan_file_blocks(
    shard: int, files: Sequence[ShardFile], transfer_bytes: np.ndarray
) -> Iterator[dict]:
    """Yield each file's target ``shards``, one per block, and the byte offsets between its blocks (``cuts``).

    Bytes that stay in the source shard come first, so their rows keep their slots.
    """
    targets = np.array(
        sorted(np.flatnonzero(transfer_bytes), key=lambda target: target != shard)
    )
    block_ends = transfer_bytes[targets.astype(int)].cumsum()
    file_start = 0
    for file in files:
        first = block_ends.searchsorted(file_start, "right")
        last = block_ends.searchsorted(file_start + file.size)
        shards = targets[first : last + 1]
        split_offsets = block_ends[first:last] - file_start
        yield {
            "uri": file.uri,
            "shards": shards.tolist(),
            "cuts": split_offsets.tolist(),
        }
        file_start += file.size


def _align_splits_to_rows(source: Shards, moves: list[dict]) -> list[dict]:
    """Convert split points from byte offsets to row indices. A row belongs to the block containing its midpoint."""
    block_starts: dict[str, list[tuple[int, int]]] = {move["uri"]: [] for move in moves}
    if split_moves := [move for move in moves if move["cuts"]]:
        rows_df = source.rows_of(
            [{"uri": move["uri"], "file": i} for i, move in enumerate(split_moves)]
        )
        offsets_df = add_running_total(
            rows_df.select("file", "line", "size"), ["file"], ["line"], "size", "end"
        )
        splits_df = source.spark.createDataFrame(
            pa.Table.from_pylist(
                [move | {"file": i} for i, move in enumerate(split_moves)]
            )
        )
        target_shard = expr("shards[size(filter(cuts, cut -> cut <= end - size / 2))]")
        for uri, target, row_index in (
            lookup_join(offsets_df, splits_df, ["file"])
            .groupBy("uri", target_shard)
            .agg(F.min("line"))
            .collect()
        ):
            block_starts[uri].append((row_index, target))
    blocks_per_file = [
        sorted(block_starts[move["uri"]]) or [(0, move["shards"][0])] for move in moves
    ]
    return [
        {
            "uri": move["uri"],
            "first_lines": [row_index for row_index, _ in blocks],
            "shards": [target for _, target in blocks],
        }
        for move, blocks in zip(moves, blocks_per_file)
    ]


def _rewrite_files(
    source: Shards, moves: list[dict], output_dir: str
) -> Iterator[tuple[int, ShardFile]]:
    """Write the affected files' blocks partitioned by target shard, and yield ``(shard, file)`` for each new file."""
    shard_col, moved_col = (
        unique_column_name(source.schema.names, name) for name in ("shard", "moved")
    )
    shard_by_uri = {
        file.uri: shard for shard, files in enumerate(source.files) for file in files
    }
    rows_df = source.rows_of(
        [
            move | {"home": shard_by_uri[move["uri"]]}
            for move in _align_splits_to_rows(source, moves)
        ]
    )
    target_shard = expr("shards[size(filter(first_lines, first -> first <= line)) - 1]")
    assigned_df = rows_df.select(
        "row.*",
        target_shard.alias(shard_col),
        (target_shard != col("home")).alias(moved_col),
    )
    assigned_df.write.partitionBy(shard_col, moved_col).parquet(output_dir)
    for file in _list_shard_files(
        source.spark.read.schema(source.schema)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    ):
        yield int(file.uri.split("/")[-3].rpartition("=")[2]), file


def reshard(
    source: Shards,
    weights: Sequence[float],
    output_dir: str,
    costs: np.ndarray | None = None,
) -> Shards:
    """Apply :func:`plan_transfers` with one target shard per weight, writing to ``output_dir``, which must not exist.

    Rows are never split, so a shard may deviate from its capacity by up to half a row per split point.
    Rows are identified only by file position, so each keeps all its columns and appears exactly once,
    regardless of nulls or duplicates. An empty table produces empty shards.
    """
    transfers = plan_transfers(source.sizes(), weights, costs)
    target_files: list[list[ShardFile]] = [[] for _ in weights]
    moves = []
    for shard, shard_files in enumerate(source.files):
        for file, file_plan in zip(
            shard_files, _plan_file_blocks(shard, shard_files, transfers[shard])
        ):
            if file_plan["shards"] == [shard]:
                target_files[shard].append(file)
            else:
                moves.append(file_plan)
    for shard, file in _rewrite_files(source, moves, output_dir) if moves else ():
        target_files[shard].append(file)
    return Shards(source.spark, source.schema, target_files)
