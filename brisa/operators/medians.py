"""Exact median of the values within a radius of each row, without materialising neighbour pairs as rows.

The values in range of an area are sorted and split into *bands*, and the area's positions into shards.
A task processes one shard against one band at a time, both of bounded size. Most areas have a single band
and need only one pass. A dense area first counts neighbours per band to locate the band containing each
median, then searches only that band.

The positions in a shard are close together, and a task bisects them recursively. Values that are in
range of every position in a half, but cannot be any of their medians, are pruned and kept only as counts.
Distances are therefore computed only for a thin ring around each small group, and doubling the density
roughly triples the number of distance computations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from brisa.functions.geo import AXES, chord_km, cube
from brisa.operators.blocks import get_block_rows, km_between, map_blocks
from brisa.operators.joins import lookup_join, semi_join
from brisa.operators.proximity import MARGIN_KM, z_order_index
from brisa.operators.sequences import numbered
from brisa.runtime import checkpoint_df
from brisa.schemas import BIGINT, build_double_schema, build_schema

_AREA_DAY_KEYS = ["area", "day"]
_POSITION_DAY_KEYS = [*AXES, "day"]
# For n sorted values, those at rank n // 2 and the next two ranks determine every leave-one-out median.
_MEDIAN_COLUMNS = ("low", "centre", "high")
# Switch from bisection to brute force at this many positions or remaining distance computations.
_BRUTE_FORCE_POSITIONS = 16
_BRUTE_FORCE_DISTANCES = 20_000


def _build_value_bands(rows: DataFrame, max_chord_km: float, size: int) -> DataFrame:
    """Collect each area's in-range values as sorted ``candidates`` per ``day`` and ``band``, with a ``bands`` count."""
    side_km = 2 * max_chord_km
    area_values = rows.select(*_POSITION_DAY_KEYS, "value")
    for axis in AXES:
        first, last = (
            floor((col(axis) + offset) / side_km)
            for offset in (-max_chord_km, max_chord_km)
        )
        area_values = area_values.withColumn(
            f"area_{axis}", explode(sequence(first, last))
        )
    area = struct(*(col(f"area_{axis}").alias(axis) for axis in AXES)).alias("area")
    area_values = semi_join(
        area_values.select(area, *_POSITION_DAY_KEYS, "value"), rows, ["area"]
    )

    ranked = numbered(area_values, _AREA_DAY_KEYS, ["value"], "rank")
    return ranked.groupBy(*_AREA_DAY_KEYS, ceil(col("rank") / size).alias("band")).agg(
        ceil(F.max("total") / size).alias("bands"),
        sort_array(collect_list(struct("value", *AXES))).alias("candidates"),
    )


def _search_brute_force(
    queries: np.ndarray, candidates: np.ndarray, max_chord_km: float
) -> tuple[np.ndarray, ...]:
    in_range = km_between(queries, candidates) <= max_chord_km
    count = in_range.sum(axis=1)
    total = queries["before"] + count + queries["after"]
    ranks = total // 2 - queries["before"] + np.arange(len(_MEDIAN_COLUMNS))[:, None]
    neighbour_values = np.append(candidates["value"][in_range.nonzero()[1]], np.nan)
    indices = np.where(
        (ranks >= 1) & (ranks <= count), count.cumsum() - count + ranks - 1, -1
    )
    return *(queries[axis] for axis in AXES), *neighbour_values[indices], total


def _prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, max_chord_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidates out of range of all queries, and replace non-median ones in range of all with counts."""
    centre = {
        axis: np.array([queries[axis].min() + queries[axis].max()]) / 2 for axis in AXES
    }
    bounding_radius, (distances,) = km_between(
        centre, queries
    ).max() + MARGIN_KM, km_between(centre, candidates)
    maybe_in_range = distances <= max_chord_km + bounding_radius
    candidates = candidates[maybe_in_range]
    always_in_range = distances[maybe_in_range] <= max_chord_km - bounding_radius

    already_counted = queries["before"] + queries["after"]
    min_rank = (
        (already_counted + always_in_range.sum()) // 2 - queries["before"]
    ).min()
    max_rank = (
        ((already_counted + len(candidates)) // 2 - queries["before"]).max()
        + len(_MEDIAN_COLUMNS)
        - 1
    )
    below_median = always_in_range & (np.arange(len(candidates)) + 1 < min_rank)
    above_median = always_in_range & (always_in_range.cumsum() > max_rank)
    queries = queries.copy()
    queries["before"] += below_median.sum()
    queries["after"] += above_median.sum()
    return queries, candidates[~(below_median | above_median)]


def _search(
    queries: np.ndarray, candidates: np.ndarray, max_chord_km: float
) -> tuple[np.ndarray, ...]:
    if (
        len(queries) <= _BRUTE_FORCE_POSITIONS
        or len(queries) * len(candidates) <= _BRUTE_FORCE_DISTANCES
    ):
        return _search_brute_force(queries, candidates, max_chord_km)
    split_axis = max(AXES, key=lambda axis: np.ptp(queries[axis]))
    halves = np.array_split(queries[queries[split_axis].argsort()], 2)
    return tuple(
        map(
            np.concatenate,
            zip(
                *(
                    _search(
                        *_prune_candidates(half, candidates, max_chord_km), max_chord_km
                    )
                    for half in halves
                )
            ),
        )
    )


def _query_bands(
    queries: DataFrame, bands: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return, per position and band, the ``total`` count of in-range values and any middle values in the band.

    Each query carries the number of in-range values that sort ``before`` and ``after`` the band.
    """
    query_block = collect_list(struct(*AXES, "before", "after")).alias("asking")
    blocks = (
        queries.groupBy(*_AREA_DAY_KEYS, "band", "shard")
        .agg(query_block)
        .join(bands, [*_AREA_DAY_KEYS, "band"])
    )
    result_schema = build_schema(
        build_double_schema([*AXES, *_MEDIAN_COLUMNS]), total=BIGINT
    )
    return map_blocks(
        blocks,
        ["asking", "candidates"],
        lambda *block: _search(*block, max_chord_km),
        result_schema,
    )


def _build_median_queries(band_results: DataFrame) -> DataFrame:
    """Use per-band neighbour counts to build queries for the bands that contain the middle values."""
    position_window = Window.partitionBy(*_POSITION_DAY_KEYS)
    band_count = col("total")
    running_count = F.sum(band_count).over(position_window.orderBy("band"))
    total_count = F.sum(band_count).over(position_window)
    with_offsets = band_results.filter(band_count > 0).withColumns(
        {
            "before": running_count - band_count,
            "after": total_count - running_count,
            "first_middle": floor(total_count / 2),
        }
    )
    return with_offsets.filter(
        (col("first_middle") - col("before")).between(
            2 - len(_MEDIAN_COLUMNS), band_count
        )
    )


def with_neighbour_median(rows: DataFrame, km: float) -> DataFrame:
    """Add the count (``others``) and ``median`` ``value`` of the other rows within ``km`` on the same ``day``.

    ``rows`` must have ``x``, ``y`` and ``z`` columns. Rows at the same position share a single search.
    """
    max_chord_km = chord_km(km)
    rows = checkpoint_df(rows.withColumn("area", cube(2 * max_chord_km)))
    # Most pairs in a block are pruned, so blocks can be larger than in other searches.
    size = round(get_block_rows(rows.sparkSession) ** 1.5)
    is_dense = col("bands") > 1
    bands = checkpoint_df(_build_value_bands(rows, max_chord_km, size))
    zero_columns = dict.fromkeys(("before", "after", "shard"), lit(0))
    positions = (
        rows.select("area", *_POSITION_DAY_KEYS).distinct().withColumns(zero_columns)
    )
    if has_dense_areas := not bands.filter(is_dense).isEmpty():
        z_ordered = numbered(
            positions.withColumn("place", z_order_index()),
            _AREA_DAY_KEYS,
            ["place"],
            "rank",
        )
        positions = z_ordered.withColumn("shard", ceil(col("rank") / size)).select(
            positions.columns
        )

    queries = lookup_join(positions, bands.drop("candidates"), _AREA_DAY_KEYS)
    if has_dense_areas:
        median_queries = _build_median_queries(
            _query_bands(queries.filter(is_dense), bands, max_chord_km)
        )
        queries = queries.filter(~is_dense).unionByName(
            median_queries.select(queries.columns)
        )

    middle_values = (
        _query_bands(queries, bands, max_chord_km)
        .groupBy(*_POSITION_DAY_KEYS)
        .agg(
            (F.max("total") - 1).cast("bigint").alias("others"),
            *(F.max(name).alias(name) for name in _MEDIAN_COLUMNS),
        )
    )
    low, centre, high = map(col, _MEDIAN_COLUMNS)
    # Excluding the row's own value shifts every later value one rank earlier.
    lower = when(low < col("value"), low).when(low.isNotNull(), centre)
    upper = when(centre < col("value"), centre).otherwise(high)
    median = when(col("others") % 2 == 1, lower).otherwise((lower + upper) / 2)
    return (
        lookup_join(rows, checkpoint_df(middle_values), _POSITION_DAY_KEYS)
        .withColumn("median", median)
        .drop("area", *_MEDIAN_COLUMNS)
    )
