"""Exact distance searches that never materialise point pairs as rows.

Points (``point``, ``longitude``, ``latitude``) are sorted along a space-filling curve and split into
*chunks* of bounded size, so dense areas simply have more chunks with smaller extents. Spark pairs the chunks
whose bounding boxes are within range, and each task computes distances for one chunk pair at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from brisa.functions.geo import (
    AXES,
    KM_DECIMALS,
    cartesian,
    chord_km,
    cube,
    cubes_around,
    length_km,
)
from brisa.operators.blocks import get_block_rows, km_between, map_blocks
from brisa.operators.joins import lookup_join
from brisa.runtime import checkpoint_df
from brisa.schemas import BIGINT, DOUBLE, build_schema

# Side length of a region cube, and the maximum search distance. Chunks never span regions.
REGION_KM = 1_024.0
CHUNKS_PER_BUNDLE = 128
# The Z-order curve has a resolution of REGION_KM / 2**20, or about one metre.
_Z_ORDER_BITS = 20
# Safety margin for bounding-box checks, so borderline pairs always get an exact distance check.
MARGIN_KM = 10.0 ** (1 - KM_DECIMALS)


def merge_colocated_stations(
    stations: DataFrame, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Merge co-located stations into one point, identified by their smallest id, before searching.

    Returns the points with their ``stations`` count, and the stations with their ``point``.
    Stations that differ in ``extra_keys`` remain separate points.
    """
    group_keys = ["longitude", "latitude", *extra_keys]
    points = checkpoint_df(
        stations.groupBy(*group_keys).agg(
            F.min("location_id").alias("point"), count("*").alias("stations")
        )
    )
    return points, lookup_join(stations, points.drop("stations"), group_keys)


def z_order_index() -> Column:
    """Compute a point's Z-order index within its region by interleaving the bits of its three coordinates."""
    interleave_sql = " + ".join(
        f"shiftleft(bigint(getbit(floor({axis} * {2**_Z_ORDER_BITS / REGION_KM}), bit)), 3 * bit + {axis_index})"
        for axis_index, axis in enumerate(AXES)
    )
    return expr(
        f"aggregate(sequence(0, {_Z_ORDER_BITS - 1}), 0L, (place, bit) -> place + {interleave_sql})"
    )


def assign_chunks(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and ``chunk``, checkpointing to keep the sampled chunk boundaries stable."""
    indexed = points.withColumns(cartesian()).withColumns(
        {"region": cube(REGION_KM), "place": z_order_index()}
    )
    z_ordered = indexed.repartitionByRange(
        "region", "place", "point"
    ).sortWithinPartitions("region", "place")
    chunk_index = floor(
        monotonically_increasing_id() / get_block_rows(points.sparkSession)
    )
    return checkpoint_df(
        z_ordered.withColumn("chunk", struct("region", chunk_index.alias("run"))).drop(
            "region", "place"
        )
    )


def _build_bundles(chunked: DataFrame, output_col: str) -> DataFrame:
    """Group consecutive chunks in each ``region`` into bundles, each with a bounding box over its ``chunks``."""
    low, high = (
        struct(*(agg_fn(axis).alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    bounding_boxes = chunked.groupBy("chunk").agg(low.alias("low"), high.alias("high"))
    bundle = struct(
        struct(*(F.min(f"low.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"high.{axis}").alias(axis) for axis in AXES)).alias("high"),
        collect_list(struct("chunk", "low", "high")).alias("chunks"),
    )
    by_bundle = bounding_boxes.groupBy(
        "chunk.region", floor(col("chunk.run") / CHUNKS_PER_BUNDLE)
    )
    return by_bundle.agg(bundle.alias(output_col)).select("region", output_col)


def find_candidate_chunk_pairs(
    left: DataFrame, right: DataFrame, km: float
) -> DataFrame:
    """Find chunk pairs (``one``, ``other``) that may contain points within ``km``, with their distance bounds.

    Bundles are compared first, which prunes distant chunks in the same region before they are paired.
    """
    if km > REGION_KM:
        raise ValueError(f"cannot search further than {REGION_KM} km")
    gaps = [
        (
            expr(f"one.low.{axis} - other.high.{axis}"),
            expr(f"other.low.{axis} - one.high.{axis}"),
        )
        for axis in AXES
    ]
    min_distance = length_km(*(greatest(*gap, lit(0.0)) for gap in gaps)) - MARGIN_KM
    max_distance = length_km(*(least(*gap) for gap in gaps)) + MARGIN_KM

    replicated_left = _build_bundles(left, "one").withColumn(
        "region", explode(cubes_around(col("region")))
    )
    pairs = replicated_left.join(_build_bundles(right, "other"), "region").filter(
        min_distance <= chord_km(km)
    )
    for side in ("one", "other"):
        pairs = pairs.withColumn(side, explode(f"{side}.chunks")).filter(
            min_distance <= chord_km(km)
        )
    return pairs.select("one.chunk", "other.chunk", min_distance, max_distance).toDF(
        "one", "other", "at_least", "at_most"
    )


def with_chunk_rows(
    pairs: DataFrame, left: DataFrame, right: DataFrame, *columns: str
) -> DataFrame:
    """Attach each chunk pair's points as the array columns ``ones`` and ``others``."""
    chunk_rows = collect_list(struct("point", *AXES, *columns))
    return (
        pairs.select("one", "other")
        .join(left.groupBy("chunk").agg(chunk_rows).toDF("one", "ones"), "one")
        .join(right.groupBy("chunk").agg(chunk_rows).toDF("other", "others"), "other")
    )


def nearest_within(points: DataFrame, targets: DataFrame, km: float) -> DataFrame:
    """Find the ``nearest`` target for each ``point`` that has one within ``km``, breaking ties by smallest id."""

    def find_nearest_in_block(
        point_block: np.ndarray, target_block: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        target_block = target_block[target_block["point"].argsort()]
        distances = km_between(point_block, target_block)
        return (
            point_block["point"],
            target_block["point"][distances.argmin(axis=1)],
            distances.min(axis=1),
        )

    points = assign_chunks(points)
    targets = assign_chunks(targets)
    pairs = find_candidate_chunk_pairs(points, targets, km).withColumn(
        "best", F.min("at_most").over(Window.partitionBy("one"))
    )
    blocks = with_chunk_rows(
        pairs.filter(col("at_least") <= col("best")), points, targets
    )
    candidates = map_blocks(
        blocks,
        ["ones", "others"],
        find_nearest_in_block,
        build_schema(point=BIGINT, target=BIGINT, km=DOUBLE),
    )
    nearest = F.min(struct("km", "target"))["target"]
    return (
        candidates.filter(col("km") <= chord_km(km))
        .groupBy("point")
        .agg(nearest.alias("nearest"))
    )
