"""Ordinary kriging: spatial interpolation weighted by how quickly correlation decays with distance.

The stations in each small grid cube are first aggregated into one *support*. Supports are then aggregated
more coarsely the further they are from a map tile. This bounds their number geometrically, regardless of
station density or correlation range, so each tile and day needs only one small linear system.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    atan2,
    avg,
    col,
    collect_list,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    pmod,
    radians,
    sequence,
    sin,
    sort_array,
    struct,
    transform,
    var_pop,
)

from brisa.functions.geo import AXES, EARTH_RADIUS_KM, cube, length_km
from brisa.operators.blocks import km_between, map_blocks
from brisa.operators.shapes import estimate_num_partitions
from brisa.schemas import build_double_schema

SUPPORT_KM = 3.0
TILES_PER_DEGREE = 2
# The variogram is fitted to pairs of supports in the same tile or within this distance of it.
MAX_PAIR_DISTANCE_KM = 25.0
# Width of the distance bins used to fit the variogram.
LAG_KM = 1.5
_MIN_VARIANCE = 1e-6

_TILE_DAY_KEYS = ["column", "row", "day"]


@dataclass(frozen=True)
class Variogram:
    """Exponential semivariance model: a ``nugget`` (noise) plus a partial ``sill`` approached with distance."""

    nugget: float
    sill: float
    range_km: float

    def covariance(self, km: np.ndarray) -> np.ndarray:
        """Return the covariance of the noise-free field between locations ``km`` apart."""
        return self.sill * np.exp(-km / self.range_km)

    @property
    def reach_km(self) -> float:
        """The distance at which station correlation falls to 5 percent, but at least ``MAX_PAIR_DISTANCE_KM``."""
        return max(
            self.range_km * math.log(self.sill / (self.sill + self.nugget) / 0.05),
            MAX_PAIR_DISTANCE_KM,
        )


def aggregate_supports(observations: DataFrame) -> DataFrame:
    """Average ``value``, ``x``, ``y`` and ``z`` per grid cube and ``day``, and count the ``stations``."""
    means = (avg(name).alias(name) for name in ("value", *AXES))
    return observations.groupBy("day", cube(SUPPORT_KM).alias("cube")).agg(
        count("*").alias("stations"), *means
    )


def _replicate_to_tiles(supports: DataFrame, radius_km: float) -> DataFrame:
    """Replicate each support to every tile (``column``, ``row``) within ``radius_km`` of it."""

    def tile_range(centre: Column, radius_deg: Column) -> Column:
        return sequence(
            *(
                floor(edge * TILES_PER_DEGREE)
                for edge in (centre - radius_deg, centre + radius_deg)
            )
        )

    longitude = degrees(atan2("y", "x"))
    latitude = degrees(atan2("z", hypot("x", "y")))
    lat_radius = lit(math.degrees(radius_km / EARTH_RADIUS_KM))
    lon_radius = least(lat_radius / cos(radians(latitude)), lit(180.0))
    tiles_per_180_deg = 180 * TILES_PER_DEGREE
    tile_columns = transform(
        tile_range(longitude, lon_radius),
        lambda column: pmod(column + tiles_per_180_deg, 2 * tiles_per_180_deg)
        - tiles_per_180_deg,
    )
    return (
        supports.withColumn("row", explode(tile_range(latitude, lat_radius)))
        .filter(col("row").between(-tiles_per_180_deg // 2, tiles_per_180_deg // 2 - 1))
        .withColumn("column", explode(array_distinct(tile_columns)))
    )


def fit_variogram(supports: DataFrame) -> Variogram:
    """Fit an exponential variogram to the differences between nearby supports on the same day."""
    support = struct("cube", "value", *AXES)
    left = _replicate_to_tiles(supports, MAX_PAIR_DISTANCE_KM).select(
        *_TILE_DAY_KEYS, support.alias("one")
    )
    right = _replicate_to_tiles(supports, 0.0).select(
        *_TILE_DAY_KEYS, support.alias("other")
    )
    pairs = (
        left.join(right, _TILE_DAY_KEYS)
        .filter(col("one.cube") < col("other.cube"))
        .select(
            length_km(
                *(col(f"one.{axis}") - col(f"other.{axis}") for axis in AXES)
            ).alias("km"),
            ((col("one.value") - col("other.value")) ** 2 / 2).alias("semivariance"),
        )
    )
    lags = pairs.groupBy(floor(col("km") / LAG_KM)).agg(
        avg("km"), avg("semivariance"), count("*")
    )
    if bins := sorted(lags.collect()):
        return _fit_bins(*np.array(bins, dtype=float).T[1:])
    variance = max(supports.agg(var_pop("value")).first()[0] or 0.0, _MIN_VARIANCE)
    return Variogram(variance / 2, variance / 2, MAX_PAIR_DISTANCE_KM)


def _fit_bins(
    km: np.ndarray, semivariance: np.ndarray, pair_counts: np.ndarray
) -> Variogram:
    """Grid-search the range, fitting nugget and sill by weighted least squares, and return the best fit.

    Short distances get the highest weight because they dominate the estimates. The bins cannot
    distinguish ranges greater than half their maximum distance.
    """
    weights = np.sqrt(pair_counts) / np.maximum(km, SUPPORT_KM)
    fits = []
    for range_km in np.geomspace(LAG_KM, max(km.max(), MAX_PAIR_DISTANCE_KM) / 2, 25):
        design = (
            np.column_stack([np.ones_like(km), 1 - np.exp(-km / range_km)])
            * weights[:, None]
        )
        coefficients = np.maximum(
            np.linalg.lstsq(design, semivariance * weights)[0], _MIN_VARIANCE
        )
        fits.append(
            (
                np.linalg.norm(design @ coefficients - semivariance * weights),
                *coefficients,
                range_km,
            )
        )
    return Variogram(*map(float, min(fits)[1:]))


def _to_cartesian(longitude: np.ndarray, latitude: np.ndarray) -> dict[str, np.ndarray]:
    lon_rad = np.radians(longitude)
    lat_rad = np.radians(latitude)
    xy_radius = EARTH_RADIUS_KM * np.cos(lat_rad)
    return {
        "x": xy_radius * np.cos(lon_rad),
        "y": xy_radius * np.sin(lon_rad),
        "z": EARTH_RADIUS_KM * np.sin(lat_rad),
    }


def _solve(
    supports: np.ndarray, target_distances: np.ndarray, variogram: Variogram
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the kriging system for each target's estimate and variance, given its distances to the supports."""
    num_supports = len(supports)
    support_distances = km_between(supports, supports)
    # The last row and column constrain the weights to sum to one.
    system = np.ones((num_supports + 1, num_supports + 1))
    system[:num_supports, :num_supports] = variogram.covariance(
        support_distances
    ) + variogram.nugget * np.eye(num_supports)
    system[num_supports, num_supports] = 0.0
    rhs = np.vstack(
        [variogram.covariance(target_distances), np.ones(target_distances.shape[1])]
    )
    weights = np.linalg.solve(system, rhs)
    variance = variogram.nugget + variogram.sill - (weights * rhs).sum(axis=0)
    return supports["value"] @ weights[:num_supports], np.maximum(variance, 0.0)


def _aggregate_by_distance(tile_supports: DataFrame) -> DataFrame:
    """Aggregate the supports outside each tile into cubes with sides up to half their distance from it."""
    lon_rad, lat_rad = (
        radians((col(name) + 0.5) / TILES_PER_DEGREE) for name in ("column", "row")
    )
    centre = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    half_diagonal_km = EARTH_RADIUS_KM * math.radians(math.sqrt(0.5) / TILES_PER_DEGREE)
    tile_distance_km = (
        length_km(
            *(
                col(axis) - EARTH_RADIUS_KM * component
                for axis, component in zip(AXES, centre)
            )
        )
        - half_diagonal_km
    )
    coarsening_level = floor(
        log2(greatest(tile_distance_km / 2 / SUPPORT_KM, lit(1.0)))
    )
    coarse_cube = (floor(col(f"cube.{axis}") / F.pow(2, "doublings")) for axis in AXES)
    return (
        tile_supports.withColumn("doublings", coarsening_level)
        .groupBy(*_TILE_DAY_KEYS, "doublings", *coarse_cube)
        .agg(
            F.sum("stations").alias("stations"),
            *(avg(name).alias(name) for name in ("value", *AXES)),
        )
    )


def krige_grid(
    supports: DataFrame, variogram: Variogram, nodes_per_degree: int, radius_km: float
) -> DataFrame:
    """Compute the daily ``estimate`` and ``variance`` at each node of the tiles within ``radius_km`` of a support.

    ``variance`` is the prediction error variance for a new station at the node, including noise. ``stations``
    is the number of contributing stations, and ``nearest_km`` is the distance to the nearest support.
    """
    if nodes_per_degree % TILES_PER_DEGREE:
        raise ValueError(f"nodes_per_degree must be a multiple of {TILES_PER_DEGREE}")
    nodes_per_side = nodes_per_degree // TILES_PER_DEGREE
    lon_offsets, lat_offsets = np.indices((nodes_per_side, nodes_per_side)).reshape(
        2, -1
    )

    def estimate_tile(block: np.ndarray) -> tuple[np.ndarray, ...]:
        longitude = (
            block["column"][0] * nodes_per_side + lon_offsets
        ) / nodes_per_degree
        latitude = (block["row"][0] * nodes_per_side + lat_offsets) / nodes_per_degree
        distances = km_between(block, _to_cartesian(longitude, latitude))
        return (
            longitude,
            latitude,
            *_solve(block, distances, variogram),
            distances.min(axis=0),
        )

    # Replication greatly increases the row count, so repartition before aggregating, keeping each tile together.
    tile_supports = _replicate_to_tiles(supports, radius_km)
    tile_supports = tile_supports.repartition(
        estimate_num_partitions(supports.sparkSession, tile_supports.count()),
        *_TILE_DAY_KEYS,
    )
    tiles = (
        _aggregate_by_distance(tile_supports)
        .groupBy(*_TILE_DAY_KEYS)
        .agg(
            F.sum("stations").alias("stations"),
            sort_array(collect_list(struct(*AXES, "value", "column", "row"))).alias(
                "known"
            ),
        )
    )
    result_schema = build_double_schema(
        ["longitude", "latitude", "estimate", "variance", "nearest_km"]
    )
    return map_blocks(tiles, ["known"], estimate_tile, result_schema).drop(
        "column", "row"
    )
