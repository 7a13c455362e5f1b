"""Tests comparing proximity searches with brute force on clustered, scattered and collinear points."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from brisa.operators import components, graphs, medians
from brisa.operators.blocks import get_block_rows
from brisa.operators.graphs import label_components, shortest_hops_from_seeds
from brisa.operators.proximity import (
    find_candidate_chunk_pairs,
    assign_chunks,
    nearest_within,
)
from brisa.plans.spatial.calibration import fit_corrections
from brisa.plans.spatial.network import compute_hops_to_reference, cluster_into_sites
from brisa.schemas import (
    BIGINT,
    REFERENCE_GRADE,
    STATIONS_SCHEMA,
    build_double_schema,
    build_schema,
)
from tests.samples import make_df, rows_of, station


@pytest.fixture(scope="module")
def town() -> list[dict]:
    rng = Random(5)
    positions = [(rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(80)]
    positions += [(rng.uniform(-1.5, 1.5), rng.uniform(-1, 1)) for _ in range(160)]
    return [
        station(location_id, *position)
        for location_id, position in enumerate(positions)
    ]


def points(spark, stations):
    return make_df(spark, stations, STATIONS_SCHEMA).withColumnRenamed(
        "location_id", "point"
    )


def compute_pairwise_distances(stations) -> np.ndarray:
    lon, lat = np.radians([[row["longitude"], row["latitude"]] for row in stations]).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return (
        2
        * 6371
        * np.arcsin(np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) / 2)
    )


def test_shortest_hops_match_breadth_first_search(cramped, town):
    adjacency = compute_pairwise_distances(town) <= 0.3
    expected = {seed: (0, seed) for seed in (100, 200)}
    frontier, hops = list(expected), 0
    while frontier:
        hops, previous_frontier = hops + 1, frontier
        frontier = [
            int(point)
            for point in np.flatnonzero(adjacency[previous_frontier].any(axis=0))
            if point not in expected
        ]
        for point in frontier:
            expected[point] = hops, min(
                expected[source][1]
                for source in previous_frontier
                if adjacency[source, point]
            )
    labels_df = shortest_hops_from_seeds(
        points(cramped, town).withColumn("is_seed", col("point").isin(100, 200)), 0.3
    )
    assert {
        point: (cost, label) for point, cost, label in labels_df.collect()
    } == expected
    assert 100 < len(expected) < len(town)


def test_component_labels_match_brute_force_label_propagation(cramped, town):
    adjacency = compute_pairwise_distances(town) <= 0.15
    labels = np.arange(len(town))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(town)).min(axis=1)
    ):
        labels = next_labels
    assert (
        rows_of(label_components(points(cramped, town), 0.15))
        == list(enumerate(labels))
        and len(set(labels)) > 10
    )


def test_long_station_chain_clusters_into_one_site_in_few_iterations(
    spark, monkeypatch
):
    iterations = []
    original_are_stars = components._are_stars
    monkeypatch.setattr(
        components,
        "_are_stars",
        lambda edges_df: iterations.append(1) or original_are_stars(edges_df),
    )
    chain = [
        station(location_id, 0.9 * index)
        for index, location_id in enumerate(Random(1).sample(range(16_000), 16_000))
    ]
    assert rows_of(
        cluster_into_sites(make_df(spark, chain, STATIONS_SCHEMA))
        .drop("location_id")
        .distinct()
    ) == [(0, 16_000)]
    assert len(iterations) <= 8


def test_median_search_distance_computations_scale_subquadratically(monkeypatch):
    def count_distance_computations(num_points: int) -> int:
        rng = np.random.default_rng(num_points)
        distance_counts = []
        fields = [(name, float) for name in ("x", "y", "z", "value")] + [
            ("before", int),
            ("after", int),
        ]
        cluster = np.zeros(num_points, fields)
        cluster["x"], cluster["y"] = rng.normal(0, 3, (2, num_points))
        cluster["value"] = np.sort(rng.integers(500, size=num_points))
        monkeypatch.setattr(
            medians,
            "km_between",
            lambda *args: distance_counts.append(
                (km := original_km_between(*args)).size
            )
            or km,
        )
        x, y, _, low, middle, high, total = medians._search(cluster, cluster, 5.0)
        for i in rng.integers(num_points, size=200):
            neighbor_values = cluster["value"][
                np.hypot(cluster["x"] - x[i], cluster["y"] - y[i]) <= 5.0
            ]
            assert total[i] == len(neighbor_values) and [
                low[i],
                middle[i],
                high[i],
            ] == list(neighbor_values[len(neighbor_values) // 2 - 1 :][:3])
        return sum(distance_counts)

    original_km_between = medians.km_between
    baseline_cost = count_distance_computations(8_000)
    doubled_input_cost = count_distance_computations(16_000)
    assert (
        doubled_input_cost < 3.1 * baseline_cost and doubled_input_cost < 16_000**2 / 5
    )


def test_chunk_size_is_bounded_and_distant_pairs_are_pruned(cramped, town):
    chunked_df = assign_chunks(points(cramped, town))
    sizes = [size for _, size in chunked_df.groupBy("chunk").count().collect()]
    pairs_df = find_candidate_chunk_pairs(chunked_df, chunked_df, 0.3)
    assert max(sizes) <= get_block_rows(cramped) and sum(sizes) == len(town)
    assert (
        0
        < pairs_df.filter("at_most <= 0.3 AND one != other").count()
        < pairs_df.count()
        < len(sizes) ** 2
    )


def test_nearest_neighbor_matches_brute_force(cramped, town):
    queries, targets = town[::2], town[1::2]
    distances_km = compute_pairwise_distances(town)[::2, 1::2]
    expected = [
        (2 * i, 2 * int(distances_km[i].argmin()) + 1)
        for i in range(len(queries))
        if distances_km[i].min() <= 0.25
    ]
    assert (
        rows_of(
            nearest_within(points(cramped, queries), points(cramped, targets), 0.25)
        )
        == expected
    )
    assert len(expected) < len(queries)


def test_nearest_neighbor_breaks_ties_by_smallest_id(spark):
    targets_df = points(
        spark, [station(7, 33.0), station(5, 27.0), station(6, 30.0, 3.0)]
    )
    assert rows_of(
        nearest_within(points(spark, [station(1, 30.0)]), targets_df, 3.0)
    ) == [(1, 5)]


def test_long_station_chain_is_traversed_across_chunks_and_regions(spark, monkeypatch):
    chain = [
        station(4_000 - n, 0.9 * n, sensor_type=REFERENCE_GRADE if n == 0 else None)
        for n in range(3_000)
    ]
    stations_df = make_df(spark, [*chain, station(1, -1.1)], STATIONS_SCHEMA)
    assert set(rows_of(cluster_into_sites(stations_df), "site_id", "site_size")) == {
        (1_001, 3_000),
        (1, 1),
    }
    expected_hops = [
        (location_id, 4_000 - location_id, 4_000) for location_id in range(1_001, 4_001)
    ]
    materialized_dfs = []
    original_written = graphs.written
    monkeypatch.setattr(
        graphs,
        "written",
        lambda df: materialized_dfs.append(original_written(df))
        or materialized_dfs[-1],
    )
    assert rows_of(compute_hops_to_reference(stations_df, km=1.0)) == [
        (1, None, None),
        *expected_hops,
    ]
    frontier_sizes = [df.count() for df in materialized_dfs if "cost" in df.columns]
    assert len(frontier_sizes) > 3 and sum(frontier_sizes) == 2_999


def test_corrections_match_least_squares_and_require_unique_solution(spark):
    rng = np.random.default_rng(1)
    pm25, humidity = rng.uniform(0, 90, (2, 60))
    reference_pm25 = 3 + 0.6 * pm25 - 0.08 * humidity + rng.normal(0, 1, 60)
    series = {
        1: (pm25, humidity),
        2: (pm25, np.full(60, 33.3)),
        3: (pm25, 0.3 * pm25 + 7),
        4: (pm25[:47], humidity),
    }
    rows = [
        {
            "location_id": location_id,
            "anchor_id": 9,
            "pm25": p,
            "humidity": h,
            "truth": t,
        }
        for location_id, columns in series.items()
        for p, h, t in zip(*columns, reference_pm25)
    ]
    schema = build_schema(
        build_double_schema(["pm25", "humidity", "truth"]),
        location_id=BIGINT,
        anchor_id=BIGINT,
    )
    fitted_row, *singular_rows = rows_of(fit_corrections(make_df(spark, rows, schema)))
    coefficients, residual_sum_squares, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(60), pm25, humidity]), reference_pm25
    )
    assert fitted_row == pytest.approx(
        (1, 9, 60, *coefficients, np.sqrt(residual_sum_squares[0] / 60))
    )
    assert singular_rows == [
        (location_id, 9, 60, None, None, None, None) for location_id in (2, 3)
    ]
