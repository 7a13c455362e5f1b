"""Test that balanced sampling preserves inclusion probabilities and totals, and that the mix meets its targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from brisa.llm import cube, mixing
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    words,
)


@pytest.mark.parametrize(
    "sizes",
    [
        np.arange(3_000) ** 2,
        np.full(3_000, 7),
        np.arange(3_000) % 2,
        np.eye(1, 3_000)[0],
    ],
)
def test_flight_phase_preserves_expected_count_and_total_size(sizes):
    rng = np.random.default_rng(0)
    probs = rng.random(len(sizes))
    sizes = sizes.astype(float)
    flight_probs = cube.run_flight_phase(probs, sizes, rng)
    assert np.count_nonzero(flight_probs % 1) <= cube.MAX_UNDECIDED_AFTER_FLIGHT
    assert (flight_probs.sum(), flight_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )
    selected = cube.run_landing_phase(flight_probs, sizes, rng)
    assert set(selected) == {0, 1} and abs(selected.sum() - probs.sum()) < 1
    assert abs((selected - probs) @ sizes) <= sizes.max()


def test_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    probs = rng.uniform(0.05, 0.95, 150)
    sizes = rng.lognormal(5, 1, 150).round()
    inclusion_rates = np.mean(
        [
            cube.run_landing_phase(cube.run_flight_phase(probs, sizes, rng), sizes, rng)
            for _ in range(200)
        ],
        axis=0,
    )
    z_scores = (inclusion_rates - probs) / np.sqrt(probs * (1 - probs) / 200)
    assert np.abs(z_scores).max() < 4.5 and z_scores.std() < 1.25


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = documents(
        spark,
        [
            (1, "", source)
            for source in ("b", None, "é", "B", "", "b", "\U0001f642", "\uff41")
        ],
    )
    weights = dict(mixing.assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        "\uff41": 2,
        "\U0001f642": 1,
        None: 5,
    }


def test_redistributes_shortfall_of_small_sources(spark):
    sizes = {"a": 10, "b": 100, "c": 880, "d": 0, "e": 10}
    docs_df = documents(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    weights_df = spark.createDataFrame(
        [("a", 5), ("b", 2), ("c", 1), ("d", 5), ("f", 9)], "source string, weight int"
    )
    plan_rows = mixing.plan_mix(docs_df, weights_df).collect()
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}
    )
    assert {row.source: row.copies for row in plan_rows} == {
        "a": 3,
        "b": 3,
        "c": 1,
        "d": 0,
        "e": 0,
    }


def test_large_source_is_sampled_in_blocks_independent_of_partitioning(spark, cramped):
    rng = random.Random(3)
    sources = ["hot", "hot", "hot", "b", "c", None]
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for i in range(3_000)
    ]
    rows += [rows[0]] * 1_000
    plans = [
        mixing.plan_mix(
            docs_df, mixing.assign_cyclic_weights(docs_df, (1, 2, 3)), block_rows=256
        ).collect()
        for docs_df in (documents(spark, rows), documents(cramped, rows[::-1]))
    ]
    assert Counter(plans[0]) == Counter(plans[1]) and len(plans[0]) == len(rows)
    for source in ("hot", "b", "c", None):
        source_rows = [row for row in plans[0] if row.source == source]
        epochs = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(
            len(words(row[1])) for row in rows if row[2] == source
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.002
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            epochs * len(source_rows), abs=1
        )
        assert {row.copies for row in source_rows} <= {int(epochs), int(epochs) + 1}


def test_mix_matches_plan_for_edge_case_rows(spark):
    docs_df = documents(spark, make_edge_case_rows())
    plan_df = mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (5, 2, 1)))
    plan_rows = plan_df.collect()
    mixed_rows = mixing.apply_mix(docs_df, plan_df).collect()
    sizes = Counter((row[0], len(words(row[1]))) for row in make_edge_case_rows())
    assert Counter((row.doc_id, row.size) for row in plan_rows) == sizes
    assert max(row.copies for row in plan_rows) == 3
    expected = Counter(
        (row.doc_id, row.source, row.size)
        for row in plan_rows
        for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source, len(words(row.text))) for row in mixed_rows)
        == expected
    )
    assert_extra_columns_preserved(mixed_rows)


def test_mixing_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        mixing.apply_mix(
            docs_df,
            mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, (1,))),
        ).collect()
        == []
    )
