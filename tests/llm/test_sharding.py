"""Test min-cost flow against brute-force assignment, and check that resharding is lossless."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brisa.llm import sharding
from tests.llm.made_up import (
    COLLIDING_COLUMNS,
    to_arrow_table,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("seed", range(5))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    for _ in range(40):
        senders = rng.integers(4, size=6)
        receivers = rng.integers(3, size=6)
        costs = rng.integers(6, size=(4, 3))
        supplies = np.bincount(senders, minlength=4)
        demands = np.bincount(receivers, minlength=3)
        flow = sharding.min_cost_flow(supplies, demands, costs)
        assert (
            flow.min() >= 0
            and (flow.sum(axis=1) == supplies).all()
            and (flow.sum(axis=0) == demands).all()
        )
        assert (flow * costs).sum() == costs[
            senders, np.array(list(permutations(receivers)))
        ].sum(axis=1).min()


def test_transfer_plan_moves_only_surplus_bytes():
    sizes = np.random.default_rng(0).integers(10**12, size=300)
    flow = sharding.plan_transfers(sizes.tolist(), [1] * 200)
    assert np.ptp(flow.sum(axis=0)) <= 1
    assert (flow.diagonal() == np.minimum(sizes[:200], flow.sum(axis=0))).all()


def make_shards(spark, output_dir, *rows_per_file):
    output_dir.mkdir()
    for file_index, rows in enumerate(rows_per_file):
        table = to_arrow_table(rows)
        for name in (*COLLIDING_COLUMNS, "_metadata"):
            table = table.append_column(
                name, pa.array([name] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"part {file_index} [é].parquet")
    return sharding.Shards.of_table(spark.read.parquet(str(output_dir)))


def assert_shards_contain(shards, expected_rows):
    actual = shards.read().collect()
    assert Counter((row.doc_id, row.text, row.source) for row in actual) == Counter(
        expected_rows
    )
    assert all(
        row[name] == name
        for row in actual
        for name in (*COLLIDING_COLUMNS, "_metadata")
        if name not in ("shard", "slot")
    )
    for shard, size in enumerate(shards.sizes()):
        shard_rows = [row for row in actual if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(len((row.text or "").encode()) + 1 for row in shard_rows) == size
    return {row.doc_id: (row.shard, row.slot) for row in actual}


def test_reshard_preserves_slots_of_unmoved_rows_and_reuses_unaffected_files(
    spark, tmp_path
):
    rows = [(i, generate_text(i, 5 + i % 20), "web") for i in range(1_000)]
    original = make_shards(spark, tmp_path / "old", rows[:50], rows[50:750], rows[750:])
    grown = sharding.reshard(original, [2, 3, 1, 2], str(tmp_path / "grown"))
    before = assert_shards_contain(original, rows)
    after = assert_shards_contain(grown, rows)
    assert grown.sizes() == pytest.approx(
        [sum(original.sizes()) * weight / 8 for weight in (2, 3, 1, 2)], abs=200
    )
    assert (
        grown.files[1][0] == original.files[1][0]
        and grown.files[2][0] == original.files[2][0]
    )
    assert {before[i][0] for i in before if after[i] != before[i]} == {0}
    assert all(after[i] == before[i] for i in before if after[i][0] == 0)

    shrunk = sharding.reshard(grown, [1, 1], str(tmp_path / "shrunk"))
    assert_shards_contain(shrunk, rows)
    assert abs(np.diff(shrunk.sizes())[0]) < 200
    assert (
        sharding.reshard(shrunk, shrunk.sizes(), str(tmp_path / "same")).files
        == shrunk.files
    )
    assert not (tmp_path / "same").exists()


def test_reshard_balances_edge_case_rows_and_many_duplicates(cramped, tmp_path):
    rows = make_edge_case_rows() + [(None, generate_text("copied", 300), None)] * 1_000
    resharded = sharding.reshard(
        make_shards(cramped, tmp_path / "old", rows, []), [1] * 8, str(tmp_path / "new")
    )
    assert_shards_contain(resharded, rows)
    assert max(resharded.sizes()) < 1.02 * min(resharded.sizes())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "one row"])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    resharded = sharding.reshard(
        make_shards(spark, tmp_path / "old", rows), [1] * 8, str(tmp_path / "new")
    )
    assert len(resharded.files) == 8
    assert_shards_contain(resharded, rows)
