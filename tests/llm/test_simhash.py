"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from brisa.llm import simhash
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    words,
)


@cache
def fingerprint_by_hand(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_by_brute_force(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def make_corpus():
    near_duplicates = [
        (100 + i, f"{generate_text('base', 900)} {generate_text(i, i)}")
        for i in range(40)
    ]
    short_docs = [
        (1, "One TWO three"),
        (2, "one two\nthree "),
        (3, "É"),
        (4, "é"),
        (5, "a b c d e"),
    ]
    return [
        *short_docs,
        *near_duplicates,
        *((200 + i, generate_text(i, 80)) for i in range(40)),
        *make_edge_case_rows(),
    ]


def get_groups_and_min_ids(rows):
    groups = groups_by_brute_force([fingerprint_by_hand(row[1]) for row in rows], 4)
    ids_by_group = {
        group: [
            row[0]
            for row, label in zip(rows, groups)
            if label == group and row[0] is not None
        ]
        for group in groups
    }
    return groups, {
        group: min(doc_ids, default=None) for group, doc_ids in ids_by_group.items()
    }


def test_groups_match_brute_force_with_edge_case_rows(spark):
    rows = make_corpus()
    groups, min_ids = get_groups_and_min_ids(rows)
    actual = simhash.find_near_duplicate_groups(documents(spark, rows)).collect()
    expected = [
        (row[0], fingerprint_by_hand(row[1]), min_ids[group])
        for row, group in zip(rows, groups)
    ]
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == Counter(expected)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 100
            }
        )
        > 5
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_corpus()
    deduplicated = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        get_groups_and_min_ids(rows)[1].values()
    )
    assert_extra_columns_preserved(deduplicated)


def test_large_exact_and_near_duplicate_groups_are_salted_and_remain_intact(cramped):
    exact_duplicates = [(1_000 + i, generate_text("copied", 50)) for i in range(90)]
    near_duplicates = [
        (2_000 + i, f"{generate_text('edited', 900)} {generate_text(i, 6)}")
        for i in range(90)
    ]
    rows = [*exact_duplicates, *near_duplicates, *make_corpus()]
    groups, min_ids = get_groups_and_min_ids(rows)
    result_df = simhash.find_near_duplicate_groups(
        documents(cramped, rows), cell_rows=40
    )
    expected = Counter((row[0], min_ids[group]) for row, group in zip(rows, groups))
    assert (
        Counter((row.doc_id, row.component_id) for row in result_df.collect())
        == expected
    )
    assert set(
        re.findall(
            r"hashpartitioning\((\w+)#\w+, _shard#", get_executed_plan(result_df)
        )
    ) == {"component", "fingerprint"}


def test_fingerprint_of_text_spanning_multiple_shingle_batches():
    text = "a b " * 40_000 + generate_text(0, 100)
    assert int.from_bytes(
        simhash._compute_fingerprint(text.encode(), 4), "little"
    ) == fingerprint_by_hand(text)


def generate_adversarial_fingerprints(max_distance):
    """Generate a long chain at the maximum Hamming distance, pairs just beyond it, and a dense cluster."""
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(300):
        chain.append(flip_random_bits(chain[-1], max_distance))
    dense_cluster = [flip_random_bits(centre, rng.randint(1, 8)) for _ in range(300)]
    return sorted(
        {
            *chain,
            *dense_cluster,
            *(flip_random_bits(value, max_distance + 1) for value in chain),
            0,
            2**63,
            2**64 - 1,
        }
    )


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    )


@pytest.mark.parametrize("distance, cell_rows", [(4, 32), (1, 1_024), (7, 1_024)])
def test_connected_components_match_brute_force(spark, distance, cell_rows):
    values = generate_adversarial_fingerprints(distance)
    clustered = simhash.cluster_fingerprints(
        make_fingerprints_df(spark, values), distance, cell_rows
    ).collect()
    components = {value % 2**64: component for value, component in clustered}
    pairs = set(
        zip(
            groups_by_brute_force(values, distance),
            (components[value] for value in values),
        )
    )
    assert (
        len(pairs)
        == len({group for group, _ in pairs})
        == len(set(components.values()))
    )


def test_dense_cluster_is_partitioned_into_bounded_cells(spark):
    cells_df = simhash._partition_into_cells(
        make_fingerprints_df(spark, generate_adversarial_fingerprints(4)), 4, 40
    )
    assert cells_df.groupBy("mask", "bits").count().agg(F.max("count")).first()[0] <= 40


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
