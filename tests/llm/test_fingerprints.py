"""Test MinHash fingerprints against a reference implementation and exact Jaccard similarities."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from brisa.llm.fingerprints import MinHash, as_hex, with_fingerprints
from brisa.llm.successors import with_successors
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    words,
)


def chained_hash(*parts):
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value


def shingles(text):
    tokens = words((text or "").lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def reference_fingerprint(text, scheme):
    min_hash_by_bin = {}
    for hash_value in sorted(
        chained_hash(*map(str.encode, shingle)) >> 2 for shingle in shingles(text)
    ):
        min_hash_by_bin.setdefault(hash_value * scheme.bins >> 62, hash_value)
    packed = 0
    for bin_id, probes in enumerate(scheme.probes()):
        hash_value = next(
            min_hash_by_bin[probe] for probe in probes if probe in min_hash_by_bin
        )
        if bin_id not in min_hash_by_bin:
            hash_value = chained_hash(
                hash_value.to_bytes(8, "little"), bin_id.to_bytes(4, "little")
            )
        packed = packed << scheme.bits | hash_value % 2**scheme.bits
    return f"{packed:0{scheme.bins * scheme.bits // 4}x}"


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=64, bits=1), MinHash(bins=4, bits=32)]
)
def test_fingerprints_match_reference_for_varied_lengths_and_edge_cases(spark, scheme):
    rows = [
        (length, generate_text(length, length))
        for length in (1, 4, 5, 6, 20, 200, 2_000)
    ] + make_edge_case_rows()
    fingerprinted_df = with_fingerprints(documents(spark, rows), scheme)
    result = fingerprinted_df.withColumn(
        "fingerprint", as_hex(col("fingerprint"))
    ).collect()
    assert [row.fingerprint for row in result] == [
        reference_fingerprint(row[1], scheme) for row in rows
    ]
    assert_extra_columns_preserved(result, but="fingerprint")


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=256, bits=1)])
def test_similarity_estimate_is_unbiased_for_long_and_short_texts(spark, scheme):
    cases = [(400, 0), (300, 100), (100, 200), (14, 5), (0, 200), (0, 3)]
    pairs = [
        (
            case_id,
            *(
                f"{generate_text((i, 'both'), num_shared)} {generate_text((i, side), num_unshared)}"
                for side in "ab"
            ),
        )
        for case_id, (num_shared, num_unshared) in enumerate(cases)
        for i in range(60)
    ]
    similarity = scheme.likeness(
        scheme.fingerprint(col("text")), scheme.fingerprint(col("source"))
    )
    estimated = np.reshape(
        documents(spark, pairs).select(similarity).collect(), (len(cases), -1)
    )
    shingle_sets = [(shingles(left), shingles(right)) for _, left, right in pairs]
    exact = np.reshape(
        [len(left & right) / len(left | right) for left, right in shingle_sets],
        estimated.shape,
    )
    assert (estimated[0] == 1).all() and estimated.min() >= 0
    assert (
        np.abs((estimated - exact).mean(axis=1)).max() < 0.04
        and np.abs(estimated - exact).max() < 0.25
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    scheme = MinHash()
    similarity = scheme.likeness(
        scheme.fingerprint(lit("text")), lit(None).cast("array<bigint>")
    )
    assert spark.range(1).select(similarity).first() == (None,)


@pytest.mark.parametrize("count", [0, 1, 2, 300])
def test_successors_follow_id_order_and_wrap_around(spark, count):
    ids = [(i - 100) ** 3 for i in range(count)]
    paired_df = with_successors(
        documents(spark, [(i, str(i)) for i in reversed(ids)]), with_fingerprints
    )
    result = sorted(paired_df.collect())
    assert [(row.doc_id, row.next_doc_id, row.next_text) for row in result] == [
        (doc_id, next_doc_id, str(next_doc_id))
        for doc_id, next_doc_id in zip(ids, ids[1:] + ids[:1])
    ]
    assert [row.next_fingerprint for row in result] == [
        row.fingerprint for row in result[1:] + result[:1]
    ]


def test_successors_use_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(
        with_successors(
            spark.read.parquet(f"{data_dir}/documents.parquet"), with_fingerprints
        )
    )
    assert plan.count("Exchange") == 1 and plan.count("regexp_extract_all") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "SinglePartition"))


def test_successors_of_edge_case_rows_form_single_cycle(cramped):
    result = with_successors(documents(cramped, make_edge_case_rows())).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (row[0], row[1] or "") for row in make_edge_case_rows()
    )
    successors = {row[:2]: row[2:] for row in result}
    cycle = [next(document for document in successors if document[0] == -(2**63))]
    for _ in successors:
        cycle.append(successors[cycle[-1]])
    ids = [doc_id for doc_id, _ in cycle[:-1]]
    assert (
        cycle[0] == cycle[-1]
        and set(cycle) == set(successors)
        and len(set(result)) == len(successors)
    )
    assert ids == sorted(ids[:-2]) + [None, None]
