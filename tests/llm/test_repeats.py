"""Test suffix arrays against naive sorting, and repeated spans against a brute-force window scan."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brisa.llm import repeats
from brisa.llm.suffix_array import build_suffix_arrays
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes)


@settings(deadline=None, max_examples=200)
@given(st.lists(small_alphabet_bytes | st.binary(max_size=30), min_size=1, max_size=5))
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + pos
            for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
        ]
    actual = build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([len(text) for text in texts]),
    )
    assert actual.tolist() == expected


def test_suffix_array_of_fibonacci_word():
    previous, word = b"a", b"ab"
    while len(word) < 2_000:
        previous, word = word, word + previous
    actual = build_suffix_arrays(np.frombuffer(word, np.uint8), np.array([len(word)]))
    assert actual.tolist() == sorted(range(len(word)), key=lambda pos: word[pos:])


def test_suffix_arrays_with_multi_digit_slot_indices():
    texts = [generate_text(i, 5 + 3 * i).encode() for i in range(150)] + [
        b"a" * 3_000,
        b"ab" * 1_500,
        b"",
    ]
    expected = []
    for text in texts:
        expected += [
            len(expected) + pos
            for pos in sorted(range(len(text)), key=lambda pos: text[pos:])
        ]
    actual = build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8),
        np.array([len(text) for text in texts]),
    )
    assert len(expected) > 1 << 17 and actual.tolist() == expected


@pytest.mark.parametrize(
    "routing", repeats._routing_configs(100) + repeats._routing_configs(7)
)
def test_each_window_has_one_anchor_and_duplicate_windows_share_a_repeated_anchor(
    routing,
):
    shared = generate_text("shared", 9_000)
    texts = [
        text.encode()
        for text in (
            shared,
            "x" * 100,
            "y" * 101,
            f"{generate_text(1, 30)} {shared}",
            "ab" * 200,
        )
    ]
    indices = np.arange(len(texts))
    batch = pa.record_batch(
        [indices, indices, indices, pa.array(texts)], ["id", "tie", "start", "bytes"]
    )
    runs = [
        tuple(run.values())
        for run in repeats._find_anchor_runs(batch, routing).to_pylist()
    ]
    anchors = {}
    covered = []
    anchor_counts = Counter(run[-1] for run in runs)
    for doc_id, _, _, start, num_windows, anchor in dict.fromkeys(runs):
        for pos in range(start, start + num_windows):
            covered.append((doc_id, pos))
            window = texts[doc_id][pos : pos + routing.window]
            assert (
                window not in anchors
                or anchors[window] == anchor
                and anchor_counts[anchor] > 1
            )
            anchors[window] = anchor
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - routing.window + 1)
    ]


def test_build_passages_releases_batch_memory():
    def count_passages():
        runs = [{"first": 0, "windows": 9, "bucket": 1}]
        row = {"id": 1, "tie": 1, "start": 0, "bytes": bytes(1 << 20), "runs": runs}
        return sum(
            map(
                len,
                repeats._build_passages(
                    [pa.RecordBatch.from_pylist([row])],
                    repeats._routing_configs(100)[0],
                ),
            )
        )

    baseline_bytes = pa.total_allocated_bytes()
    assert (
        count_passages() == 1 and pa.total_allocated_bytes() - baseline_bytes < 1 << 19
    )


def spans_by_brute_force(rows, window_size):
    seen, spans = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for pos in range(len(data) - window_size + 1):
            if (window := data[pos : pos + window_size]) in seen:
                covered[pos : pos + window_size] = b"\1" * window_size
            seen.add(window)
        spans[doc_id, text] = [run.span() for run in re.finditer(b"\1+", covered)]
    return spans


def assert_spans_match_brute_force(spark, rows, window_size):
    spans_df = repeats.with_repeated_spans(documents(spark, rows), window_size)
    actual = spans_df.withColumn("kept", repeats.bytes_outside_spans()).collect()
    expected = spans_by_brute_force(rows, window_size)
    assert len(actual) == len(rows)
    for row in actual:
        assert list(map(tuple, row.spans)) == expected[row.doc_id, row.text], row.doc_id
        removed_positions = {
            pos for start, end in row.spans for pos in range(start, end)
        }
        expected_bytes = bytes(
            byte
            for pos, byte in enumerate((row.text or "").encode())
            if pos not in removed_positions
        )
        assert row.kept == (None if row.text is None else expected_bytes)
    assert_extra_columns_preserved(actual, but="spans")


def test_spans_with_boundaries_duplicates_and_edge_case_rows(spark):
    base_text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [
        (1, base_text),
        (2, f"<{base_text[:99]}>"),
        (3, f"[{base_text[100:200]}]"),
        (4, base_text[200:] + base_text[:100]),
        (5, "(" + base_text[:60]),
        (6, base_text[60:120] + ")"),
        (7, generate_text(7, 400)),
        (8, generate_text(7, 400).replace(" ba ", " bo ")),
        (None, generate_text(7, 400)),
        (9, generate_text(9, 30) * 5),
    ]
    assert_spans_match_brute_force(spark, rows + make_edge_case_rows(), 100)


def test_frequent_passage_is_partitioned_into_bounded_buckets(cramped, monkeypatch):
    calls = []
    shared_passages = repeats._shared_passages
    monkeypatch.setattr(
        repeats,
        "_shared_passages",
        lambda *args: calls.append(args) or shared_passages(*args),
    )
    rows = [
        (
            i,
            f"{generate_text(i, 12)} {generate_text('quoted', 20)} {generate_text(-i - 1, 12)}",
        )
        for i in range(400)
    ]
    assert_spans_match_brute_force(
        cramped, rows + [(1_000 + i, rows[i % 3][1]) for i in range(200)], 100
    )
    assert len(calls) == 3


def test_short_windows_over_binary_alphabet(spark):
    rng = random.Random(2)
    assert_spans_match_brute_force(
        spark,
        [(i, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for i in range(60)],
        11,
    )


def test_span_removal_preserves_rows_columns_and_utf8_boundaries(spark):
    shared = generate_text("shared", 30)
    rows = [
        (1, f"é{shared}é"),
        (2, f"one ©{shared}è two"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = repeats.remove_repeated_spans(docs_df)
    actual = sorted(deduplicated_df.collect())
    assert deduplicated_df.columns == docs_df.columns
    assert [row.text for row in actual] == [rows[0][1], "one  two", "", None, ""]
    assert_extra_columns_preserved(actual)


def test_empty_input(spark):
    assert repeats.remove_repeated_spans(documents(spark, [])).collect() == []
