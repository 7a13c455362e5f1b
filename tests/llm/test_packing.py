"""Test best-fit packing against a brute-force scan of all bins, and check that it round-trips losslessly."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split

from brisa.llm import packing
from tests.llm.made_up import documents, make_edge_case_rows, generate_text, words

RIVALS = [("a", None), ("c", "c")]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([*"abcd", None]),
            st.none() | st.integers(0, 5),
        )
    )
)
def test_best_fit_selects_tightest_bin_without_conflict(pieces):
    block = pa.table(
        {
            name: [piece[i] for piece in pieces]
            for i, name in enumerate(("n_tokens", "source", "cluster"))
        }
    )
    bins = defaultdict(list)
    placements = packing._pack_best_fit(
        packing._encode_pieces(block, RIVALS), capacity=12, max_sources=2
    )
    for (length, source, cluster), (bin_id, offset) in zip(
        pieces, placements, strict=True
    ):
        feasible_bin_loads = {
            candidate_id: sum(other[0] for other in bin_pieces)
            for candidate_id, bin_pieces in bins.items()
            if sum(other[0] for other in bin_pieces) + length <= 12
            and len({source, *(other[1] for other in bin_pieces)}) <= 2
            and not any(
                (source, other[1]) in RIVALS or (other[1], source) in RIVALS
                for other in bin_pieces
            )
            and (cluster is None or all(other[2] != cluster for other in bin_pieces))
        }
        assert offset == max(feasible_bin_loads.values(), default=0)
        assert (
            feasible_bin_loads[bin_id] == offset
            if feasible_bin_loads
            else bin_id == len(bins)
        )
        bins[bin_id].append((length, source, cluster))


def test_packing_round_trips_every_document(spark):
    rows = [
        (i, generate_text(i, i * 7 % 150), f"source {i % 9}") for i in range(200)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    plan_df = packing.plan_packing(
        docs_df, capacity=64, max_sources=2, block_pieces=200
    )
    sequences = {
        row.sequence_id: row
        for row in packing.pack_sequences(docs_df, plan_df, capacity=64).collect()
    }
    reconstructed = defaultdict(list)
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(plan_df.collect(), key=lambda piece: piece.first_token):
        tokens = (
            sequences[piece.sequence_id].tokens[piece.offset :][: piece.n_tokens]
            if piece.n_tokens
            else []
        )
        reconstructed[piece.doc_id, piece.tie, piece["copy"]] += tokens
        pieces_by_sequence[piece.sequence_id].append(piece)
        assert piece.n_tokens == min(piece.size - piece.first_token, 64)
    expected = Counter((row[0], *words(row[1])) for row in rows)
    assert (
        Counter((key[0], *tokens) for key, tokens in reconstructed.items()) == expected
    )
    assert {piece.size for piece in pieces_by_sequence.pop(None)} == {0}
    for sequence_id, pieces in pieces_by_sequence.items():
        assert (
            len(sequences[sequence_id].tokens)
            == sum(piece.n_tokens for piece in pieces)
            <= 64
        )
        assert sequences[sequence_id].offsets == sorted(
            piece.offset for piece in pieces
        )
        assert len({piece.source for piece in pieces}) <= 2 and len(
            {piece.cluster for piece in pieces}
        ) == len(pieces)


def test_large_cluster_is_spread_across_blocks_independent_of_partitioning(
    spark, cramped
):
    rows = [(i, generate_text(i, 5 + i % 50), "web") for i in range(800)] + [
        (7_000, generate_text("copied", 10), "web")
    ] * 400
    plan_rows, repartitioned_plan_rows = (
        packing.plan_packing(
            documents(session, input_rows), capacity=64, block_pieces=150
        ).collect()
        for session, input_rows in ((spark, rows), (cramped, rows[::-1]))
    )
    assert Counter(plan_rows) == Counter(repartitioned_plan_rows)
    assert (
        len({piece.sequence_id for piece in plan_rows if piece.doc_id == 7_000}) == 400
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in plan_rows).values()) < 225
    assert sum(piece.n_tokens for piece in plan_rows) > 0.8 * 64 * len(
        {piece.sequence_id for piece in plan_rows}
    )


def test_custom_token_and_cluster_expressions(spark):
    docs_df = documents(spark, [(1, "abc"), (2, "de"), (3, "fg"), (4, None)])
    plan_df = packing.plan_packing(
        docs_df, capacity=8, tokens=split("text", ""), cluster=col("doc_id") % 2
    )
    placements = sorted(plan_df.select("doc_id", "sequence_id", "offset").collect())
    assert placements == [(1, 0, 0), (2, 0, 3), (3, 1, 0), (4, None, None)]


def test_packing_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        packing.pack_sequences(docs_df, packing.plan_packing(docs_df)).collect() == []
    )
