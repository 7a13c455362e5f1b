"""Test BM25 search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from brisa.llm import search
from brisa.llm.terms import count_terms
from brisa.llm.wand import TopKResults, WeightedLists, Shard
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def terms_by_hand(text):
    normalized_chars = (
        char.lower()[0] if unicodedata.category(char)[0] in "LNM" else " "
        for char in text or ""
    )
    return Counter("".join(normalized_chars).split())


def test_terms_are_runs_of_letters_digits_and_marks():
    texts = [
        "skipped",
        "Ärger, ÄRGER—and x2_y «e\u0301»\x00漢字",
        None,
        "",
        " .. ",
        "last",
    ]
    vocabulary, *entries = count_terms(pa.array(texts)[1:])
    actual = {
        (text_index, vocabulary[term_id].as_py()): count
        for text_index, term_id, count in zip(*entries)
    }
    expected = enumerate(map(terms_by_hand, texts[1:]))
    assert actual == {
        (i, term): count for i, counts in expected for term, count in counts.items()
    }


def to_sparse_lists(matrix):
    rows, columns = matrix.nonzero()
    return WeightedLists(
        np.count_nonzero(matrix, axis=1), columns, matrix[rows, columns]
    )


def test_pruning_skips_most_blocks_without_changing_results():
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 401)
    impacts = (
        rng.integers(1, 9, (400, 6_000))
        * (rng.random((400, 6_000)) < term_probs[:, None])
        / 8
    )
    weights = np.ceil(-np.log(term_probs / 2)) * (rng.random((600, 400)) < 0.02)
    ids = rng.permutation(6_000)
    top_k = TopKResults(600, 5)
    for shard_indices in np.array_split(np.arange(6_000), 3):
        Shard(ids[shard_indices], to_sparse_lists(impacts[:, shard_indices])).search(
            to_sparse_lists(weights), top_k
        )
    for scores, actual_ids, actual_scores in zip(
        weights @ impacts, top_k.ids, top_k.scores
    ):
        top_indices = [i for i in np.lexsort((ids, -scores))[:5] if scores[i]]
        assert actual_ids[actual_scores > 0].tolist() == ids[top_indices].tolist()
    assert top_k.blocks_scored < top_k.blocks_seen / 3


def matches_by_brute_force(rows, queries, k):
    doc_terms = [(row[0], terms_by_hand(row[1])) for row in rows]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    idf = {
        term: math.log(1 + (len(rows) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    mean_length = sum(terms.total() for _, terms in doc_terms) / len(rows)
    expected = []
    for query_id, text in {row[:2] for row in queries}:
        query_terms, hits = terms_by_hand(text).keys(), []
        for doc_id, terms in doc_terms:
            length_norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
            if matched_terms := query_terms & terms.keys():
                hits.append(
                    (
                        round(
                            sum(
                                idf[t] * terms[t] * 2.2 / (terms[t] + length_norm)
                                for t in matched_terms
                            ),
                            6,
                        ),
                        doc_id,
                    )
                )
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        expected += [
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(hits[:k], 1)
        ]
    return Counter(expected)


@pytest.mark.parametrize(
    "shard_bytes, block_terms",
    [(search.SHARD_BYTES, search.QUERY_BLOCK_TERMS), (20_000, 600)],
)
def test_ranking_is_exact_across_shard_and_query_block_sizes(
    spark, shard_bytes, block_terms
):
    rows = (
        [(i, generate_text(i, 3 + i % 70)) for i in range(400)]
        + [(900 - i, generate_text(50, 53)) for i in range(200)]
        + make_edge_case_rows()
    )
    queries = [
        *rows[:400:25],
        *make_edge_case_rows(),
        (1, "nowhere"),
        (2, "BA, nowhere"),
    ]
    index = search.build_index(documents(spark, rows), shard_bytes)
    actual = search.search_top_k(
        index, documents(spark, queries), k=7, block_terms=block_terms
    ).collect()
    assert Counter(map(tuple, actual)) == matches_by_brute_force(rows, queries, 7)


def test_each_shard_is_written_as_one_row_group_without_statistics(spark):
    index = search.build_index(
        documents(spark, [(i, generate_text(i, 40)) for i in range(2_000)]), 10_000
    )
    footers = [pq.read_metadata(path) for path in index.shards.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert max(footer.num_rows for footer in footers) > 1
    assert {group.num_rows for group in row_groups} == {1}
    assert not any(
        group.column(i).is_stats_set
        for group in row_groups
        for i in range(group.num_columns)
    )


def test_ranking_is_exact_when_query_block_is_weighted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(search, "_TERMS_AT_ONCE", 50)
    rows = [(i, generate_text(i, i % 70)) for i in range(300)]
    result_df = search.search_top_k(
        search.build_index(documents(spark, rows), 20_000),
        documents(spark, rows[::5]),
        k=3,
    )
    assert Counter(map(tuple, result_df.collect())) == matches_by_brute_force(
        rows, rows[::5], 3
    )


def test_empty_corpus_vocabulary_or_queries_return_no_results(spark):
    empty_df, no_terms_df, single_doc_df = (
        documents(spark, rows) for rows in ([], [(1, None), (2, "...")], [(1, "word")])
    )
    for docs_df, queries_df in (
        (empty_df, single_doc_df),
        (no_terms_df, no_terms_df),
        (single_doc_df, empty_df),
    ):
        assert (
            search.search_top_k(search.build_index(docs_df), queries_df).collect() == []
        )
