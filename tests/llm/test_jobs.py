"""Test the jobs and the pipeline on the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from brisa.expected import read_expected_sql
from brisa.llm import jobs
from brisa.llm.__main__ import main
from brisa.llm.corpus import staged
from tests.compare import assert_same_table, run_sql
from tests.llm.made_up import (
    to_arrow_table,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    words,
)


def rows_of(directory, table_name):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def test_cli_writes_result_and_refuses_to_overwrite(spark, tmp_path):
    pq.write_table(
        to_arrow_table(make_edge_case_rows()), tmp_path / "documents.parquet"
    )
    argv = [
        "text-fingerprints",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "result.parquet"),
    ]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    output_rows = rows_of(tmp_path, "result")
    by_id = {row["doc_id"]: row["fingerprint"] for row in output_rows}
    assert (
        len(output_rows) == len(make_edge_case_rows())
        and by_id[9_001] == by_id[9_002] != by_id[2**62] == by_id[-(2**63)]
    )


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.best_matches])
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_table(
        job(spark, data_dir), run_sql(data_dir, read_expected_sql(job.__name__))
    )


@pytest.mark.parametrize(
    "job, label, fold, folds",
    [(jobs.toxicity_scores, "toxic", 0, 5), (jobs.quality_scores, "quality", 2, 4)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dir, tmp_path, job, label, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = rows_of(data_dir, "labels")
    predictions = {row.doc_id: row for row in job(spark, data_dir).collect()}
    assert len(predictions) == len(rows_of(data_dir, "documents"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions.values())
    held_out_labels = [row for row in labels if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].predicted == row[label]
                for row in held_out_labels
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score for row in job(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in predictions.items()}
    )


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    result = jobs.source_mix(spark, data_dir).collect()
    sampled_tokens = Counter()
    for row in result:
        sampled_tokens[row.source] += row.taken
        assert row.taken <= 3 * row.size
    targets = {row.source: row.target for row in result}
    total_tokens = sum(
        len(words(row["text"])) for row in rows_of(data_dir, "documents")
    )
    assert sum(targets.values()) == pytest.approx(total_tokens)
    assert sampled_tokens == pytest.approx(targets, rel=0.02)


def test_shards_are_balanced_and_contain_every_document(spark, data_dir):
    result = jobs.balanced_shards(spark, data_dir).collect()
    shard_sizes = Counter()
    for row in result:
        shard_sizes[row.shard] += row.size
    expected = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in rows_of(data_dir, "documents")
    ]
    assert sorted((row.doc_id, row.text_crc32) for row in result) == sorted(expected)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), shard_sizes.total() / 8),
        abs=max(row.size for row in result),
    )


def test_page_texts_strips_markup(spark, data_dir):
    texts = [row.text for row in jobs.page_texts(spark, data_dir).collect()]
    assert len(texts) == len(rows_of(data_dir, "pages"))
    assert all(text and "</" not in text and "&copy;" not in text for text in texts)


def test_packed_sequences_are_nearly_full(spark, data_dir):
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    total_tokens = sum(
        len(words(row["text"])) for row in rows_of(data_dir, "documents")
    )
    assert sum(piece.n_tokens for piece in pieces) == total_tokens
    assert total_tokens > 0.97 * 2_048 * len({piece.sequence_id for piece in pieces})


def test_identical_texts_share_simhash_group(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.simhash_groups(spark, data_dir).collect()
    }
    component_by_text = {}
    for row in rows_of(data_dir, "documents"):
        _, fingerprint, component_id = rows_by_id[row["doc_id"]]
        assert (
            len(fingerprint) == 16
            and component_by_text.setdefault(row["text"], component_id)
            == component_id
            <= row["doc_id"]
        )


def test_each_pipeline_stage_transforms_its_input(spark, data_dir):
    stage_dfs = [jobs.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, trimmed, mixed, pieces = (
        df.collect() for df in stage_dfs
    )

    retained_ids = {row.doc_id for row in non_toxic}
    labels = rows_of(data_dir, "labels")
    retained_by_label = [
        [row["doc_id"] in retained_ids for row in labels if row["toxic"] == toxic]
        for toxic in (0, 1)
    ]
    assert np.mean(retained_by_label[0]) > 0.98 and np.mean(retained_by_label[1]) < 0.25
    assert set(deduplicated) < set(non_toxic) < set(raw) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert len(trimmed) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in trimmed
    )
    assert sum(row.n_chars for row in trimmed) < sum(
        row.n_chars for row in deduplicated
    )
    assert set(mixed) < set(trimmed) and 1 < max(Counter(mixed).values()) <= 3
    assert sum(piece.n_tokens for piece in pieces) == sum(
        len(words(row.text)) for row in mixed
    )
    assert (
        max(
            Counter(
                (piece.sequence_id, piece.doc_id) for piece in pieces if piece.n_tokens
            ).values()
        )
        == 1
    )


@pytest.fixture(params=[make_edge_case_rows(), []], ids=["odd rows", "no rows"])
def odd(request, tmp_path):
    rows = request.param
    table = to_arrow_table(rows).append_column("spans", pa.nulls(len(rows), pa.int32()))
    labels = pa.table(
        {"doc_id": [9_004, 9_004, None], "toxic": [0, None, 1], "quality": [1, 1, None]}
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(labels, tmp_path / "labels.parquet")
    return rows, str(tmp_path)


def test_pipeline_handles_edge_case_and_empty_input(spark, odd):
    rows, input_dir = odd
    assert bool(corpus_pipeline.run(spark, input_dir).count()) == bool(rows)


def test_each_stage_handles_edge_case_and_empty_input(spark, odd):
    def run_stage(stage):
        session = spark.newSession()
        return stage(session, documents(session, rows), input_dir).collect()

    rows, input_dir = odd
    with ThreadPoolExecutor() as pool:
        non_toxic, deduplicated, trimmed, mixed, pieces = pool.map(
            run_stage, dict(corpus_pipeline.STAGES).values()
        )
    assert (
        len(non_toxic)
        == len(trimmed)
        == sum(piece.first_token == 0 for piece in pieces)
        == len(rows)
    )
    assert len(deduplicated) == len({tuple(words(row[1])) for row in rows}) and bool(
        mixed
    ) == bool(rows)
    if rows:
        assert_extra_columns_preserved(non_toxic + deduplicated + trimmed + mixed)


def test_jobs_return_one_row_per_input_row(spark, odd):
    rows, input_dir = odd
    per_row_jobs = (
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.source_mix,
        jobs.simhash_groups,
        jobs.repeated_passages,
    )
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                lambda job: job(spark.newSession(), input_dir).drop("source").collect(),
                per_row_jobs,
            )
        )
    assert all(
        Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
        for result in results
    )
    # One near-duplicate group has only null doc_ids, so its component_id is null too.
    null_results = [
        (row.doc_id, row.component_id)
        for result in results
        for row in result
        if None in row[1:]
    ]
    assert null_results == [(None, None)] * bool(rows)
