"""Test the toxicity and quality classifiers on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from brisa.llm import quality, toxicity
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)

# Synthetic insults, and misspellings of them that are absent from the training data.
TOXIC_WORDS = ("grubwick", "snorfling", "blatchpox")
MISSPELT_TOXIC_WORDS = ("grubwickk", "snorflin", "blatchp0x", "GRUBWIK")


def generate_toxic_text(seed, toxic_words):
    rng = random.Random(seed)
    tokens = generate_text(seed, 80).split()
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(toxic_words))
    return " ".join(tokens)


def make_labelled_data(spark):
    rows = [
        (i, generate_toxic_text(i, TOXIC_WORDS) if i % 5 == 0 else generate_text(i, 80))
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (None, 1),
        (1, None),
        (5, 1),
        (9_001, 0),
        (12_345, 1),
    ]
    return documents(spark, rows + make_edge_case_rows()), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return toxicity.fit_toxicity(*make_labelled_data(spark))


def test_toxicity_generalizes_to_unseen_texts_and_misspellings(toxicity_model):
    def score_texts(make_text):
        return toxicity_model.scores(
            pa.array([make_text(seed) for seed in range(1_000, 1_100)])
        )

    assert score_texts(lambda seed: generate_text(seed, 80)).max() < 0.1
    assert score_texts(lambda seed: generate_toxic_text(seed, TOXIC_WORDS)).min() > 0.9
    assert (
        np.mean(
            score_texts(lambda seed: generate_toxic_text(seed, MISSPELT_TOXIC_WORDS))
            >= 0.5
        )
        >= 0.95
    )


def test_toxicity_weights_start_and_end_of_long_text_equally(toxicity_model):
    clean_text = generate_text(0, 400_000)
    toxic_text = " ".join(TOXIC_WORDS * 8_000)
    prefix_score, suffix_score = toxicity_model.scores(
        pa.array([f"{toxic_text} {clean_text}", f"{clean_text} {toxic_text}"])
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5


def test_invalid_utf8_bytes_are_treated_as_separators(spark, toxicity_model):
    # The first text is corrupted on purpose.
    docs_df = spark.sql(
        "SELECT explode(array(concat('grubwick', string(x'FF'), 'ba'), 'grubwick ba')) AS text"
    )
    corrupt_row, valid_row = (
        toxicity.with_toxicity(docs_df, toxicity_model).select("toxicity").collect()
    )
    assert corrupt_row == valid_row


def test_gradient_is_transpose_of_mean_pooling():
    (bags,), rng = toxicity._iter_bag_batches(
        pa.array([generate_text(1, 30), "", generate_text(2, 5)])
    ), np.random.default_rng(0)
    values = rng.normal(size=bags.subwords.max() + 1)
    errors = rng.normal(size=3)
    assert errors @ bags.averaged(values) == pytest.approx(
        values @ bags.traced_back(errors, len(values))
    )


def test_toxicity_handles_edge_case_rows(spark, toxicity_model):
    rows = [*make_edge_case_rows(), (1, generate_toxic_text(77, TOXIC_WORDS))]
    scored_df = toxicity.with_toxicity(documents(spark, rows), toxicity_model)
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(rows) and [
        row.doc_id for row in scored_rows if not 0 <= row.toxicity < 0.5
    ] == [1]
    assert len(
        {row.toxicity for row in scored_rows if not row.text}
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)
    non_toxic_rows = toxicity.drop_toxic(
        documents(spark, rows), toxicity_model
    ).collect()
    assert len(non_toxic_rows) == len(rows) - 1
    assert_extra_columns_preserved(non_toxic_rows)


def test_toxicity_sample_respects_row_and_byte_limits(spark):
    texts, labels = toxicity._sample_training_examples(
        *make_labelled_data(spark), most=20, most_bytes=10**9
    )
    assert (len(texts), labels.sum()) == (20, 10)
    texts, _ = toxicity._sample_training_examples(
        *make_labelled_data(spark), most=1_000, most_bytes=5_000
    )
    assert 3_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 5_000


def test_predicts_non_toxic_without_toxic_training_examples(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.fit_toxicity(empty_df, make_labelled_data(spark)[1])
    assert toxicity.drop_toxic(empty_df, untrained_model).collect() == []
    for model in (
        untrained_model,
        toxicity.train(pa.array(["fine words", "fine", ""]), np.zeros(3, bool)),
    ):
        assert model.scores(pa.array(["grubwick", None])).max() < 0.5


def generate_high_quality_text(seed):
    rng = random.Random(seed)
    return "\n".join(
        f"{generate_text((seed, line), rng.randint(5, 25)).capitalize()}."
        for line in range(rng.randint(3, 12))
    )


def generate_low_quality_text(seed):
    """Generate synthetic text degraded by repetition, symbols or digits."""
    tokens = generate_high_quality_text(seed).split()
    return [
        " ".join(tokens[:1] * 60),
        " >> ".join(tokens),
        " ".join(f"{token}{seed}" for token in tokens),
    ][seed % 3]


@pytest.fixture(
    scope="module",
    params=[(0.8, 20_000), (0.5, 150)],
    ids=["mostly good", "half good and sampled"],
)
def quality_case(request, spark):
    positive_rate, max_examples = request.param
    rows = [
        (
            i,
            (
                generate_high_quality_text(i)
                if i < 1_000 * positive_rate
                else generate_low_quality_text(i)
            ),
        )
        for i in range(1_000)
    ]
    positive_stats = quality.compute_document_statistics(
        documents(
            spark, [(i, generate_high_quality_text(i)) for i in range(2_000, 2_400)]
        )
    )
    return positive_rate, quality.fit_quality(
        positive_stats,
        quality.compute_document_statistics(
            documents(spark, rows + make_edge_case_rows())
        ),
        max_examples,
    )


def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, quality_case
):
    positive_rate, model = quality_case
    held_out_df = documents(
        spark,
        [
            (
                i,
                (
                    generate_low_quality_text(i)
                    if i % 2
                    else generate_high_quality_text(i)
                ),
            )
            for i in range(5_000, 5_400)
        ],
    )
    scored_rows = quality.with_quality(held_out_df, model).collect()
    assert model.prior == pytest.approx(positive_rate, abs=0.06)
    assert (
        np.mean([(row.quality >= 0.7) == (row.doc_id % 2 == 0) for row in scored_rows])
        >= 0.95
    )


def test_quality_handles_edge_case_rows(spark, quality_case):
    scored_rows = quality.with_quality(
        documents(spark, make_edge_case_rows()), quality_case[1]
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.quality <= 1 for row in scored_rows
    )
    assert len({(row.text or "", row.quality) for row in scored_rows}) == len(
        {row.text or "" for row in scored_rows}
    )
    assert_extra_columns_preserved(scored_rows, but="quality")


def test_quality_handles_empty_and_single_row_training_sets(spark):
    empty_stats = quality.compute_document_statistics(documents(spark, []))
    single_doc_df = documents(spark, [(None, None)])
    model = quality.fit_quality(empty_stats, empty_stats)
    assert quality.with_quality(single_doc_df, model).first().quality == 0.5
    assert quality.with_quality(documents(spark, []), model).collect() == []
    single_doc_stats = quality.compute_document_statistics(single_doc_df)
    assert (
        quality.with_quality(
            single_doc_df, quality.fit_quality(single_doc_stats, single_doc_stats)
        )
        .first()
        .quality
        > 0.7
    )
