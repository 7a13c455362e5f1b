"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

Each word is represented by itself and its character n-grams, each hashed to an embedding (Joulin et al.,
2017; Bojanowski et al., 2017). A misspelling unseen in training still shares most of its n-grams with
the original word. The embeddings and softmax layer are trained jointly on a bounded sample of labelled
texts. Scoring is a single pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from brisa.llm.arrays import (
    byte_lengths,
    chunks,
    concatenated_bytes,
    mix64,
    segment_ids,
    start_offsets,
)
from brisa.llm.corpus import bounded_sample, staged, unique_column_name, text_or_empty
from brisa.llm.learning import Adam, sigmoid
from brisa.llm.terms import TermCounts, count_terms

MAX_EXAMPLES = 12_000
MAX_EXAMPLE_BYTES = 40 << 20
THRESHOLD = 0.5

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_BUCKET_BITS = 22
_EMBEDDING_DIM = 8
_TRAINING_STEPS = 120
_BYTES_PER_BATCH = 1 << 20
# A subword gets an embedding if its log-odds ratio, shrunk by a confidence margin, exceeds this fraction of the maximum.
_DEVIATIONS, _LEAST_LEAD = 2, 0.2
_COUNTED_REPEATS, _COUNTED_WORDS = 2, 300
# Train on toxic examples as if they were this many times as long, so that a few toxic lines are still detected.
_DILUTION = 4
# Smoothing term added to every text's word count, so that a single word cannot dominate a very short text.
_PADDING = 60


class _BagOfWordsBatch(NamedTuple):
    """Bag-of-words features for a batch of texts, where word ``words[i]`` contains subword ``subwords[i]``."""

    size: int
    counts: TermCounts
    shares: np.ndarray
    words: np.ndarray
    subwords: np.ndarray

    def averaged(self, values: np.ndarray) -> np.ndarray:
        """Sum the subword values for each word, then average over the words of each text."""
        word_sums = np.bincount(
            self.words, values[self.subwords], len(self.counts.vocabulary)
        )
        return np.bincount(
            self.counts.texts, self.shares * word_sums[self.counts.terms], self.size
        )

    def traced_back(self, errors: np.ndarray, num_subwords: int) -> np.ndarray:
        """Return the gradient of ``errors @ averaged(values)`` with respect to ``values``."""
        word_grads = np.bincount(
            self.counts.terms,
            self.shares * errors[self.counts.texts],
            len(self.counts.vocabulary),
        )
        return np.bincount(self.subwords, word_grads[self.words], num_subwords)

    def restricted(self, bucket_to_row: np.ndarray) -> _BagOfWordsBatch:
        """Return a batch with subwords reindexed by ``bucket_to_row``, dropping those mapped to -1."""
        is_selected = bucket_to_row[self.subwords] >= 0
        term_ids, words = np.unique(self.words[is_selected], return_inverse=True)
        vocabulary, texts, terms, counts = self.counts
        mask = np.isin(terms, term_ids)
        entries = (
            column.astype(np.int32)
            for column in (
                texts[mask],
                term_ids.searchsorted(terms[mask]),
                counts[mask],
            )
        )
        counts = TermCounts(vocabulary.take(term_ids), *entries)
        return _BagOfWordsBatch(
            self.size,
            counts,
            self.shares[mask],
            words,
            bucket_to_row[self.subwords[is_selected]],
        )


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every subword: ``<word>`` itself and its character n-grams."""
    delimited = pc.binary_join_element_wise("<", vocabulary, ">", "")
    lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
    codepoints = np.frombuffer(
        concatenated_bytes(delimited).tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_ids = segment_ids(lengths)
    remaining_chars = lengths.cumsum()[word_ids] - np.arange(len(codepoints))

    positional_hashes = mix64(
        mix64(codepoints << np.uint64(32) | remaining_chars.astype(np.uint64))
    )
    words = [np.arange(len(lengths))]
    hashes = [np.add.reduceat(positional_hashes, start_offsets(lengths))]
    ngram_hashes = mix64(codepoints)
    for length in range(2, _LONGEST_GRAM + 1):
        ngram_hashes = mix64(ngram_hashes[:-1] + codepoints[length - 1 :])
        if length >= _SHORTEST_GRAM:
            valid_starts = np.flatnonzero(remaining_chars >= length)
            words.append(word_ids[valid_starts])
            hashes.append(ngram_hashes[valid_starts])
    return np.concatenate(words), (
        np.concatenate(hashes) >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)


def _iter_bag_batches(texts: pa.Array) -> Iterator[_BagOfWordsBatch]:
    for chunk in chunks(byte_lengths(texts), _BYTES_PER_BATCH):
        counts = count_terms(texts[chunk])
        frequencies = counts.counts / (
            np.bincount(counts.texts, counts.counts)[counts.texts] + _PADDING
        )
        yield _BagOfWordsBatch(
            len(texts[chunk]), counts, frequencies, *_hash_subwords(counts.vocabulary)
        )


def _average_per_text(
    batches: Iterable[_BagOfWordsBatch], values: np.ndarray
) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(batch.averaged(values) for batch in batches)])


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights. Subwords in ``buckets[i]`` use ``embeddings[i]``; all others have a zero embedding."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def leanings(self) -> np.ndarray:
        """Return each embedding's toxic logit minus its clean logit. Averaging is linear, so it can follow this layer."""
        return np.diff(self.embeddings @ self.output)[:, 0]

    def softmax(self, mean_logit_diffs: np.ndarray) -> np.ndarray:
        """Convert each text's mean logit difference to the probability of the toxic class."""
        return sigmoid(mean_logit_diffs + np.diff(self.bias))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        logit_diffs = np.zeros(1 << _BUCKET_BITS, np.float32)
        logit_diffs[self.buckets] = self.leanings()
        return self.softmax(_average_per_text(_iter_bag_batches(texts), logit_diffs))


def _count_bucket_occurrences(texts: pa.Array) -> np.ndarray:
    """Count subword occurrences per hash bucket, down-weighting repeated words and long texts."""
    bucket_counts = np.zeros(1 << _BUCKET_BITS, np.float32)
    for batch in _iter_bag_batches(texts):
        _, text_ids, terms, counts = batch.counts
        weights = np.minimum(counts, _COUNTED_REPEATS) * np.minimum(
            _COUNTED_WORDS / np.bincount(text_ids)[text_ids], 1
        )
        bucket_counts += np.bincount(
            batch.subwords, np.bincount(terms, weights)[batch.words], len(bucket_counts)
        )
    return bucket_counts


def _select_discriminative_buckets(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly associated with either label, and their importance scores, at most 1.

    Each bucket is scored by the bound of the Wilson interval for its toxic rate that is closer to the base rate.
    """

    def log_odds(rate: np.ndarray) -> np.ndarray:
        return np.log(rate / (1 - rate))

    n_toxic = _count_bucket_occurrences(texts.filter(toxic))
    n_clean = _count_bucket_occurrences(texts.filter(~toxic))
    buckets = np.flatnonzero(n_toxic + n_clean > 1)
    positives = n_toxic[buckets].astype(float)
    totals = (n_toxic[buckets] + n_clean[buckets]).astype(float)
    base_rate = (positives.sum() + 1) / (totals.sum() + 2)
    positives = positives + 2 * base_rate
    totals = totals + 2
    z_squared = _DEVIATIONS**2
    midpoint = (positives + z_squared / 2) / (totals + z_squared)
    margin = np.sqrt(
        z_squared * (positives - positives**2 / totals + z_squared / 4)
    ) / (totals + z_squared)
    scores = np.maximum(
        log_odds(midpoint - margin) - log_odds(base_rate),
        log_odds(base_rate) - log_odds(midpoint + margin),
    )
    is_selected = scores > _LEAST_LEAD * scores.max(initial=0)
    return buckets[is_selected], (scores[is_selected] / scores.max(initial=0)) ** 2


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer with a class-balanced cross-entropy loss.

    A few words can make a long text toxic, so an unconstrained model tends to overfit. To limit this,
    each subword's learning rate is scaled by the strength of its association with the labels.
    """
    buckets, importance = _select_discriminative_buckets(texts, toxic)
    bucket_to_row = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    batches = [batch.restricted(bucket_to_row) for batch in _iter_bag_batches(texts)]
    batch_ends = np.cumsum([batch.size for batch in batches])
    sample_weights = 0.5 / np.where(toxic, toxic.sum(), (~toxic).sum())
    scales = np.where(toxic, 1 / _DILUTION, 1)

    output = np.random.default_rng(seed).normal(size=(_EMBEDDING_DIM, 2))
    model = ToxicityModel(
        buckets,
        np.zeros((len(buckets), _EMBEDDING_DIM)),
        output,
        bias=np.array([1.0, -1.0]),
    )
    optimisers = (
        Adam(model.embeddings, 0.5 * importance[:, None]),
        Adam(model.output, 0.02),
        Adam(model.bias, 0.1),
    )
    # With two classes, the gradients with respect to the logits are equal and opposite.
    class_signs = np.array([-1.0, 1.0])
    for _ in range(_TRAINING_STEPS if batches else 0):
        errors = sample_weights * (
            model.softmax(scales * _average_per_text(batches, model.leanings())) - toxic
        )
        text_grads = np.split(errors * scales, batch_ends)
        subword_grads = sum(
            batch.traced_back(grads, len(buckets))
            for batch, grads in zip(batches, text_grads)
        )
        logit_grads = np.outer(subword_grads, class_signs)
        gradients = (
            logit_grads @ model.output.T,
            model.embeddings.T @ logit_grads,
            errors.sum() * class_signs,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return model


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, most: int, most_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct labelled texts by hash. Each label gets half of the row and byte limits."""
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), xxhash64(text_or_empty()).alias("draw")
    )
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = texts.select("doc_id", "draw", octet_length("text").alias("size")).join(
        doc_labels, "doc_id"
    )
    candidates = staged(
        labelled.groupBy("draw", "size").agg(
            F.max("toxic").cast("boolean").alias("toxic")
        )
    )

    class_samples = []
    for label in (False, True):
        eligible = candidates.filter(
            (col("toxic") == label) & (col("size") <= most_bytes // 2)
        )
        class_sample = bounded_sample(eligible, "draw", most // 2).toArrow()
        class_samples.append(
            class_sample.filter(
                class_sample["size"].to_numpy().cumsum() <= most_bytes // 2
            )
        )
    sampled_keys = broadcast(
        docs.sparkSession.createDataFrame(
            pa.concat_tables(class_samples), candidates.schema
        )
    )
    sampled_texts = texts.join(sampled_keys, "draw").select(
        "draw", make_valid_utf8("text").alias("text"), "toxic"
    )
    sample = sampled_texts.distinct().toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels``, which has columns ``doc_id`` and ``toxic`` (1 or 0).

    The sample is limited to ``max_examples`` untruncated texts and ``max_bytes``. Null ids and null labels
    are ignored, identical texts are deduplicated, and a text with conflicting labels counts as toxic. If
    there are no toxic examples, the model classifies everything as clean.
    """
    return train(*_sample_training_examples(docs, labels, max_examples, max_bytes))


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_column: str = "toxicity"
) -> DataFrame:
    """Add ``output_column``, a toxicity score from 0 to 1 that depends only on the row's full ``text``.

    Null and empty texts get the model's score for a text with no words. All rows are kept, including duplicates.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn(output_column, score_texts(make_valid_utf8("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    score_column = unique_column_name(docs.columns, "toxicity")
    return (
        with_toxicity(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )
