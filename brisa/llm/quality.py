"""A quality classifier trained with positive-unlabelled (PU) learning, using only trusted positive examples.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text, and the positive
fraction is the class *prior*. The loss on negatives, which have no labels, therefore equals the loss
on the corpus minus the prior times the loss on trusted text. The classifier minimises that unbiased
risk, but keeps the estimate non-negative to avoid overfitting the trusted texts (Kiryo et al., 2017).
The prior is estimated from the score range that contains only positives (best-bin estimation,
Garg et al., 2021).

The model is linear in features that measure how far a text's statistics deviate from those of trusted
text. Gradient steps use bounded samples, but the prior and the unlabelled risk cover all documents:
each corpus pass measures the sampling error in the risk and gradient, and the steps correct for it.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from brisa.llm.corpus import bounded_sample, staged
from brisa.llm.learning import Adam, sigmoid
from brisa.operators.shapes import repartition_if_small

MAX_EXAMPLES = 20_000

# Lowercase, uppercase, digits, spaces, newlines, full stops, commas, exclamation and question marks,
# other punctuation, control characters and non-ASCII bytes.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".",
    ",",
    "!?",
    [char for char in string.punctuation if char not in ".,!?"],
    [chr(code) for code in range(32) if chr(code) not in "\t\n\r"],
    [chr(code) for code in range(128, 256)],
]
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 10

# Hinge feature thresholds, as distances from the trusted median in units of the trusted spread.
_KNOTS = (0.0, 1.0, 2.0)
_WEIGHT_DECAY = 1e-3
_TRAINING_STEPS = 100
_CORPUS_PASSES = 3
_PRIOR_BINS = 100
# The minimum of many noisy ratios is biased low, so penalise bins with few trusted examples.
_PRIOR_CONFIDENCE_FACTOR = 4


def _compute_statistics(text: bytes) -> np.ndarray:
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.append(
        byte_freqs @ _BYTE_CLASS_MATRIX,
        [
            np.log1p(len(words)),
            np.log1p(len(words) / line_count),
            np.log1p(word_lengths.sum() / word_count),
            np.count_nonzero(word_lengths <= 3) / word_count,
            np.count_nonzero(word_lengths > 25) / word_count,
            np.log1p(len(set(words))) / np.log1p(word_count),
            sum(map(operator.eq, words, words[1:])) / word_count,
            (len(lines) - len(set(lines))) / line_count,
            sum(line.endswith((b".", b"?", b'"')) for line in lines) / line_count,
            -byte_freqs @ np.log(np.maximum(byte_freqs, 1e-12)),
        ],
    )


def text_statistics(text: Column) -> Column:
    """Compute character class ratios, word and line lengths, and repetition metrics over the full text."""

    @arrow_udf("array<float>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        matrix = np.array(
            [_compute_statistics(text.as_py() or b"") for text in texts], np.float32
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * _NUM_STATISTICS, matrix.ravel()
        )

    return compute_batch_statistics(text.cast("binary"))


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS).astype(float)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: the trusted texts' ``centre`` and ``scale``, feature weights and estimated ``prior``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return an intercept and a log-scaled hinge feature for each statistic, knot and direction."""
        scaled = (statistics - self.centre) / self.scale
        hinge_features = [
            np.log1p(np.maximum(sign * scaled - knot, 0))
            for sign in (1, -1)
            for knot in _KNOTS
        ]
        return np.hstack([np.ones((len(statistics), 1)), *hinge_features])

    def margins(self, statistics: np.ndarray) -> np.ndarray:
        """Return the positive-class log-odds. Summing per row keeps each result independent of other rows."""
        return (self.features(statistics) * self.weights).sum(axis=1)

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with these :func:`text_statistics` is high quality."""

        @arrow_udf("double")
        def score_batch(batch: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.margins(_to_matrix(batch))))

        return score_batch(statistics)


def _sample_statistics(df: DataFrame, max_rows: int) -> np.ndarray:
    sample_df = bounded_sample(
        df.select("statistics", xxhash64("doc_id", "statistics").alias("draw")),
        "draw",
        max_rows,
    )
    return _to_matrix(sample_df.toArrow()["statistics"].combine_chunks())


def _corpus_mean(
    df: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Average a vector over all rows, where ``sum_fn`` returns its sum for one batch of statistics."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(
                len(batch), sum_fn(_to_matrix(batch["statistics"]))
            ).astype(float)
            yield pa.record_batch([np.arange(len(sums)), sums], ["place", "part"])

    partial_sums_df = df.select("statistics").mapInArrow(
        sum_batches, "place bigint, part double"
    )
    sums = (
        partial_sums_df.groupBy("place")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("place")["sum"]
        .to_numpy()
    )
    return sums[1:] / sums[0]


def _negative_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the total sigmoid loss with every example treated as negative, followed by its gradient."""
    scores = sigmoid(features @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ features)


def _weight_decay_gradient(weights: np.ndarray) -> np.ndarray:
    return _WEIGHT_DECAY * np.append(0, weights[1:])


def _fit_logistic_baseline(
    model: QualityModel, trusted: np.ndarray, corpus: np.ndarray
) -> QualityModel:
    """Fit a trusted-versus-corpus logistic regression. Its scores are biased low but rank texts correctly."""
    optimiser = Adam(model.weights.copy(), 0.05)
    trusted = model.features(trusted)
    corpus = model.features(corpus)
    for _ in range(_TRAINING_STEPS):
        trusted_errors = sigmoid(-trusted @ optimiser.weights)
        corpus_errors = sigmoid(corpus @ optimiser.weights)
        optimiser.step(
            corpus_errors @ corpus / len(corpus)
            - trusted_errors @ trusted / len(trusted)
            + _weight_decay_gradient(optimiser.weights)
        )
    return replace(model, weights=optimiser.weights)


def _estimate_prior(
    model: QualityModel, trusted_holdout: np.ndarray, unlabelled: DataFrame
) -> float:
    """Estimate the prior as the ratio of the corpus and trusted fractions at or above a score threshold.

    Uses the threshold that minimises the ratio's upper confidence bound.
    """
    trusted_margins = np.sort(model.margins(trusted_holdout))
    thresholds = np.unique(
        trusted_margins[np.arange(_PRIOR_BINS) * len(trusted_margins) // _PRIOR_BINS]
    )
    trusted_fractions = 1 - trusted_margins.searchsorted(thresholds) / len(
        trusted_margins
    )
    corpus_fractions = _corpus_mean(
        unlabelled,
        lambda batch: len(batch)
        - np.sort(model.margins(batch)).searchsorted(thresholds),
    )
    best_bin = np.argmin(
        (corpus_fractions + _PRIOR_CONFIDENCE_FACTOR / np.sqrt(len(trusted_margins)))
        / trusted_fractions
    )
    return min(1.0, float(corpus_fractions[best_bin] / trusted_fractions[best_bin]))


def _minimize_pu_risk(
    model: QualityModel, trusted: np.ndarray, corpus: np.ndarray, unlabelled: DataFrame
) -> QualityModel:
    """Minimise the non-negative PU risk: prior * loss on trusted + max(0, estimated loss on negatives)."""
    optimiser = Adam(model.weights.copy(), 0.05)
    trusted = model.features(trusted)
    corpus = model.features(corpus)
    weights = optimiser.weights
    for _ in range(_CORPUS_PASSES):
        exact_mean = _corpus_mean(
            unlabelled,
            lambda batch: _negative_loss_and_gradient(model.features(batch), weights),
        )
        sampling_error = (
            _negative_loss_and_gradient(corpus, weights) / len(corpus) - exact_mean
        )
        for _ in range(_TRAINING_STEPS):
            positive_term = (
                model.prior
                * _negative_loss_and_gradient(trusted, weights)
                / len(trusted)
            )
            negative_term = (
                _negative_loss_and_gradient(corpus, weights) / len(corpus)
                - sampling_error
                - positive_term
            )
            optimiser.step(
                (
                    negative_term[1:] - positive_term[1:]
                    if negative_term[0] >= 0
                    else -negative_term[1:]
                )
                + _weight_decay_gradient(weights)
            )
        optimiser.rate /= 3
    return replace(model, weights=weights)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, materialised for reuse across training passes."""
    texts_df = repartition_if_small(docs.select("doc_id", "text"), "doc_id")
    return staged(
        texts_df.select("doc_id", text_statistics(col("text")).alias("statistics"))
    )


def fit_quality(
    trusted: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on two :func:`compute_document_statistics` outputs, which may overlap.

    At most ``max_examples`` rows are sampled from each. If either is empty, every text scores 0.5.
    """
    trusted_sample = _sample_statistics(trusted, max_examples)
    corpus_sample = _sample_statistics(unlabelled, max_examples)
    zero_weights = np.zeros(1 + 2 * len(_KNOTS) * _NUM_STATISTICS)
    if not len(trusted_sample) or not len(corpus_sample):
        return QualityModel(
            np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS), zero_weights, prior=0.5
        )

    low, centre, high = np.quantile(trusted_sample, [0.05, 0.5, 0.95], axis=0)
    initial_model = QualityModel(
        centre, np.maximum((high - low) / 2, 0.01), zero_weights, prior=0.5
    )
    baseline = _fit_logistic_baseline(
        initial_model, trusted_sample[: (len(trusted_sample) + 1) // 2], corpus_sample
    )
    prior = _estimate_prior(
        baseline, trusted_sample[len(trusted_sample) // 2 :], unlabelled
    )
    # Predicting all positives is a local minimum, so shift the intercept to start with a positive rate equal to the prior.
    initial_weights = baseline.weights.copy()
    initial_weights[0] -= np.quantile(baseline.margins(corpus_sample), 1 - prior)
    return _minimize_pu_risk(
        replace(baseline, weights=initial_weights, prior=prior),
        trusted_sample,
        corpus_sample,
        unlabelled,
    )


def with_quality(
    docs: DataFrame, model: QualityModel, name: str = "quality"
) -> DataFrame:
    """Add column ``name`` with a quality score from 0 to 1 that depends only on the row's full ``text``.

    Null text is scored as an empty string. All rows are preserved, including duplicates.
    """
    return docs.withColumn(name, model.score(text_statistics(col("text"))))
