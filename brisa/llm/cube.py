"""Balanced sampling of one block of units using the cube method (Deville and Tillé, 2004).

The inclusion probabilities form a point in the unit cube. The *flight phase* is a random walk along
directions that preserve both the expected number of units and their expected total size, with each step
ending when a unit reaches 0 or 1. Every step has mean zero, so inclusion probabilities are preserved. The
*landing phase* rounds the few remaining units.
"""

from __future__ import annotations

import numpy as np

# Undecided units at which the triplet-based flight phase stops, and the maximum rounded in the landing phase.
MAX_UNDECIDED_AFTER_FLIGHT = 64
LANDING_UNITS = 8

_TOLERANCE = 1e-9


def _undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _project_to_null_space(
    proposal: np.ndarray, sizes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Project each row of ``proposal`` to a direction that preserves both totals. Low-weight units move less."""

    def project(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
        sq_norm = (weights * basis**2).sum(axis=1, keepdims=True)
        return (
            basis
            * (weights * basis * vector).sum(axis=1, keepdims=True)
            / np.where(sq_norm > 0, sq_norm, 1)
        )

    ones = np.ones_like(proposal)
    sizes = sizes - sizes[:, :1]
    return weights * (
        proposal
        - project(proposal, ones)
        - project(proposal, sizes - project(sizes, ones))
    )


def _flight_step(
    probs: np.ndarray, sizes: np.ndarray, proposal: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of undecided units forward or backward to a face of the cube in a zero-mean random step."""
    direction = _project_to_null_space(proposal, sizes, probs * (1 - probs))
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(direction > 0, 1 - probs, probs) / np.abs(direction)
        ).min(axis=1)
        max_backward = (
            np.where(direction > 0, probs, 1 - probs) / np.abs(direction)
        ).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    updated = probs + step[:, None] * direction
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, np.abs(updated.round()), updated
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run flight steps until at most ``MAX_UNDECIDED_AFTER_FLIGHT`` units are undecided.

    The two balancing constraints leave three units one degree of freedom, so disjoint triplets are updated at once.
    """
    probs = probs.copy()
    while (
        excess := len(units := _undecided_units(probs)) - MAX_UNDECIDED_AFTER_FLIGHT
    ) > 0:
        triplets = rng.permutation(units)[: 3 * min(excess, len(units) // 3)].reshape(
            -1, 3
        )
        probs[triplets] = _flight_step(
            probs[triplets], sizes[triplets], rng.normal(size=triplets.shape), rng
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the units that :func:`run_flight_phase` left undecided.

    Flight steps continue, each targeting the largest unit while enough others remain to compensate for it. All
    roundings of the last few units are then enumerated, and the one closest to both totals is selected.
    """
    probs = probs.copy()
    while len(units := _undecided_units(probs)) > LANDING_UNITS:
        proposal = rng.normal(scale=1e-3, size=(1, len(units)))
        proposal[0, sizes[units].argmax()] = 1
        probs[units] = _flight_step(
            probs[None, units], sizes[None, units], proposal, rng
        )[0]

    units = rng.permutation(units)
    roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    errors = roundings - probs[units]
    count_penalty = np.maximum(np.abs(errors.sum(axis=1)) - 1 + _TOLERANCE, 0)
    probs[units] = roundings[
        np.argmin(
            np.abs(errors @ sizes[units]) + count_penalty * (1 + sizes[units].sum())
        )
    ]
    return probs
