"""Compute per-partition sums of the log loss, gradient and Hessian for multiple linear models."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SUMS_SCHEMA = (
    "left_out long, loss double, gradient array<double>, curvature array<double>"
)


class CandidateFit(NamedTuple):
    """Coefficients to evaluate, with the feature scaling and the two class weights of their training set."""

    coefficients: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    class_weights: np.ndarray


def partial_sums(
    batches: Iterable[pa.RecordBatch], trials: Mapping[int, CandidateFit]
) -> Iterator[pa.RecordBatch]:
    """Compute one row of partial sums per trial from ``values`` and ``churned``, excluding its held-out ``fold``."""

    def iter_batch_sums() -> Iterator[tuple]:
        for batch in batches:
            features = batch["values"].flatten().to_numpy()
            labels = batch["churned"].to_numpy()
            folds = batch["fold"].to_numpy()
            for holdout_fold, trial in trials.items():
                is_train = folds != holdout_fold
                yield holdout_fold, *_compute_loss_terms(
                    features.reshape(-1, len(trial.centers))[is_train],
                    labels[is_train],
                    trial,
                )

    return _merge_partial_sums(iter_batch_sums())


def added_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums into one row per trial."""
    columns = (
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for batch in batches
    )
    return _merge_partial_sums(row for batch in columns for row in zip(*batch))


def _merge_partial_sums(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for holdout_fold, *sums in rows:
        totals[holdout_fold] = [
            acc + x for acc, x in zip(totals.get(holdout_fold, (0, 0, 0)), sums)
        ]
    if totals:
        yield pa.record_batch(
            [list(totals), *zip(*totals.values())],
            ["left_out", "loss", "gradient", "curvature"],
        )


def _compute_loss_terms(
    features: np.ndarray, labels: np.ndarray, trial: CandidateFit
) -> tuple[float, np.ndarray, np.ndarray]:
    scaled = (features - trial.centers) / trial.spreads
    weights = trial.class_weights[labels]
    margins = scaled @ trial.coefficients
    softplus = np.logaddexp(0, margins)
    probs = np.exp(margins - softplus)
    hessian = (scaled.T * (weights * probs * (1 - probs))) @ scaled
    return (
        weights @ (softplus - labels * margins),
        (weights * (probs - labels)) @ scaled,
        hessian.ravel(),
    )
