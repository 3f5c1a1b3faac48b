"""Joint training of many logistic regressions on overlapping rows, sharing each pass over the data.

Each model has its own category ranks, imputation values and scaling, so rows are stored once in shared blocks and each
task encodes them per model with table lookups. A pass yields every model's loss, gradient and Hessian, a few hundred
values each, and Newton's method needs about six passes regardless of the number of models.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelkeel.operators.blocks import Block, Blocks, Encoder, EncodedBlocks, map_blocks
from modelkeel.operators.descent import compute_loss_and_probabilities
from modelkeel.operators.features import Preparation
from modelkeel.spec import ROW_WEIGHT_COL

MAX_PASSES = 60

OUTCOMES_SCHEMA = (
    f"model_no int, actual boolean, log_odds double, {ROW_WEIGHT_COL} bigint"
)

# Stop after a step whose predicted decrease in mean loss is below this. The remaining error is about its square.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class FitTask:
    """A model to fit, defined by its feature preparation and its training and test slices."""

    preparation: Preparation
    trained_on: Collection[int]
    tested_on: Collection[int]


def fit_and_test(
    blocks: Blocks,
    tasks: Mapping[int, FitTask],
    n_partitions: int,
    penalty: float = 0.0,
) -> DataFrame:
    """Fit one or more models to convergence and return ``model_no``, ``actual`` and ``log_odds`` for their test rows.

    Identical results within a block are deduplicated, with their count in ``ROW_WEIGHT_COL``. Rows with a null
    ``actual`` are not scored. The objective is the same as in ``Classifier.fit``.

    Each row fans out to one result per model tested on it, so the blocks are first repartitioned to ``n_partitions``.
    """
    preparations = [task.preparation for task in tasks.values()]
    examples = EncodedBlocks(blocks, preparations)
    views = [
        _View.of(encoder, task)
        for encoder, task in zip(examples.encoders, tasks.values())
    ]
    optimizers = [
        _NewtonOptimizer(preparation, penalty) for preparation in preparations
    ]

    for _ in range(MAX_PASSES):
        if not (
            active_indices := [
                i for i, optimizer in enumerate(optimizers) if not optimizer.is_done
            ]
        ):
            break
        totals = _aggregate_loss_and_derivatives(
            examples, [(views[i], optimizers[i].weights) for i in active_indices]
        )
        for i, model_totals in zip(active_indices, totals):
            optimizers[i].advance(model_totals)

    models = [
        (model_no, view, optimizer.weights)
        for model_no, view, optimizer in zip(tasks, views, optimizers)
    ]

    def score_blocks(test_blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in test_blocks:
            for model_no, view, weights in models:
                if block.slice_no not in view.tested_on:
                    continue
                # Sum feature by feature: a matrix product does not guarantee identical scores for identical rows.
                scores = sum(
                    weight * values
                    for weight, values in zip(weights, view.encoder.features(block))
                )
                log_odds, counts = np.unique(scores, return_counts=True)
                model_nos = np.full(len(counts), model_no, np.int32)
                actual = np.full(len(counts), block.actual)
                row_weights = counts * block.copies
                yield pa.record_batch(
                    {
                        "model_no": model_nos,
                        "actual": actual,
                        "log_odds": log_odds,
                        ROW_WEIGHT_COL: row_weights,
                    }
                )

    test_df = examples.stored.dropna(subset="actual").repartition(n_partitions)
    return map_blocks(test_df, score_blocks, OUTCOMES_SCHEMA)


@dataclass(frozen=True)
class _View:
    """One model's feature encoder and its training and test slices of the shared blocks."""

    encoder: Encoder
    trained_on: frozenset[int]
    tested_on: frozenset[int]

    @classmethod
    def of(cls, encoder: Encoder, task: FitTask) -> "_View":
        return cls(encoder, frozenset(task.trained_on), frozenset(task.tested_on))


class _NewtonOptimizer:
    """Newton's method for one model's weights, intercept last. The weights stay at zero for single-class data."""

    def __init__(self, preparation: Preparation, penalty: float):
        self._n_rows = preparation.n_rows
        self._penalty = penalty
        self.is_done = preparation.n_positive in (0, preparation.n_rows)
        self.weights = np.zeros(len(preparation.order) + 1)
        if not self.is_done:
            self.weights[-1] = np.log(
                preparation.n_positive / (preparation.n_rows - preparation.n_positive)
            )
        self._best_weights = self.weights
        self._best_loss = np.inf
        self._stiffness = None

    def advance(self, totals: np.ndarray) -> None:
        n_weights = len(self.weights)
        loss, gradient, hessian = np.split(totals / self._n_rows, [1, n_weights + 1])
        hessian = hessian.reshape(n_weights, n_weights)
        if self._stiffness is None:
            # All rows start with the same probability, so the Hessian gives the features' first and second moments.
            moments = hessian / hessian[-1, -1]
            variances = (
                (np.diag(moments) - moments[-1] ** 2)
                * self._n_rows
                / (self._n_rows - 1)
            )
            self._stiffness = self._penalty * variances
        loss = loss[0] + self._stiffness @ self.weights**2 / 2
        if loss > self._best_loss:
            self.weights = (self.weights + self._best_weights) / 2
            return
        gradient = gradient + self._stiffness * self.weights
        hessian = hessian + np.diag(self._stiffness)
        scales = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scales, scales), gradient / scales, rcond=1e-12
            )[0]
            / scales
        )
        self._best_weights, self._best_loss = self.weights, loss
        self.weights, self.is_done = (
            self.weights - step,
            gradient @ step / 2 < _CONVERGENCE_TOLERANCE,
        )


def _aggregate_loss_and_derivatives(
    examples: EncodedBlocks, models: Sequence[tuple[_View, np.ndarray]]
) -> np.ndarray:
    """Return one row per model with its summed loss, gradient and flattened Hessian at the given weights."""
    n_weights = len(models[0][1])
    shape = len(models), 1 + n_weights + n_weights**2

    def compute_block_totals(block: Block) -> np.ndarray:
        totals = np.zeros(shape)
        for model_totals, (view, weights) in zip(totals, models):
            if block.slice_no in view.trained_on:
                features = view.encoder.features(block)
                model_totals[0], probabilities = compute_loss_and_probabilities(
                    weights @ features, block.actual
                )
                model_totals[1 : n_weights + 1] = features @ (
                    probabilities - block.actual
                )
                features *= np.sqrt(probabilities * (1 - probabilities))
                model_totals[n_weights + 1 :] = (features @ features.T).ravel()
        return totals

    return examples.sum_up(compute_block_totals, shape)
