"""Multinomial logistic regressions, fitted together in passes over the rows that serve all of them.

Newton's method needs few steps. Where models have few inputs, the pass that gives the gradient also gives the whole
Hessian, so that a step takes one pass. Where they have many, conjugate gradients find the step from products of the
Hessian with a vector, which a pass gives without ever forming the matrix: what a task sends grows in proportion to the
inputs. Models that differ only in the weights of the rows, such as those of cross-validation, share every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEWTON_STEPS = 50
# A Newton step is exact enough when its residual is this share of the gradient.
STEP_ACCURACY = 0.01
SAMPLE_ROWS = 65_536
# Rows of the sample that are kept where models have many inputs.
FEW_ROWS = 4096
# Numbers that a task may send for the Hessians of all models; beyond it, steps come from conjugate gradients.
HESSIAN_TERMS = 500_000
# The Hessian is taken anew until the gradient, by row, is below this: then it is near enough to that of the optimum.
NEAR = 1e-5
# Rows whose chances and products of inputs are held at a time.
BLOCK_ROWS = 500
# A gradient over many rows can't be told from 0 below this share of their number.
ROUNDING = 1e-13


def given_weights(batch: pa.RecordBatch) -> np.ndarray:
    """The weights that rows bring along, one per model."""
    return batch["weights"].flatten().to_numpy().reshape(batch.num_rows, -1)


def block_arrays(batch: pa.RecordBatch, weigh: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a last column of ones, label numbers and one weight per model, of a batch of rows."""
    n = batch.num_rows
    features = batch["features"].flatten().to_numpy().reshape(n, -1)
    return np.hstack([features, np.ones((n, 1))]), batch["label"].to_numpy(), weigh(batch)


def blocks(n_rows: int) -> list[slice]:
    """Stretches of rows whose chances fit the caches of a core."""
    return [slice(start, start + BLOCK_ROWS) for start in range(0, n_rows, BLOCK_ROWS)]


def class_log_odds(x: np.ndarray, coef: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Scores by row, model and class, the highest being 0; classes a model doesn't know are out of reach."""
    scores = (x @ coef.reshape(-1, x.shape[1]).T).reshape(len(x), *known.shape)
    scores = np.where(known, scores, -1e9)
    return scores - scores.max(axis=2, keepdims=True)


def _slope_terms(coef: np.ndarray, known: np.ndarray, x: np.ndarray, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss of each model over some rows, then its gradient."""
    return sum(_terms(coef, known, x[part], label[part], weights[part])[0] for part in blocks(len(x)))


def _terms(coef: np.ndarray, known: np.ndarray, x: np.ndarray, label: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss and gradient of each model over some rows, and the chance of every class."""
    scores = class_log_odds(x, coef, known)
    chance = np.exp(scores)
    total = chance.sum(axis=2, keepdims=True)
    chance /= total
    loss = np.log(total[:, :, 0]) - scores[np.arange(len(x)), :, label]
    residual = chance.copy()
    residual[np.arange(len(x)), :, label] -= 1
    slope = (weights[:, :, None] * residual).reshape(len(x), -1).T @ x
    return np.concatenate([(weights * np.where(weights > 0, loss, 0)).sum(axis=0), slope.ravel()]), chance


def _curved_terms(coef: np.ndarray, known: np.ndarray, x: np.ndarray, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss and gradient of each model over some rows, then its Hessian once per pair of classes and pair of inputs."""
    (a, b), (i, j) = np.triu_indices(coef.shape[1]), np.triu_indices(coef.shape[2])
    slope, hessian = 0, np.zeros((len(coef) * len(a), len(i)))
    columns = np.ascontiguousarray(x.T)
    for part in blocks(len(x)):
        terms, chance = _terms(coef, known, x[part], label[part], weights[part])
        slope = slope + terms
        spread = (weights[part, :, None] * chance[:, :, a] * ((a == b) - chance[:, :, b])).reshape(len(chance), -1)
        if len(hessian) < coef.shape[2]:
            # Few models with many inputs: a product of matrices each is less work than all pairs of inputs.
            for row, share in zip(hessian, spread.T):
                row += ((columns[:, part] * share) @ x[part])[i, j]
        else:
            hessian += spread.T @ (columns[i, part] * columns[j, part]).T
    return np.concatenate([slope, hessian.ravel()])


def _whole_hessians(terms: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    """The Hessian of each model, by class and input, from its distinct numbers."""
    n_models, n_classes, n_inputs = shape
    (a, b), (i, j) = np.triu_indices(n_classes), np.triu_indices(n_inputs)
    blocks = np.zeros((len(a), n_models, n_inputs, n_inputs))
    blocks[:, :, i, j] = blocks[:, :, j, i] = terms.reshape(n_models, len(a), len(i)).transpose(1, 0, 2)
    whole = np.zeros((n_models, n_classes, n_inputs, n_classes, n_inputs))
    whole[:, a, :, b, :] = whole[:, b, :, a, :] = blocks
    return whole.reshape(n_models, n_classes * n_inputs, -1)


def _product_terms(coef: np.ndarray, known: np.ndarray, direction: np.ndarray, x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The Hessian of each model's loss over some rows times its direction."""
    chance = np.exp(class_log_odds(x, coef, known))
    chance /= chance.sum(axis=2, keepdims=True)
    along = (x @ direction.reshape(-1, x.shape[1]).T).reshape(chance.shape)
    change = weights[:, :, None] * chance * (along - (chance * along).sum(axis=2, keepdims=True))
    return ((change.reshape(len(x), -1)).T @ x).ravel()


def _summed(rows: DataFrame, size: int, terms: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``terms`` over all rows; each task sends one vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += terms(batch)
        yield pa.RecordBatch.from_pydict({"terms": [total]})

    return rows.mapInArrow(run, "terms array<double>").select(Summarizer.sum(array_to_vector("terms"))).first()[0].toArray()


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=(1, 2), keepdims=True)


def _conjugate_gradients(product: Callable[[np.ndarray], np.ndarray], guess: Callable[[np.ndarray], np.ndarray],
                         slope: np.ndarray) -> np.ndarray:
    """Solve Hessian * step = slope for every model; ``guess`` solves it roughly."""
    step, left = np.zeros_like(slope), slope
    aim = STEP_ACCURACY ** 2 * _dot(left, left)
    direction = guess(left)
    size = _dot(left, direction)
    for _ in range(2 * slope[0].size):
        active = _dot(left, left) > aim
        if not active.any():
            break
        image = product(direction)
        length = np.where(active, size / np.where(active, _dot(direction, image), 1), 0)
        step, left = step + length * direction, left - length * image
        better = guess(left)
        before, size = size, _dot(left, better)
        direction = better + np.where(active, size / np.where(active, before, 1), 0) * direction
    return step


def _newton(coef: np.ndarray, known: np.ndarray, state: Callable, solve: Callable, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Newton steps from ``coef`` on, halved while they raise the loss; returns coefficients and gradient norms.

    ``state`` gives loss and gradient, and whatever else ``solve`` needs to find a step.
    """
    loss, slope, *more = state(coef)
    share = np.ones((len(coef), 1, 1))
    for _ in range(NEWTON_STEPS):
        norm = np.sqrt(_dot(slope, slope))
        if (norm < tolerance).all():
            break
        step = solve(coef, np.where(norm < tolerance, 0, slope), *more)
        for _ in range(20):
            trial = coef - share * step
            # Equal shifts of all intercepts change nothing; they are kept at a sum of 0.
            centre = (trial[:, :, -1] * known).sum(axis=1, keepdims=True) / known.sum(axis=1, keepdims=True)
            trial[:, :, -1] = np.where(known, trial[:, :, -1] - centre, 0)
            found = state(trial)
            worse = found[0] > loss + 1e-10 * np.abs(loss)
            if not worse.any():
                break
            share = np.where(worse[:, None, None], share / 2, share)
        coef, (loss, slope, *more) = trial, found
        share = np.minimum(2 * share, 1)
    return coef, np.sqrt(_dot(slope, slope)).ravel()


def fit_together(rows: DataFrame, n_classes: int, penalty: float, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit one model per weight of the stored ``rows`` (features, label from 0, weights).

    Each minimises the weighted log loss plus half the penalty times the sum of squared coefficients, intercepts
    excepted. Returns coefficients by model, class and input (the intercept last), which classes each model knows,
    and the norm of each gradient. A class whose rows have no weight in a model is unknown to it.
    """
    totals = rows.groupBy("label").agg(F.count("*"), Summarizer.sum(array_to_vector("weights"))).collect()
    known = np.zeros((len(totals[0][2]), n_classes), dtype=bool)
    for label, _, weights in totals:
        known[:, label] = weights.toArray() > 0
    coef, norm = fit_weighted(rows, sum(n for _, n, _ in totals), known, given_weights, penalty, tolerance)
    return coef, known, norm


def fit_weighted(rows: DataFrame, n_rows: int, known: np.ndarray, weigh: Callable[[pa.RecordBatch], np.ndarray],
                 penalty: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Fit the models of :func:`fit_together` where ``weigh`` finds the weights of a batch of the stored ``rows``.

    ``known`` tells which classes each model knows. A sample of about SAMPLE_ROWS rows gives one start for all models
    and a rough Hessian, which only shorten the way: gradients, and so the models, rest on all rows.
    """
    n_models, n_classes = known.shape
    sample = rows.sample(min(1.0, SAMPLE_ROWS / n_rows), seed=0).toArrow().combine_chunks().to_batches()
    if not sample:
        sample = rows.limit(1).toArrow().to_batches()
    x, label, weights = block_arrays(sample[0], weigh)
    n_inputs = x.shape[1]
    pairs = n_models * (n_classes * (n_classes + 1) // 2) * (n_inputs * (n_inputs + 1) // 2)
    if pairs > HESSIAN_TERMS:
        x, label, weights = (a[::-(-len(a) // FEW_ROWS)] for a in (x, label, weights))
    grown = weights * n_rows / len(x)
    ridge = np.full(n_inputs, penalty)
    ridge[-1] = 0
    size = n_models + known.size * n_inputs
    scale = np.abs(grown).sum(axis=0).mean() / n_classes
    # Keeps the rough Hessian solvable where the sample leaves a direction open.
    floor = np.diag(np.tile(ridge + 1e-3 * scale, n_classes))

    def closed(known: np.ndarray) -> np.ndarray:
        """Closes the directions that change no chance: equal shifts of all intercepts, and the intercepts of unknown classes."""
        last, unknown = np.zeros((2, *known.shape, n_inputs))
        last[:, :, -1], unknown[:, :, -1] = known, ~known
        last = last.reshape(len(known), -1)
        return np.diag(np.tile(ridge, n_classes)) + scale * (
            last[:, :, None] * last[:, None, :] + np.eye(last.shape[1]) * unknown.reshape(len(known), 1, -1))

    def state(sums: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        n, size = len(at), len(at) + at.size
        found = sums[:n] + (ridge * at ** 2).sum(axis=(1, 2)) / 2, sums[n:size].reshape(at.shape) + ridge * at
        return found if len(sums) == size else (*found, _whole_hessians(sums[size:], at.shape))

    def steps(known: np.ndarray) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        closing = closed(known)
        return lambda _, slope, hessian: np.linalg.solve(hessian + closing, slope.reshape(len(slope), -1, 1)).reshape(slope.shape)

    def solve(at: np.ndarray, slope: np.ndarray) -> np.ndarray:
        inverse = np.linalg.inv(_whole_hessians(_curved_terms(at, known, x, label, grown)[size:], at.shape) + floor)
        product = lambda v: _summed(rows, v.size, lambda batch: _product_terms(at, known, v, *block_arrays(batch, weigh)[::2])).reshape(v.shape) + ridge * v
        return _conjugate_gradients(product, lambda left: (inverse @ left.reshape(n_models, -1, 1)).reshape(left.shape), slope)

    # One model with the mean weights starts them all. Against few rows the penalty weighs more, which keeps the start from
    # following chance patterns of the sample.
    mean, any_known = weights.mean(axis=1, keepdims=True), known.any(axis=0, keepdims=True)
    start, _ = _newton(np.zeros((1, n_classes, n_inputs)), any_known, lambda at: state(_curved_terms(at, any_known, x, label, mean), at),
                       steps(any_known), 1e-3 * len(x) ** 0.5)
    start = np.where(known[:, :, None], start, 0)
    if pairs > HESSIAN_TERMS:
        full = lambda at: state(_summed(rows, size, lambda batch: _slope_terms(at, known, *block_arrays(batch, weigh))), at)
    else:
        solve = steps(known)
        norms, hessian = [], None

        def full(at: np.ndarray) -> tuple[np.ndarray, ...]:
            nonlocal hessian
            # Near the optimum the Hessian hardly changes: it is taken anew only while steps with the last one gain little.
            if len(norms) < 2 or norms[-1] > min(NEAR * n_rows, norms[-2] / 10):
                loss, slope, hessian = state(_summed(rows, size + pairs, lambda batch: _curved_terms(at, known, *block_arrays(batch, weigh))), at)
            else:
                loss, slope = state(_summed(rows, size, lambda batch: _slope_terms(at, known, *block_arrays(batch, weigh))), at)
            norms.append(np.sqrt(_dot(slope, slope)).max())
            return loss, slope, hessian

    return _newton(start, known, full, solve, max(tolerance, ROUNDING * n_rows))
