"""Fit a rule ensemble on a bounded sample, with rules from boosted trees and lasso weights."""

from collections.abc import Iterator

import numpy as np

# A split condition: (column index, True for > or False for <=, threshold).
Step = tuple[int, bool, float]
Path = tuple[Step, ...]

MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.2
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 60, 40, 1e-7


def fit_tree_paths(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Path]:
    """Fit gradient-boosted trees and return the distinct decision paths to their nodes.

    Each tree is fit on a random half of the rows and columns to diversify the rules.
    """
    rng = np.random.default_rng(seed)
    logits = np.zeros(len(labels))
    paths = set()
    for _ in range(trees):
        rows, columns = (rng.permutation(size)[::2] for size in features.shape)
        probs = _sigmoid(logits)
        for path, node_rows, is_leaf in _nodes(
            features, labels - probs, rows, columns, depth, ()
        ):
            # A later bound on the same side of a column is tighter, so it replaces the earlier one.
            paths.add(tuple(sorted({step[:2]: step for step in path}.values())))
            if is_leaf:
                p = probs[node_rows]
                newton_step = (labels[node_rows] - p).sum() / ((p * (1 - p)).sum() + 1)
                logits[holds(path, features)] += LEARNING_RATE * newton_step
    return sorted(paths - {()})


def holds(path: Path, features: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that satisfy every condition in the path."""
    mask = np.ones(len(features), bool)
    for column, above, threshold in path:
        mask &= (features[:, column] > threshold) == above
    return mask


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights minimising mean log loss plus ``penalty`` times the L1 norm.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    # Deduplicate rows with the same indicators and label into one weighted sample.
    packed = np.packbits(np.column_stack([indicators, labels > 0]), axis=1)
    _, unique_rows, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design = np.column_stack(
        [np.ones(len(unique_rows), np.float32), indicators[unique_rows]]
    )
    labels, freqs = labels[unique_rows], counts / counts.sum()
    penalties = np.append(0, np.full(indicators.shape[1], penalty))

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return design[:, weights != 0] @ weights[weights != 0]

    def loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return freqs @ (np.logaddexp(0, logits) - labels * logits) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(compute_logits(weights))
        prev_loss = loss(weights)
        grad = (freqs * (probs - labels)).astype(np.float32) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(grad) >= penalties))
        scaled = (
            design[:, active] * np.sqrt(freqs * probs * (1 - probs), dtype="f")[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _newton_step(
            scaled.T @ scaled, grad[active], weights[active], penalties[active]
        )
        while loss(weights + step) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - loss(weights) < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _nodes(
    features: np.ndarray,
    residuals: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    depth: int,
    path: Path,
) -> Iterator[tuple[Path, np.ndarray, bool]]:
    """Grow a regression subtree, yielding ``(path, rows, is_leaf)`` for each node."""
    can_split = len(path) < depth and len(rows) >= 2 * MIN_LEAF_ROWS
    splits = (
        (*_find_best_split(features[rows, j], residuals[rows]), int(j)) for j in columns
    )
    gain, threshold, column = max(splits) if can_split else (0, None, None)
    yield path, rows, gain <= _TOLERANCE
    if gain > _TOLERANCE:
        for above in (False, True):
            child_rows = rows[(features[rows, column] > threshold) == above]
            child_path = (*path, (column, above, threshold))
            yield from _nodes(
                features, residuals, child_rows, columns, depth, child_path
            )


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the best split's reduction in squared error and its midpoint threshold."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    n_left = np.arange(1, len(values))
    is_valid = (values[:-1] < values[1:]) & (
        np.minimum(n_left, n_left[::-1]) >= MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * (1 / n_left + 1 / n_left[::-1])
    best = gains.argmax()
    return float(gains[best]), float(values[best] + values[best + 1]) / 2


def _newton_step(
    hessian: np.ndarray, grad: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weight update that minimises the L1-penalised quadratic model of the loss."""
    new_weights = weights.tolist()
    grad = grad.astype(float)
    for _ in range(_SWEEPS):
        for j, (row, penalty) in enumerate(zip(hessian, penalties.tolist())):
            curvature = float(row[j]) + 1e-12
            rho = curvature * new_weights[j] - float(grad[j])
            soft_thresholded = (rho - max(-penalty, min(rho, penalty))) / curvature
            if soft_thresholded != new_weights[j]:
                grad += row * (soft_thresholded - new_weights[j])
                new_weights[j] = soft_thresholded
    return new_weights - weights
