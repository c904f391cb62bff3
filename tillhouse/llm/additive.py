"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The method is from Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013). The log-odds are a sum of lookup tables, one per feature and one per selected
feature pair. Each boosting step fits a shallow tree to one table's bins and adds it to that table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise, product

import numpy as np

from tillhouse.llm.labelled import sigmoid

_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features, with bin edges in ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.cuts, strict=True)
        bins = [np.searchsorted(cuts, rows[:, feature]) for feature, cuts in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return sigmoid(log_odds)


def _bin_cuts(values: np.ndarray, bins: int) -> np.ndarray:
    """Combine quantile bin edges, for resolution, with equal-width edges that split wide gaps."""
    fractions = np.linspace(0, 1, bins // 2 + 1)[:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _empty_term(features: tuple[int, ...], cuts: Sequence[np.ndarray]) -> Term:
    term_cuts = tuple(cuts[feature] for feature in features)
    return Term(features, term_cuts, np.zeros([len(edges) + 1 for edges in term_cuts]))


def _histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the residuals (index 0) and loss Hessians (index 1) per table cell."""
    weights = (labels - probs, probs * (1 - probs))
    sums = [np.bincount(cells, weight, term.table.size) for weight in weights]
    return np.reshape(sums, (2, *term.table.shape))


def _split_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)


def _middle_argmax(gains: np.ndarray) -> int:
    """Return the index of the highest gain, taking the middle one when empty bins cause a tie."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2]


def _find_three_leaf_bounds(sums: np.ndarray) -> list[int]:
    """Return the leaf boundaries after two greedy splits of one feature's bins."""
    prefix = np.pad(sums.cumsum(axis=1), ((0, 0), (1, 0)))
    bounds = np.array([0, sums.shape[1]])
    split_points = np.arange(sums.shape[1])
    for _ in range(2):
        leaf = np.searchsorted(bounds, split_points, side="right")
        low = prefix[:, bounds[leaf - 1]]
        split = prefix[:, :-1]
        high = prefix[:, bounds[leaf]]
        gains = (
            _split_gain(split - low)
            + _split_gain(high - split)
            - _split_gain(high - low)
        )
        bounds = np.union1d(bounds, _middle_argmax(gains))
    return bounds.tolist()


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting a feature pair into quadrants after each pair of bins."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = (
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    )
    return sum(map(_split_gain, quadrants)) - _split_gain(total)


def _fit_shallow_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a shallow tree and return each cell's Newton step, which is constant within a leaf."""
    shape = sums.shape[1:]
    if len(shape) == 1:
        bounds = [_find_three_leaf_bounds(sums)]
    else:
        best_split = np.unravel_index(
            _middle_argmax(_quadrant_gains(sums).ravel()), shape
        )
        bounds = [
            (0, last_bin + 1, size)
            for last_bin, size in zip(best_split, shape, strict=True)
        ]
    steps = np.zeros(shape)
    for bin_ranges in product(*map(pairwise, bounds)):
        leaf = tuple(slice(*bin_range) for bin_range in bin_ranges)
        steps[leaf] = sums[0][leaf].sum() / (sums[1][leaf].sum() + _LEAF_L2_PENALTY)
    return steps


def fit_additive(
    rows: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 60,
    shrinkage: float = 0.1,
    bins: int = 256,
    pair_bins: int = 32,
) -> AdditiveModel:
    """Fit main effects, then the ``max_interactions`` pairs that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: Sequence[Term]) -> None:
        for term, cells in [(term, term.cells(rows)) for term in terms] * num_rounds:
            steps = shrinkage * _fit_shallow_tree(
                _histogram(term, cells, labels, sigmoid(log_odds))
            )
            term.table[...] += steps
            log_odds[:] += steps.ravel()[cells]

    features = range(rows.shape[1])
    fine, coarse = (
        [_bin_cuts(rows[:, f], count) for f in features] for count in (bins, pair_bins)
    )
    main_effects = [_empty_term((feature,), fine) for feature in features]
    boost(main_effects)
    probs = sigmoid(log_odds)
    interactions = sorted(
        (_empty_term(pair, coarse) for pair in combinations(features, 2)),
        key=lambda term: -_quadrant_gains(
            _histogram(term, term.cells(rows), labels, probs)
        ).max(),
    )[:max_interactions]
    boost(interactions)
    return AdditiveModel(intercept, (*main_effects, *interactions))
