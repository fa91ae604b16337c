"""Greedy forward selection scored by holdout R^2, from moment matrices.

Every candidate fit is a least-squares solve on a sub-block of the
training moments and every score a quadratic form of the holdout moments,
so a whole search costs one Spark aggregation however many candidates and
steps it tries.  A categorical enters as its whole one-hot block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hedonic.operators.features import Design
from hedonic.operators.moments import Moments
from hedonic.operators.solvers import LinearFit, metrics, ols

# A step must raise the score by more than this to be accepted.
MIN_GAIN = 0.001
# Scores closer than this count as a tie, won by the earlier candidate.
TIE = 1e-9


@dataclass
class Step:
    step: int
    term: str
    r2_before: float
    r2_after: float


def term_slots(design: Design, terms: list[str]) -> np.ndarray:
    """Slots of ``terms`` in the moments of ``design``."""
    offsets = design.offsets()
    parts = [np.arange(offsets[t][0], offsets[t][0] + offsets[t][1]) for t in terms]
    return np.concatenate(parts).astype(int) if parts else np.zeros(0, dtype=int)


def holdout_r2(train: Moments, holdout: Moments, design: Design, terms: list[str]) -> tuple[float | None, LinearFit]:
    slots = term_slots(design, terms)
    fit = ols(train.subset(slots))
    return metrics(holdout.subset(slots), fit)["r2"], fit


def score_round(train: Moments, holdout: Moments, design: Design, chosen: list[str],
                candidates: list[str]) -> list[tuple[str, float | None, bool]]:
    """(term, holdout R^2 of chosen + term, is_best) for every candidate."""
    scored = [(c, holdout_r2(train, holdout, design, chosen + [c])[0]) for c in candidates]
    best, best_r2 = None, None
    for c, r2 in scored:
        if r2 is not None and (best_r2 is None or r2 > best_r2 + TIE):
            best, best_r2 = c, r2
    return [(c, r2, c == best) for c, r2 in scored]


def forward_select(train: Moments, holdout: Moments, design: Design, candidates: list[str],
                   base: list[str] | None = None, start: float | None = None,
                   min_gain: float = MIN_GAIN) -> tuple[list[Step], list[str]]:
    """Greedy search: add the best unused candidate while it gains more than
    ``min_gain``; ``base`` terms are always kept."""
    chosen = list(base or [])
    current = start if start is not None else holdout_r2(train, holdout, design, chosen)[0]
    remaining = [c for c in candidates if c not in chosen]
    trace: list[Step] = []
    while remaining:
        best, best_r2 = None, None
        for c, r2, is_best in score_round(train, holdout, design, chosen, remaining):
            if is_best:
                best, best_r2 = c, r2
        if best is None or current is None or best_r2 - current <= min_gain:
            break
        trace.append(Step(len(trace) + 1, best, current, best_r2))
        chosen.append(best)
        remaining.remove(best)
        current = best_r2
    return trace, chosen
