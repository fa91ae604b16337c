"""Least-squares and elastic-net solutions from moment matrices.

These run on the driver over (p+2)^2 moment matrices, the same division of
labour as MLlib's normal-equation solver: the data pass is the Spark
aggregation in ``moments``; what is solved here never grows with the rows.

Conventions (those of MLlib's ``LinearRegression`` with standardisation):
features and label are centred and scaled to unit population deviation on
the training rows; the penalty is ``lam / sd(y) * (alpha |w|_1 +
(1 - alpha) / 2 |w|^2)`` on the scaled coefficients, with an unpenalised
intercept; coefficients are mapped back to original units.  A feature
constant on the training rows gets coefficient 0.  Singular designs take
the minimum-norm least-squares solution, which gives the same fitted
values as any other minimiser.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hedonic.operators.moments import Moments

# Relative variance under which a column counts as constant.
CONSTANT_TOL = 1e-12
# Relative singular value below which a direction is treated as null.
RCOND = 1e-10


# Smallest squared Cholesky pivot, relative to the largest, for which a
# system is solved directly; below it the minimum-norm solve is used.
PIVOT_RATIO = 1e-8


def solve_symmetric(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve a symmetric positive semi-definite system.

    A well-conditioned system is solved directly after a Cholesky check;
    a singular or nearly singular one gets the minimum-norm least-squares
    solution (singular values below ``RCOND`` of the largest dropped)."""
    if a.shape[0] == 0:
        return np.zeros(0)
    try:
        piv = np.diag(np.linalg.cholesky(a)) ** 2
        if piv.min() > PIVOT_RATIO * piv.max():
            return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(a, b, rcond=RCOND)[0]


@dataclass
class LinearFit:
    intercept: float
    coef: np.ndarray  # one entry per slot of the moments it was fitted on
    iterations: int = 0


def _usable(cxx: np.ndarray, moments: Moments) -> np.ndarray:
    var = np.diag(cxx)
    raw = np.diag(moments.about)[1:-1]
    return var > CONSTANT_TOL * np.maximum(raw, 1.0)


def ols(moments: Moments) -> LinearFit:
    """Minimum-norm least squares with intercept."""
    n, mx, my, cxx, cxy, _ = moments.centred()
    p = moments.p
    coef = np.zeros(p)
    if n > 0 and p > 0:
        u = _usable(cxx, moments)
        if u.any():
            d = np.sqrt(np.diag(cxx)[u])
            a = cxx[np.ix_(u, u)] / np.outer(d, d)
            b = cxy[u] / d
            w = solve_symmetric(a, b)
            coef[u] = w / d
    intercept = my - float(mx @ coef) if n > 0 else float("nan")
    return LinearFit(intercept, coef)


def _objective(q, r, l1, w):
    return 0.5 * w @ q @ w - r @ w + l1 * np.abs(w).sum()


def _feature_sign(q: np.ndarray, r: np.ndarray, l1: float, w0: np.ndarray | None, tol: float = 1e-10,
                  max_iter: int | None = None) -> tuple[np.ndarray, int]:
    """Exact minimiser of 0.5 w'Qw - r'w + l1 |w|_1 by feature-sign search
    (active-set steps with a line search over sign changes)."""
    p = len(r)
    w = np.zeros(p) if w0 is None else w0.astype(float).copy()
    limit = max_iter or (20 * p + 200)
    it = 0
    for it in range(1, limit + 1):
        g = r - q @ w
        active = w != 0
        theta = np.sign(w)
        if np.all(np.abs(g[active] - l1 * theta[active]) <= tol * max(1.0, l1)):
            viol = np.where(active, -np.inf, np.abs(g) - l1)
            j = int(np.argmax(viol)) if p else 0
            if p == 0 or viol[j] <= tol * max(1.0, l1):
                break
            active[j] = True
            theta[j] = np.sign(g[j])
        idx = np.flatnonzero(active)
        cur = w[idx]
        target = solve_symmetric(q[np.ix_(idx, idx)], r[idx] - l1 * theta[idx])
        step = target - cur
        candidates = [target]
        crossing = (np.sign(target) != theta[idx]) & (step != 0)
        for k in np.flatnonzero(crossing):
            t = -cur[k] / step[k]
            if 0 < t < 1:
                point = cur + t * step
                point[k] = 0.0
                candidates.append(point)
        best, best_val = None, np.inf
        for c in candidates:
            trial = w.copy()
            trial[idx] = c
            val = _objective(q, r, l1, trial)
            if val < best_val:
                best, best_val = trial, val
        if best_val >= _objective(q, r, l1, w) - 1e-15 * max(1.0, abs(best_val)) and np.allclose(best, w):
            break
        best[np.abs(best) < 1e-300] = 0.0
        w = best
    return w, it


def elastic_net(moments: Moments, reg_param: float, alpha: float, warm: LinearFit | None = None,
                max_iter: int | None = None) -> LinearFit:
    """Elastic-net fit in MLlib's standardised convention; ``reg_param`` 0 is OLS."""
    if reg_param <= 0:
        return ols(moments)
    n, mx, my, cxx, cxy, syy = moments.centred()
    p = moments.p
    coef = np.zeros(p)
    its = 0
    if n > 0 and p > 0 and syy > 0:
        u = _usable(cxx, moments)
        if u.any():
            sd = np.sqrt(np.diag(cxx)[u] / n)
            sy = np.sqrt(syy / n)
            q = cxx[np.ix_(u, u)] / (n * np.outer(sd, sd))
            r = cxy[u] / (n * sd * sy)
            l1 = reg_param * alpha / sy
            l2 = reg_param * (1.0 - alpha) / sy
            q2 = q + l2 * np.eye(q.shape[0])
            if warm is not None:
                w0 = warm.coef[u] * sd / sy
            else:
                w0 = ols(moments).coef[u] * sd / sy
            w, its = _feature_sign(q2, r, l1, w0, max_iter=max_iter)
            coef[u] = w * sy / sd
    intercept = my - float(mx @ coef) if n > 0 else float("nan")
    return LinearFit(intercept, coef, its)


def sse(moments: Moments, fit: LinearFit) -> float:
    """Sum of squared errors of ``fit`` over the rows summarised by ``moments``."""
    n, mx, my, cxx, cxy, syy = moments.centred()
    b = fit.coef
    mean_error = my - fit.intercept - float(mx @ b)
    return float(max(n * mean_error**2 + syy - 2 * b @ cxy + b @ cxx @ b, 0.0))


def sst(moments: Moments) -> float:
    """Sum of squares of the label about its mean."""
    return float(max(moments.centred()[-1], 0.0))


def metrics(moments: Moments, fit: LinearFit) -> dict[str, float | None]:
    """n, mse and R^2 (about the rows' own label mean; None when undefined)."""
    n = moments.n
    if n <= 0:
        return {"n": 0, "mse": None, "r2": None}
    e = sse(moments, fit)
    t = sst(moments)
    return {"n": int(round(n)), "mse": e / n, "r2": (1.0 - e / t) if t > 0 else None}
