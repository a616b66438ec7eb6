"""A survival model of lifetimes that also learns from those that have not ended yet.

``log T = b0 + b . x + s * e``, with T Weibull-distributed given x.  A lifetime that has not
ended counts with the chance of having lasted this long.  In terms of ``b / s`` and
``1 / s`` the likelihood has a single peak, which Newton's method climbs.  Every step is one
aggregate over the rows; the driver gets as many sums as there are pairs of coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Weibull:
    """Fitted coefficients: ``intercept``, one of ``weights`` for each feature, and ``scale``."""

    features: list[str]
    intercept: float
    weights: list[float]
    scale: float

    def median(self) -> Column:
        """The lifetime that half of all with these features reach."""
        centre = sum((w * F.col(c) for c, w in zip(self.features, self.weights, strict=True)), F.lit(self.intercept))
        return F.exp(centre + self.scale * np.log(np.log(2)))


def fit_weibull(rows: DataFrame, features: list[str], time: str, ended: str, weight: str, steps: int = 100) -> Weibull | None:
    """The coefficients that maximise the weighted likelihood of ``rows``; None if no
    single choice does.

    ``time`` is over 0, ``ended`` is 1 for lifetimes that have ended and 0 for others.
    The rows are read once a step, so persist them.
    """
    w, d = F.col(weight).cast("double"), F.col(ended).cast("double")
    log_time = F.log(F.col(time).cast("double"))
    inputs = [F.lit(-1.0), *(-F.col(c).cast("double") for c in features), log_time]
    pairs = list(combinations_with_replacement(range(len(inputs)), 2))
    first = rows.agg(F.sum(w * d), F.sum(w), F.sum(w * log_time) / F.sum(w)).first()
    if not first[0]:
        return None
    at = np.array([first[2], *[0.0] * len(features), 1.0])

    def climb(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The mean log-likelihood at these coefficients, its slope and its curvature."""
        z = sum((float(p) * v for p, v in zip(at, inputs, strict=True)), F.lit(0.0))
        data = rows.select(w.alias("w"), d.alias("d"), z.alias("z"), *(v.alias(f"v{k}") for k, v in enumerate(inputs)))
        hazard = F.col("w") * F.exp("z")
        sums = data.agg(
            F.sum(F.col("w") * F.col("d") * (F.col("z") + float(np.log(at[-1]))) - hazard),
            *(F.sum((F.col("w") * F.col("d") - hazard) * F.col(f"v{k}")) for k in range(len(inputs))),
            *(F.sum(hazard * F.col(f"v{i}") * F.col(f"v{j}")) for i, j in pairs),
        ).first()
        sums = np.array(sums, float) / first[1]
        slope, curve = sums[1 : 1 + len(at)], np.zeros((len(at), len(at)))
        curve[tuple(zip(*pairs, strict=True))] = sums[1 + len(at) :]
        curve = curve + np.triu(curve, 1).T
        slope[-1] += first[0] / first[1] / at[-1]
        curve[-1, -1] += first[0] / first[1] / at[-1] ** 2
        return sums[0], slope, curve

    height, slope, curve = climb(at)
    for _ in range(steps):
        spread = np.sqrt(np.diag(curve))
        if not np.isfinite(curve).all() or not (spread > 0).all() or np.linalg.eigvalsh(curve / np.outer(spread, spread))[0] < 1e-11:
            return None
        step = np.linalg.solve(curve, slope)
        if slope @ step < 1e-18:
            scale = 1 / at[-1]
            return Weibull(features, at[0] * scale, (at[1:-1] * scale).tolist(), scale)
        share = 1.0
        while True:
            new = at + share * step
            if new[-1] > 0:
                found = climb(new)
                if np.isfinite(found[0]) and found[0] >= height - 1e-13 * abs(height):
                    break
            share /= 2
            if share < 1e-12:
                return None
        at, (height, slope, curve) = new, found
    return None
