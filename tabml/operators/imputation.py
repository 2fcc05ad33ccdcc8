"""Several plausible values instead of one for missing numbers, and results pooled over them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions import known


@dataclass
class NormalDraws:
    """Draws of a column from its linear regression on others: weights (intercept first) and
    standard deviation for each copy of the data."""

    column: str
    others: tuple[str, ...]
    weights: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column: str, others: Sequence[str], copies: int, seed: int = 42) -> NormalDraws:
        """Learn from the rows where ``column`` is known; ``others`` are never missing.

        The regression comes from sums of products, taken in one aggregate. With a flat prior
        on the weights and the log variance, the variance is drawn from its posterior and
        then the weights given that variance, anew for each copy.
        """
        terms = [F.lit(1.0), *(F.col(c).cast("double") for c in others), known(column)]
        size = len(terms)
        pairs = [(i, j) for i in range(size) for j in range(i, size)]
        sums = df.where(known(column).isNotNull()).agg(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).first()
        products = np.zeros((size, size))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value or 0.0
        inverse = np.linalg.pinv(products[:-1, :-1])
        best = inverse @ products[:-1, -1]
        freedom = products[0, 0] - np.linalg.matrix_rank(products[:-1, :-1])
        if freedom < 1:
            raise ValueError(f"too few rows with {column} known")
        spread = max(products[-1, -1] - best @ products[:-1, -1], 0.0)
        draw = np.random.default_rng(seed)
        deviations = np.sqrt(spread / draw.chisquare(freedom, copies))
        weights = draw.multivariate_normal(np.zeros(size - 1), inverse, copies, method="eigh")
        return cls(column, tuple(others), best + weights * deviations[:, None], deviations)

    def completed(self, copy: int, key: str) -> Column:
        """The column in one copy: known values as they are, a draw for each missing one.

        A row's draw depends on its ``key`` and the copy alone.
        """
        weights = self.weights[copy].tolist()
        mean = sum((w * F.col(c) for w, c in zip(weights[1:], self.others)), F.lit(weights[0]))
        uniform = [(F.pmod(F.xxhash64(key, F.lit(copy), F.lit(part)), F.lit(1 << 52)) + 0.5) / float(1 << 52) for part in (0, 1)]
        normal = F.sqrt(-2 * F.log(uniform[0])) * F.cos(2 * math.pi * uniform[1])
        return F.coalesce(known(self.column), mean + float(self.deviations[copy]) * normal)


def pooled(estimates: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Rubin's rules over copies (rows) for each term (columns): the mean estimate, the variance
    within copies, the variance between them, and the standard error from both."""
    copies = len(estimates)
    within = (errors**2).mean(axis=0)
    between = estimates.var(axis=0, ddof=1) if copies > 1 else np.zeros_like(within)
    return np.stack([estimates.mean(axis=0), within, between, np.sqrt(within + (1 + 1 / copies) * between)])
