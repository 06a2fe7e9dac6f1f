"""Many logistic regressions over the same rows, fitted together.

A search compares models that share their rows and most of their columns.  Each Newton step of all of them is one pass: a task
sums every model's gradient, curvature and log-likelihood over its cells with numpy, and the driver solves one small system per
model.  A search step so costs a few passes however many candidates it has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.formula import Term

#: Newton steps at most, and the relative fall in deviance below which a model has converged.
MAX_STEPS, TOLERANCE = 50, 1e-12


def _summed(cells: DataFrame, sums) -> np.ndarray:
    """``sums(batch)``, a flat array of numbers, added up over all batches of ``cells``."""
    def add(batches):
        total = None
        for batch in batches:
            found = sums(batch)
            total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "v": pa.array(total, pa.float64())})

    rows = cells.mapInArrow(add, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()  # as long as the array
    return np.array([r["v"] for r in sorted(rows)])


@dataclass
class JointFits:
    """Fits over a table of feature cells (``_n`` rows and ``_sy`` positive labels each) that all use columns of ``terms``."""

    cells: DataFrame
    terms: tuple[Term, ...]
    levels: dict[str, list[str]]

    def __post_init__(self):
        self.places: dict[Term, list[int]] = {}
        at = 1  # after the intercept
        for term in self.terms:
            width = len(self.levels[term.column]) - 1 if term.factor else 1
            self.places[term] = list(range(at, at + max(width, 0)))
            at += max(width, 0)
        design, size = self._design(), at
        self.centre, self.scale = np.zeros(size), np.ones(size)

        def moments(batch):
            x, n, _ = design(batch)
            return np.concatenate([[n.sum()], n @ x, n @ x**2])

        found = _summed(self.cells, moments)
        if not len(found):
            raise ValueError("no complete rows to fit")
        self.rows, mean = found[0], found[1:1 + size] / found[0]
        spread = np.sqrt(np.maximum(found[1 + size:] / found[0] - mean**2, 0))
        self.varies = spread > 1e-12 * np.maximum(np.abs(mean), 1)
        self.centre[1:], self.scale[self.varies] = mean[1:], spread[self.varies]
        centre, scale = self.centre, self.scale

        def products(batch):
            x, n, _ = design(batch)
            x = (x - centre) / scale
            return (x.T @ (x * n[:, None])).reshape(-1)

        self.correlation = _summed(self.cells, products).reshape(size, size) / self.rows

    def _design(self):
        terms, levels = self.terms, self.levels

        def design(batch):
            """Intercept and all terms' columns, with the cells' rows and positive labels."""
            columns = [np.ones(batch.num_rows)]
            for term in terms:
                values = batch.column(term.column)
                if term.factor:
                    texts = np.array(values.cast(pa.string()).to_pylist(), object)
                    columns += [(texts == level).astype(float) for level in levels[term.column][1:]]
                else:
                    columns.append(values.to_numpy(zero_copy_only=False).astype(float))
            return np.column_stack(columns), *(batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("_n", "_sy"))

        return design

    def rank(self, places: list[int]) -> int:
        """Columns among ``places`` that the rows can tell apart; a constant one repeats the intercept."""
        varying = [p for p in places if p == 0 or self.varies[p]]
        return int(np.linalg.matrix_rank(self.correlation[np.ix_(varying, varying)], tol=1e-9, hermitian=True))

    def aics(self, models: list[tuple[Term, ...]]) -> list[float]:
        """The AIC of the maximum-likelihood fit of each model, as :func:`basketweave.plans.training.fit_logistic` gives it."""
        places = [[0, *(p for t in self.terms if t in m for p in self.places[t])] for m in models]
        betas = [np.zeros(len(p)) for p in places]
        deviances, open_models = [np.inf] * len(models), list(range(len(models)))
        design, centre, scale = self._design(), self.centre, self.scale
        for _ in range(MAX_STEPS):
            tried = [(places[i], betas[i]) for i in open_models]

            def step(batch, tried=tried):
                x, n, y = design(batch)
                x, out = (x - centre) / scale, []
                for columns, beta in tried:
                    part = x[:, columns]
                    z = part @ beta
                    mu = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                    weight = n * mu * (1 - mu)
                    likelihood = (y * z - n * np.logaddexp(0, z)).sum()
                    out += [[likelihood], part.T @ (y - n * mu), (part.T @ (part * weight[:, None])).reshape(-1)]
                return np.concatenate(out)

            sums, at, still = _summed(self.cells, step), 0, []
            for i in open_models:
                size = len(places[i])
                deviance, gradient = -2 * sums[at], sums[at + 1:at + 1 + size]
                curvature = sums[at + 1 + size:at + 1 + size + size**2].reshape(size, size)
                at += 1 + size + size**2
                if not abs(deviances[i] - deviance) <= TOLERANCE * (abs(deviance) + 1):
                    still.append(i)
                    betas[i] = betas[i] + np.linalg.pinv(curvature, rcond=1e-12, hermitian=True) @ gradient
                deviances[i] = deviance
            open_models = still
            if not open_models:
                break
        return [float(d) + 2 * self.rank(p) for d, p in zip(deviances, places)]
