"""Whitening of embeddings: their leading principal components, scaled to variance one.

Entries are rounded down to a grid, so that equal vectors are equal exactly and sums are
exact. The covariance is taken over the different vectors: Spark sums them, then the
products of what is left after subtracting the mean, a matrix for each partition. The matrix
has the size of one vector squared, so its eigenvectors are found on the driver and
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloader.llm.storage import stored
from starloader.llm.symmetric_eigen import leading

#: Entries are rounded down to multiples of 1 / GRID.
GRID = 256


@dataclass
class Whitener:
    """``(x - sums / n) @ scaled`` whitens a vector x of the grid; ``explained`` are the shares of the variance."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.scaled

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """The exact sum of (n * x - sums) ** 2 for each row, as text."""
        apart = self.n * x - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * max(apart.shape[1], 1) >= 2.0**62:
            apart = apart.astype(object)  # whole numbers of any size
        return (apart * apart).sum(1).astype(str)


def _totals(fit: DataFrame, kind: str, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``rows_of`` over all batches of vectors. It returns a matrix of ``kind``; each of its rows is summed by itself."""
    schema = f"row int, total array<{kind}>"

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(rows_of(np.stack(f["x"])) for f in frames if len(f))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"row": np.arange(len(total)), "total": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "total": [np.sum(np.stack(rows["total"]), axis=0)]})

    summed = fit.mapInPandas(partial, schema).groupBy("row").applyInPandas(add, schema)
    return np.array([r.total for r in summed.orderBy("row").collect()])


def _covariance(fit: DataFrame, n: int, values_of: Callable[[np.ndarray], np.ndarray], mean: np.ndarray) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        centred = values_of(x) - mean
        return centred.T @ centred

    return _totals(fit, "double", products) / n


def grid_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector on the grid, of every row whose vector has neither null nor non-finite entries.

    Of vectors with different lengths, only those of the most common length are kept (of
    lengths equally common, the smallest).
    """
    entries = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), entries.alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = stored(rows.where(F.coalesce(sound, F.lit(False))).select("vec_id", F.transform("v", lambda c: F.floor(c * GRID)).alias("x")), "grid-vectors")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0))


def fit(different: DataFrame, k: int = 4) -> tuple[Whitener, float]:
    """The whitener for the vectors ``x`` of ``different``, and its error.

    The error is the largest difference between the covariance of the whitened vectors and the
    identity, measured on all of them. Components without variance are left out, so there are
    fewer than ``k`` if the vectors span fewer directions, and none without two different vectors.
    """
    n = different.count()
    sums = _totals(different, "long", lambda x: x.sum(0, keepdims=True))[0] if n else np.zeros(0, np.int64)
    if not len(sums):
        return Whitener(n, sums, np.zeros((0, 0)), np.zeros(0)), 0.0
    covariance = _covariance(different, n, lambda x: x, sums / n)
    values, vectors = leading((covariance + covariance.T) / 2, k)
    real = values > values.max() * len(sums) * np.finfo(float).eps
    whitener = Whitener(n, sums, vectors[:, real] / np.sqrt(values[real]), values[real] / np.trace(covariance) if real.any() else np.zeros(0))
    if not real.any():
        return whitener, 0.0
    mean = _totals(different, "double", lambda x: whitener.apply(x).sum(0, keepdims=True))[0] / n
    return whitener, float(np.abs(_covariance(different, n, whitener.apply, mean) - np.eye(real.sum())).max())


def whiten(vectors: DataFrame, k: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for each vector and each of its ``k`` leading components, numbered from 1.

    Columns: ``vec_id``; ``component``; ``n``, the number of different vectors; ``deviation``, the
    exact sum over all entries of (n * entry - sum of that entry) ** 2; ``whitened``, the value on
    the component; ``explained``, the component's share of the variance; ``identity_error``.
    ``grid_vectors`` says which rows take part, ``fit`` when there are fewer components. Rows
    may repeat ids or vectors; each different vector counts once in the fit.
    """
    rows = grid_vectors(vectors, id_col, vector_col)
    whitener, error = fit(stored(rows.select("x").distinct(), "different-vectors"), k)
    shared = vectors.sparkSession.sparkContext.broadcast(whitener)

    @F.pandas_udf("deviation string, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x) or not len(shared.value.explained):
            return pd.DataFrame({"deviation": [None] * len(x), "whitened": pd.Series([[]] * len(x), dtype=object)})
        values = np.stack(x)
        return pd.DataFrame({"deviation": shared.value.deviation(values), "whitened": list(shared.value.apply(values))})

    found = rows.select("vec_id", project("x").alias("p")).select("vec_id", F.col("p.deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("p.whitened").alias("place", "whitened"))
    explained = F.get(F.lit(whitener.explained.tolist()).cast("array<double>"), F.col("place"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitener.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
