"""Whitening of embeddings by shifted CholeskyQR.

Whitening turns vectors so that their components are uncorrelated, and scales
each component to variance one.  The components are the right singular vectors of
the centred table of vectors ``A``, one row per vector.  ``A`` is tall and narrow,
so it is factored as ``Q R`` without ever moving its rows: every pass multiplies
the rows as they stand with their own transpose (the Gram matrix, a few kilobytes
whatever the number of rows), takes the Cholesky factor of that, and turns the
rows by a triangular solve.  A small shift of the first Gram matrix keeps the
first factor defined for badly conditioned vectors; further passes make the
columns orthonormal to rounding.  The singular values and vectors of the composed
``R`` are those of ``A``, without the loss that squaring the table would bring.

Entries are stored as whole steps of ``1 / STEPS``, so that sums over any number
of vectors are exact and don't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import shuffle_partitions

STEPS = 64
OFFSET = 1_000_000
_LARGEST = 2.0**40          # entries beyond have no exact whole steps
_EMPTY = 1e-10              # Gram eigenvalue of a direction without variance
_BLOCK = 1 << 14            # rows that are turned at a time


@dataclass(frozen=True)
class Mean:
    """The mean of ``n`` whole-step vectors: ``whole + rest / n``, exactly."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def removed(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.rest / self.n

    def removed_times_n(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) * self.n - self.rest


@dataclass(frozen=True)
class Whitening:
    """A fitted basis: ``turn`` maps centred vectors to whitened components."""

    n: int
    mean: Mean
    turn: np.ndarray        # dimensions x components
    variances: np.ndarray   # falling, of the whole-step vectors
    total_variance: float
    identity_error: float   # largest fault of the whitened covariance


def whole_steps(vectors: DataFrame) -> DataFrame:
    """``(vec_id, steps)``: usable vectors of ``(vec_id, embedding)``.

    Left out are vectors that are NULL or empty, that hold an entry that is NULL,
    not finite or beyond 2**40 in size, and those whose length is not the most
    frequent one (of equally frequent lengths, the largest).  Repeated rows stay.
    """
    usable = F.forall("embedding", lambda c: F.coalesce(
        F.abs(c) < _LARGEST, F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(
        c.cast("double") * STEPS).cast("bigint") + OFFSET)
    found = vectors.where((F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("bigint"), steps.alias("steps"))
    most = (found.groupBy(F.size("steps").alias("d")).count()
            .orderBy(F.desc("count"), F.desc("d")).first())
    return found.where(F.size("steps") == (most["d"] if most else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1, dtype=np.int32) * width),
        pa.array(np.ascontiguousarray(matrix).ravel()))


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray],
            kind: str) -> np.ndarray:
    """The sum over all rows of a small matrix that ``measure`` gives a block.

    Every task adds up its own blocks.  The lines of those sums are added in a
    second stage, so that the driver gets one matrix, however many tasks ran.
    """
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            steps = _matrix(batch.column(0))
            for begin in range(0, len(steps), _BLOCK):
                part = measure(steps[begin:begin + _BLOCK])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)),
                 _lists(total)],
                names=["line", "entries"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            for line, entries in zip(batch.column(0).to_pylist(),
                                     _matrix(batch.column(1))):
                lines[line] = lines[line] + entries if line in lines else entries
        if lines:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(lines), pa.int32()),
                 _lists(np.array(list(lines.values())))],
                names=["line", "entries"])

    schema = f"line int, entries array<{kind}>"
    parts = rows.select("steps").mapInArrow(per_task, schema)
    lines = (parts.repartition(shuffle_partitions(rows.sparkSession), "line")
             .mapInArrow(added, schema).orderBy("line").collect())
    return np.array([line["entries"] for line in lines])


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Fit at most ``components`` on all ``rows(vec_id, steps)``.

    Directions in which the vectors do not vary have no whitened form and give no
    component.  Returns None for fewer than two different vectors.
    """
    def count_and_sum(x: np.ndarray) -> np.ndarray:
        return np.append(len(x), x.sum(axis=0))[None]

    first = _summed(rows, count_and_sum, "bigint")
    if not len(first):
        return None
    n, dims = int(first[0, 0]), first.shape[1] - 1
    mean = Mean(n, *np.divmod(first[0, 1:], n))
    factors: list[np.ndarray] = []

    def orthogonalised(x: np.ndarray) -> np.ndarray:
        """Gram matrix of centred rows after a solve with each factor so far."""
        turned = mean.removed(x).T
        for upper in factors:
            turned = np.linalg.solve(upper.T, turned)
        return turned @ turned.T

    # The shift depends on the size of the table only (Fukaya et al., 2020).
    products = _summed(rows, orthogonalised, "double")
    size = np.trace(products)
    if size == 0:
        return None
    shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps / 2 * size
    factors.append(np.linalg.cholesky(products + shift * np.eye(dims)).T)
    composed = factors[0]
    for _ in range(3):
        products = _summed(rows, orthogonalised, "double")
        # Directions without variance stay empty; the factor leaves them alone.
        values, vectors = np.linalg.eigh(products)
        idle = vectors[:, values < _EMPTY]
        upper = np.linalg.cholesky(products + idle @ idle.T).T
        factors.append(upper)
        composed = upper @ composed
        if np.abs(upper - np.eye(dims)).max() < 1e-13:
            break
    # The rows now equal (orthonormal columns, or empty ones) times ``composed``.
    idle = upper @ idle
    if idle.shape[1]:
        idle = np.linalg.qr(idle)[0]
    _, singular, right = np.linalg.svd(composed - idle @ (idle.T @ composed))
    kept = min(components, dims - idle.shape[1])
    variances = singular ** 2 / n
    turn = right[:kept].T / np.sqrt(variances[:kept])

    def covariance(x: np.ndarray) -> np.ndarray:
        whitened = mean.removed(x) @ turn
        return whitened.T @ whitened / n

    fault = np.abs(_summed(rows, covariance, "double") - np.eye(kept)).max()
    return Whitening(n, mean, turn, variances[:kept], float(variances.sum()),
                     float(fault))


def whiten(rows: DataFrame, fit: Whitening | None) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every row of ``(vec_id, steps)``.

    ``deviation`` is the squared length of ``n`` times the vector's distance from
    the mean, exact, or NULL beyond 2**62.  ``whitened`` lists the components in
    order of falling variance.  Without a fit there are no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            steps = _matrix(batch.column(1))
            away = fit.mean.removed(steps)
            too_far = np.square(away * fit.n).sum(axis=1) > 2.0**62
            exact = np.square(fit.mean.removed_times_n(steps)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, mask=too_far),
                 _lists(away @ fit.turn)],
                names=["vec_id", "deviation", "whitened"])

    schema = "vec_id bigint, deviation bigint, whitened array<double>"
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.select("vec_id", "steps").mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per usable vector and component, with figures of the whole fit.

    Columns: ``vec_id``, ``component`` (from 1), ``n`` vectors in the fit, the
    exact ``deviation`` of the vector, its ``whitened`` value, the share of all
    variance that the component explained (``explained``) and the largest fault of
    the whitened covariance (``identity_error``).  :func:`whole_steps` says which
    vectors are usable; repeated rows come back as often as they occur.
    """
    rows = whole_steps(vectors)
    fit = fit_whitening(rows, components)
    shares = ([] if fit is None else
              (fit.variances / fit.total_variance).tolist())
    return whiten(rows, fit).select(
        "vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("bigint").alias("n"), "deviation",
        F.col("col").alias("whitened"),
        F.get(F.array(*[F.lit(s) for s in shares]).cast("array<double>"),
              F.col("pos")).alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
