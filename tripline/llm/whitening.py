"""Embedding whitening with an incremental eigendecomposition.

Vectors are put on a grid of 1/256, so that counts and sums are exact, and every distinct
grid vector is fitted once. The covariance is never built by one task:

1. Each partition keeps a spectrum: count, mean, and the eigenvalues and eigenvectors of its
   scatter matrix. A vector joins by a centred rank-one update: the new eigenvalues are the
   roots of a secular equation, and directions it does not touch are deflated.
2. Two spectra are combined by successive rank-one updates, one for each eigenvector of the
   second and one for the distance between the means. Groups of partitions combine in
   parallel, level by level.
3. The eigenvectors found span the whole space. One more pass over the data builds the
   covariance in that basis (Rayleigh-Ritz), where it is nearly diagonal, and its small
   eigenproblem removes what rounding the updates have gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.llm.common import stored

GRID = 256
COMPONENTS = 4
FAN_IN = 32  # spectra that one task combines
NEGLIGIBLE = 1e-14  # of the largest eigenvalue
PRECISION = 1e-3  # last step of a root search, relative; its error is about the square
STEPS = 60

SPECTRUM = "part bigint, n bigint, mean array<double>, lengths array<double>, axes array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0, for ascending poles and positive weights.

    Every root lies above its own pole and below the next. It is returned as (distances,
    roots): row i of distances holds poles - roots[i], computed from the nearer pole, so that
    close poles lose no digits.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    # The sign at the middle of a gap tells which pole is nearer.
    middle = poles[None, :] - (poles + gaps / 2)[:, None]
    nearer_next = 1 + (weights / middle).sum(axis=1) < 0
    nearer_next[-1] = False
    origin = np.where(nearer_next, np.append(poles[1:], 0), poles)
    low, high = np.where(nearer_next, -gaps / 2, 0), np.where(nearer_next, 0, gaps / 2)
    high[-1] = gaps[-1]
    shifted = poles[None, :] - origin[:, None]
    below = np.tri(len(poles))
    here = np.arange(len(poles))
    own = shifted[here, here]
    # The last root has no next pole; one without weight beyond its range changes nothing.
    after = np.append(shifted[here[:-1], here[1:]], 2 * gaps[-1])
    step = (low + high) / 2
    for _ in range(STEPS):
        inverse = 1 / (shifted - step[:, None])
        value = 1 + inverse @ weights
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        inverse *= inverse
        slope, left = inverse @ weights, (inverse * below) @ weights
        # Each side of the gap is replaced by one pole with the same slope; that equation is quadratic.
        a, b = own - step, after - step
        c = value - a * left - b * (slope - left)
        p, q = (a + b) * value - a * b * slope, a * b * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * c * q, 0))
            new = step + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        settled = np.abs(new - step) <= PRECISION * np.abs(step)
        step = np.where(settled | (new > low) & (new < high), new, (low + high) / 2)
        if settled.all():
            break
    return shifted - step[:, None], origin + step


class Spectrum:
    """Count, mean and eigenpairs of the scatter matrix of a set of vectors."""

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.lengths, self.axes = np.zeros(0), np.zeros((size, 0))  # ascending; one axis per column

    def add(self, vector: np.ndarray) -> None:
        """A centred rank-one update with one vector."""
        self.n += 1
        shift = vector - self.mean
        self.mean = self.mean + shift / self.n
        self._update(shift * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """Add another set's scatter, axis by axis, and that of the two means."""
        if not other.n:
            return
        n = self.n + other.n
        shift = other.mean - self.mean
        for length, axis in zip(other.lengths, other.axes.T):
            self._update(np.sqrt(length) * axis)
        self._update(shift * np.sqrt(self.n * other.n / n))
        self.n, self.mean = n, self.mean + shift * (other.n / n)

    def _update(self, vector: np.ndarray) -> None:
        """Eigenpairs of the scatter plus the outer product of ``vector`` with itself."""
        size = vector @ vector
        if not size:
            return
        along = self.axes.T @ vector
        if len(self.lengths) < len(vector):
            rest = vector - self.axes @ along
            again = self.axes.T @ rest  # a second pass keeps the new axis orthogonal
            rest, along = rest - self.axes @ again, along + again
            norm = np.sqrt(rest @ rest)
            if norm > 1e-12 * np.sqrt(size):
                self.lengths = np.concatenate([[0.0], self.lengths])
                self.axes = np.column_stack([rest / norm, self.axes])
                along = np.concatenate([[norm], along])
        scale = max(self.lengths[-1], size)
        self._rotate_equal(along, NEGLIGIBLE * scale)
        # Deflation: an axis without a share in the vector keeps its length.
        live = np.flatnonzero(along * along > (NEGLIGIBLE * NEGLIGIBLE) * size)
        poles, share = self.lengths[live], along[live]
        distances, roots = secular_roots(poles, share * share)
        # Shares that belong exactly to the computed roots keep the new axes orthogonal.
        spread = poles[:, None] - poles[None, :]
        np.fill_diagonal(spread, 1)
        ratio = -distances / np.where(np.eye(len(live), dtype=bool), 1, -spread.T)
        exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(share)
        turned = exact[:, None] / distances.T
        turned /= np.sqrt((turned * turned).sum(axis=0))
        self.lengths[live], self.axes[:, live] = roots, self.axes[:, live] @ turned
        order = np.argsort(self.lengths, kind="stable")
        self.lengths, self.axes = self.lengths[order], self.axes[:, order]

    def _rotate_equal(self, along: np.ndarray, close: float) -> None:
        """Within axes of equal length, turn the vector's whole share onto one of them."""
        for i in np.flatnonzero(np.diff(self.lengths) <= close):
            both = np.hypot(along[i], along[i + 1])
            if both:
                c, s = along[i + 1] / both, along[i] / both
                first, second = self.axes[:, i].copy(), self.axes[:, i + 1].copy()
                self.axes[:, i], self.axes[:, i + 1] = c * first - s * second, s * first + c * second
                along[i], along[i + 1] = 0, both

    def row(self, part: int) -> pa.RecordBatch:
        values = [part, self.n, self.mean, self.lengths, self.axes.T.ravel()]
        kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                          ["part", "n", "mean", "lengths", "axes"])

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        spectrum = cls(len(row["mean"]))
        spectrum.n, spectrum.mean = row["n"], np.array(row["mean"])
        spectrum.lengths = np.array(row["lengths"])
        spectrum.axes = np.array(row["axes"]).reshape(len(row["lengths"]), len(row["mean"])).T.copy()
        return spectrum


def _matrix(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def grid_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, x) of the rows whose vector holds finite numbers only; ``x`` is an array of longs."""
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda c: F.coalesce(
        c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return rows.where(whole).select(key, F.transform(vector, lambda c: F.floor(GRID * c.cast("double"))).alias("x"))


def _combined(spectra: DataFrame, size: int) -> Spectrum:
    """Combine the partitions' spectra, up to ``FAN_IN`` of them per task and level."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = Spectrum(size), None
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"] if part is None else min(part, row["part"])
                total.merge(Spectrum.read(row))
        if part is not None:
            yield total.row(part)

    left = spectra.count()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        spectra = stored(spectra.repartition(left).mapInArrow(merged, SPECTRUM), "spectra")
    total = Spectrum(size)
    for row in spectra.collect():  # at most FAN_IN spectra
        total.merge(Spectrum.read(row.asDict()))
    return total


def _sum_over(fit: DataFrame, size: int, partial) -> np.ndarray:
    """The sum of ``partial(x)`` (an array) over all blocks of rows, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = partial(_matrix(batch, "x", size)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    kind = "bigint" if partial(np.zeros((1, size), np.int64)).dtype == np.int64 else "double"
    sums = fit.mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect())])


class Whitening:
    """Means, unit axes and variances of the leading components of a fitted list."""

    def __init__(self, n, sums, axes, variances, trace, identity_error):
        self.n, self.sums, self.axes, self.variances = n, sums, axes, variances
        self.trace, self.identity_error = trace, identity_error

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, one column per component."""
        return (x - self.sums / self.n) @ self.axes / np.sqrt(self.variances)


def fit_whitening(fit: DataFrame, size: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit the distinct vectors ``x`` of a table; None if they do not vary at all."""
    totals = _sum_over(fit, size, lambda x: np.append(x.sum(axis=0), len(x)).astype(np.int64))
    if not len(totals):
        return None
    sums, n = totals[:-1], int(totals[-1])
    mean = sums / n

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        own = Spectrum(size)
        for batch in batches:
            for vector in _matrix(batch, "x", size).astype(float):
                own.add(vector)
        if own.n:
            yield own.row(TaskContext.get().partitionId())

    basis = _combined(stored(fit.mapInArrow(spectrum, SPECTRUM), "spectra"), size).axes
    # Directions in which no vector varies complete the basis, so that nothing can be missing from it.
    basis = np.linalg.qr(np.column_stack([basis[:, ::-1], np.eye(size)]))[0]

    def covariance(x: np.ndarray) -> np.ndarray:
        turned = (x - mean) @ basis
        return turned.T @ turned

    ritz = _sum_over(fit, size, covariance).reshape(size, size) / n
    variances, turns = np.linalg.eigh((ritz + ritz.T) / 2)
    trace = float(np.trace(ritz))
    chosen = np.argsort(-variances, kind="stable")[:components]
    chosen = chosen[variances[chosen] > NEGLIGIBLE * size * max(trace, 0)]
    if not len(chosen):
        return None
    found = Whitening(n, sums, basis @ turns[:, chosen], variances[chosen], trace, 0.0)

    def whitened(x: np.ndarray) -> np.ndarray:
        y = found.apply(x)
        return np.vstack([y.T @ y, y.sum(axis=0)])

    second = _sum_over(fit, size, whitened).reshape(-1, len(chosen)) / n
    result = second[:-1] - np.outer(second[-1], second[-1])
    found.identity_error = float(np.abs(result - np.eye(len(chosen))).max())
    return found


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) per row and component.

    Rows whose vector is null or holds a null or non-finite entry are left out, and so are
    vectors of another length than most. Repeated rows are fitted once and returned each time.
    Components without variance are left out: vectors that are all equal, like an empty table,
    give no rows. ``deviation`` is exact; a sum beyond 64 bits raises an error.
    """
    grid = grid_vectors(rows, key, vector)
    lengths = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    grid = grid.where(F.size("x") == size)
    kind = rows.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    model = fit_whitening(stored(grid.select("x").distinct(), "grid-vectors"), size, components) if size else None
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for batch in batches:
            x = _matrix(batch, "x", size)
            if np.square(model.n * x.astype(float) - model.sums).sum(axis=1).max(initial=0) >= 2.0**63:
                raise OverflowError("the deviation of a vector passes 64 bits")
            deviation = np.square(model.n * x - model.sums).sum(axis=1)
            constant = lambda value, kind: pa.array(np.full(len(x) * k, value), kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), constant(model.n, pa.int64()),
                pa.array(np.repeat(deviation, k)), pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.variances / model.trace, len(x))),
                constant(model.identity_error, pa.float64())],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(run, schema)
