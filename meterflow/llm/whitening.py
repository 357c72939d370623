"""Whitening of embeddings: vectors turned and scaled so that their covariance is the identity.

The principal components are found incrementally. Every task keeps the
eigendecomposition of the vectors it has seen and takes in each further one as a
rank-one update, whose new eigenvalues are the roots of a secular equation.
Tasks' decompositions are combined in the same way, one eigenvector at a time.
A last pass over the vectors refines the leading components until they are
exact to double precision.

Entries are put on an integer grid first, so counts, sums and distances from
the mean are exact whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.sources.workspace import ensure_checkpoint_dir

_EPS = np.finfo(float).eps
#: Entries from this size on can't be put on the grid and count as not finite.
_LARGEST = float(2**40)
_FAN_IN = 16


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising ``poles``.

    Returns the pole nearest to each root, as a number, and the root's distance from it: that keeps
    the small differences between roots and poles exact. Each step fits a
    rational function with the two neighbouring poles; where it leaves the interval, the interval is halved.
    """
    m, total = len(poles), weights.sum()
    upper = np.append(poles[1:], poles[-1] + total)
    middle = 1 + (weights / (poles - ((poles + upper) / 2)[:, None])).sum(1)
    near = np.arange(m) + ((middle < 0) & (np.arange(m) < m - 1))
    shifted = poles - poles[near][:, None]
    half, below = (upper - poles) / 2, near == np.arange(m)
    low, high = np.where(below, 0.0, -half), np.where(below, half, 0.0)
    low[-1], high[-1] = (0.0, half[-1]) if middle[-1] >= 0 else (half[-1], 2 * half[-1])
    x = (low + high) / 2
    own, next_pole = np.arange(m), np.append(np.arange(1, m), m - 1)
    left = np.tri(m)
    for _ in range(60):
        gap = shifted - x[:, None]
        terms = weights / gap
        f, slopes = 1 + terms.sum(1), terms / gap
        slope = slopes.sum(1)
        exact = np.abs(f) <= 8 * _EPS * (1 + np.abs(terms).sum(1) + np.abs(x) * slope)  # as near as rounding allows
        if exact.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        lower_slope = (slopes * left).sum(1)
        a, b = gap[own, own], gap[own, next_pole]
        b[-1] = high[-1] - x[-1] + total
        p = f - a * lower_slope - b * (slope - lower_slope)
        q, r = (a + b) * f - a * b * slope, a * b * f
        root = np.sqrt(np.maximum(q * q - 4 * p * r, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(q <= 0, (q - root) / (2 * p), 2 * r / (q + root))
        new = x + step
        x = np.where(exact, x, np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2))
    return near, x


@dataclass
class Spectrum:
    """Count, exact sums, and eigendecomposition of the scatter of some vectors around their mean.

    ``values`` rise; ``vectors`` has the eigenvectors of all that are not 0 as columns.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray | None = None

    def __post_init__(self):
        if self.vectors is None:
            self.vectors = np.zeros((len(self.sums), 0))

    def _add(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself to the scatter."""
        size = v @ v
        if not size:
            return
        z = v @ self.vectors
        rest = v - self.vectors @ z
        again = rest @ self.vectors  # once more, as the first difference is not quite orthogonal
        z, rest = z + again, rest - self.vectors @ again
        outside = np.sqrt(rest @ rest)
        d, u = self.values, self.vectors
        if len(d) < len(v) and outside > 1e-12 * np.sqrt(size):  # a direction not seen before
            d, z, u = np.append(0.0, d), np.append(outside, z), np.column_stack([rest / outside, u])
        # Deflation: an eigenvector that v has no part in stays as it is, and of two with the same
        # value, one can be turned away from v.
        small = 8 * _EPS * max(d[-1], size)
        for k in np.flatnonzero(np.diff(d) <= small):
            r = np.hypot(z[k], z[k + 1])
            if r:
                c, s = z[k + 1] / r, z[k] / r
                u[:, [k, k + 1]] = u[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
                z[k], z[k + 1] = 0.0, r
        used = np.abs(z) * np.sqrt(size) > small
        if used.all():
            self.values, self.vectors = _updated(d, z, u)
        elif used.any():
            values, vectors = _updated(d[used], z[used], u[:, used])
            values, vectors = np.append(d[~used], values), np.column_stack([u[:, ~used], vectors])
            order = np.argsort(values, kind="stable")
            self.values, self.vectors = values[order], vectors[:, order]
        else:
            self.values, self.vectors = d, u

    def take(self, x: np.ndarray) -> None:
        """One more vector of integers."""
        if self.n:
            self._add((self.n * x - self.sums) / self.n * np.sqrt(self.n / (self.n + 1)))
        self.n, self.sums = self.n + 1, self.sums + x

    def merge(self, other: Spectrum) -> None:
        """The vectors of another spectrum: its eigenvectors one by one, then the distance of the means."""
        for value, vector in zip(other.values, other.vectors.T):
            self._add(np.sqrt(value) * vector)
        apart = [int(a) * other.n - int(b) * self.n for a, b in zip(self.sums, other.sums)]
        self._add(np.array([a / (self.n * other.n) for a in apart]) * np.sqrt(self.n * other.n / (self.n + other.n)))
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def row(self) -> dict:
        return {"n": self.n, "sums": self.sums.tolist(), "scatter": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}

    @staticmethod
    def of(row: dict) -> Spectrum:
        sums = np.array(row["sums"], np.int64)
        return Spectrum(row["n"], sums, np.array(row["scatter"], float), np.array(row["vectors"], float).reshape(len(sums), -1))


def _updated(d: np.ndarray, z: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigendecomposition after adding z z' to the diagonal ``d`` in the basis ``u``; no entry of z is 0.

    The entries of z are computed anew from the roots, which keeps the eigenvectors orthogonal.
    """
    near, x = secular_roots(d, z * z)
    beyond = x[:, None] - (d - d[near][:, None])  # root i less pole j
    apart = d[:, None] - d
    np.fill_diagonal(apart, 1.0)
    z = np.copysign(np.sqrt(np.abs((beyond / apart).prod(0))), z)
    q = (z / -beyond).T
    return d[near] + x, u @ (q / np.sqrt((q * q).sum(0)))


_SPECTRUM = "n bigint, sums array<bigint>, scatter array<double>, vectors array<double>"
_SPECTRUM_TYPE = pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("scatter", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(rows: DataFrame, vector_column: str, steps: int, shift: int) -> DataFrame:
    """``rows`` with the column ``x``: floor(steps * entry) + shift of every entry.

    Vectors that are null, empty or hold a null or non-finite entry are left out, as are
    those not of the length that most have (of equally common ones, the longest).
    """
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False))  # false for NaN and infinity
    good = rows.where(F.size(vector_column) > 0).where(F.forall(vector_column, entry))
    lengths = good.groupBy(F.size(vector_column).alias("m")).count().orderBy(F.desc("count"), F.desc("m")).head(1)
    length = lengths[0].m if lengths else 0
    grid = F.transform(vector_column, lambda c: F.floor(c.cast("double") * steps).cast("bigint") + shift)
    return good.where(F.size(vector_column) == length).withColumn("x", grid)


def spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all vectors in the column ``x``; None without any."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for x in _matrix(batch.column(0)) if batch.num_rows else ():
                held = held or Spectrum(0, np.zeros(len(x), np.int64))
                held.take(x)
        if held:
            yield pa.RecordBatch.from_pylist([held.row()], _SPECTRUM_TYPE)

    def merge(table: pa.Table) -> pa.Table:
        first, *rest = map(Spectrum.of, table.drop_columns(["at"]).to_pylist())
        for other in rest:
            first.merge(other)
        return pa.Table.from_pylist([first.row()], _SPECTRUM_TYPE)

    parts = vectors.select("x").mapInArrow(take, _SPECTRUM).checkpoint()
    left = parts.count()
    while left > 1:
        numbered = parts.withColumn("at", (F.monotonically_increasing_id() / (1 << 33)).cast("bigint") % max(1, left // _FAN_IN))
        parts = numbered.groupBy("at").applyInArrow(merge, _SPECTRUM).checkpoint()
        left = parts.count()
    row = parts.first()
    return Spectrum.of(row.asDict()) if row else None


@dataclass(frozen=True)
class Whitening:
    """Leading components (rows) of ``n`` vectors with their variances, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened vectors; NaN for components without variance."""
        centred = (self.n * x - self.sums) / self.n
        with np.errstate(divide="ignore", invalid="ignore"):
            return centred @ self.components.T / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def _products(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance times ``basis``, and the covariance's trace, from one pass over the vectors."""
    shape = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, trace = np.zeros(shape), 0.0
        for batch in batches:
            if batch.num_rows:
                centred = (n * _matrix(batch.column(0)) - sums) / n
                total += centred.T @ (centred @ basis)
                trace += (centred * centred).sum()
        values = np.append(total.ravel(), trace)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "value"])

    added = vectors.select("x").mapInArrow(multiply, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    values = added.orderBy("at").toPandas()["value"].to_numpy() / n  # as many as the basis has entries
    return values[:-1].reshape(shape), float(values[-1])


def fit(vectors: DataFrame, components: int = 16, spare: int = 8, most_passes: int = 6) -> Whitening | None:
    """The leading ``components`` of the vectors in the column ``x``; None without vectors.

    Refinement is a Rayleigh-Ritz step in the space of the leading components and a few ``spare`` ones. While
    what the covariance makes of them still leads out of that space, the space grows by
    where it leads to, and another pass follows.
    """
    found = spectrum(vectors)
    if found is None:
        return None
    wide = min(len(found.sums), components)
    basis = found.vectors[:, ::-1][:, : components + spare]
    if basis.shape[1] < wide:  # fewer directions than components: any others do, as nothing varies along them
        basis = np.linalg.qr(np.column_stack([basis, np.eye(len(found.sums))]))[0][:, : min(len(found.sums), components + spare)]
    best = None
    for _ in range(most_passes):
        basis = np.linalg.qr(basis)[0]
        product, trace = _products(vectors, found.n, found.sums, basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        turn = turn[:, ::-1]
        ritz, values = basis @ turn, values[::-1]
        rest = product @ turn - ritz * values
        error = np.abs(rest[:, :wide]).max(initial=0.0)
        if best is None or error < best[0]:
            best = (error, ritz[:, :wide], values[:wide], trace)
        if error <= 64 * _EPS * trace or basis.shape[1] == len(found.sums):
            break
        lengths = np.sqrt((rest * rest).sum(0))
        basis = np.column_stack([ritz, rest[:, lengths > 0] / lengths[lengths > 0]])[:, : len(found.sums)]
    _, leading, variances, trace = best
    variances = np.where(variances > 1e-12 * trace, variances, 0.0)
    # The covariance of the whitened vectors, measured on all of them.
    product, _ = _products(vectors, found.n, found.sums, leading)
    some = variances > 0
    scale = np.sqrt(variances[some])
    whitened = leading[:, some].T @ product[:, some] / scale / scale[:, None]
    error = float(np.abs(whitened - np.eye(int(some.sum()))).max(initial=0.0))
    return Whitening(found.n, found.sums, leading.T, variances, trace, error)


def whiten(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 16, steps: int = 64, shift: int = 1_000_000
) -> DataFrame:
    """One row for each vector and component: ``id_column``, component, n, deviation, whitened, explained, identity_error.

    Components fit the distinct vectors (``n`` of them), after rounding down to a grid of 1 / ``steps``;
    repeated rows all come back. ``deviation`` is n squared times the squared distance from
    the mean, exact, as decimal(38,0). ``explained`` is the component's share of all variance and
    ``identity_error`` how far the whitened vectors' covariance is from the identity. Where a component
    has no variance, ``whitened`` is null; if nothing varies, ``explained`` is too. For what
    vectors are left out, see :func:`on_grid`.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    grid = on_grid(rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v")), "v", steps, shift).select("id", "x")
    model = fit(grid.select("x").distinct().checkpoint(), components)
    id_type = grid.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        applied = grid.sparkSession.createDataFrame([], schema)
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    else:

        def apply(batches: Iterator[pa.RecordBatch], model: Whitening = model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = _matrix(batch.column(1))
                apart = model.n * x - model.sums
                small = float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62
                squares = (apart * apart).sum(1) if small else (apart.astype(object) ** 2).sum(1)
                white = model.apply(x)
                flat = pa.array(white.ravel(), mask=np.isnan(white).ravel())
                lists = pa.ListArray.from_arrays(np.arange(0, white.size + 1, white.shape[1], dtype=np.int32), flat)
                deviation = pa.array(squares).cast(pa.decimal128(38, 0)) if small else pa.array(list(squares), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["id", "deviation", "whitened"])

        applied = grid.mapInArrow(apply, schema)
    explained = [float(v / model.trace) if model.trace else None for v in model.variances]
    each = applied.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
