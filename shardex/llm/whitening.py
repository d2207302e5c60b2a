"""Whiten embedding vectors: principal components of unit variance, from one pass of incremental updates.

Each task keeps the eigenvectors and eigenvalues of the scatter of the vectors it has seen and brings
them up to date by rank-one updates: every update solves a secular equation for the new eigenvalues,
after setting aside (deflating) the directions that it does not touch.  A batch of vectors is first
turned into as many rows as there are dimensions, with the same scatter.  The spectra of the tasks are
joined, a few at a time, by the same updates.  One more pass over the vectors then sums up their
covariance within the components found and rotates them to the exact ones (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardex.session import ensure_checkpoint_dir

EPS = np.finfo(float).eps
# Spectra that one task joins.
AT_ONCE = 16
# Entries from here on have no exact place among 64-bit steps; such vectors are left out.
LARGEST = 2.0**40


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of ``vectors @ diag(values) @ vectors.T + outer(row, row)``."""
    z = vectors.T @ row
    if not z.any():
        return values, vectors
    small = 8 * EPS * max(values[-1], z @ z)
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues, turn their eigenvectors so that the row touches only the last.
    for i in range(len(z) - 1):
        length = np.hypot(z[i], z[i + 1])
        if length > 0 and values[i + 1] - values[i] <= small:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    touched = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > small)
    if not len(touched):
        return values, vectors
    d, w = values[touched], z[touched]
    offset, pole = secular_roots(d, w * w)
    # gap[i, j]: old eigenvalue i less new eigenvalue j, exact because each root is kept as a distance from a pole.
    gap = (d[:, None] - d[pole]) - offset
    # The row for which these roots are exact keeps the new eigenvectors orthogonal.
    others = d[:, None] - d
    np.fill_diagonal(others, 1.0)
    w = np.copysign(np.sqrt(np.abs(np.prod(gap / others, axis=1))), w)
    turn = w[:, None] / gap
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[touched] = d[pole] + offset
    vectors[:, touched] = vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def secular_roots(d: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (d - x))``, one above each of the rising ``d``.

    Each is given as the distance from the nearer of the two poles around it, and that pole's number.
    All are found together by halving their intervals.
    """
    n = len(d)
    above = np.append(d[1:], d[-1] + weights.sum())
    half = (above - d) / 2
    differences = d[:, None] - d
    at_half = 1 + (weights[:, None] / (differences - half)).sum(axis=0)
    near_next = (at_half < 0) & (np.arange(n) < n - 1)
    pole = np.arange(n) + near_next
    low = np.where(near_next, -half, np.where(at_half < 0, half, 0.0))
    high = np.where(near_next, 0.0, np.where(at_half < 0, 2 * half, half))
    differences = d[:, None] - d[pole]
    for _ in range(1100):
        middle = (low + high) / 2
        done = (middle == low) | (middle == high)
        if done.all():
            break
        with np.errstate(divide="ignore"):
            up = 1 + (weights[:, None] / (differences - middle)).sum(axis=0) < 0
        low, high = np.where(up & ~done, middle, low), np.where(up | done, high, middle)
    return np.where(near_next, low, high), pole


class Spectrum:
    """Number of vectors, their sum, and the eigenvalues and eigenvectors of their scatter."""

    def __init__(self, size: int):
        self.n, self.total = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def update(self, row: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def add(self, n: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with this sum whose scatter about their own mean is that of ``rows``."""
        for row in rows:
            self.update(row)
        if self.n and n:
            self.update((total / n - self.total / self.n) * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.total = self.n + n, self.total + total

    def add_vectors(self, vectors: np.ndarray) -> None:
        total = vectors.sum(axis=0)
        rows = np.linalg.qr(vectors - total / len(vectors), mode="r")
        # Rows at the level of rounding errors hold no information.
        self.add(len(vectors), total, rows[np.linalg.norm(rows, axis=1) > 64 * EPS * np.linalg.norm(vectors)])

    def row(self) -> list[np.ndarray | int]:
        return [self.n, self.total, (self.vectors * np.sqrt(np.maximum(self.values, 0))).T.ravel()]


SPECTRUM = "n long, total array<double>, rows array<double>"
SPECTRUM_TYPES = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.float64())]


def _matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """The rows of a column of equally long lists."""
    chunk = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)


def _one_row(columns: list, kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, kinds, strict=True)], names)


def spectrum_of(vectors: DataFrame) -> Spectrum | None:
    """The joint spectrum of a column ``x`` of vectors; None if there are none."""
    ensure_checkpoint_dir(vectors.sparkSession)
    names = T.StructType.fromDDL(SPECTRUM).names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0)).astype(float)
                spectrum = spectrum or Spectrum(x.shape[1])
                spectrum.add_vectors(x)
        if spectrum:
            yield _one_row(spectrum.row(), SPECTRUM_TYPES, names)

    def join(rows: pa.Table) -> pa.Table:
        totals, scatters = _matrix(rows.column("total")), _matrix(rows.column("rows"))
        joined = Spectrum(totals.shape[1])
        for n, total, scatter in zip(rows.column("n").to_pylist(), totals, scatters, strict=True):
            joined.add(n, total, scatter.reshape(len(total), -1))
        return pa.Table.from_batches([_one_row(joined.row(), SPECTRUM_TYPES, names)])

    spectra = vectors.mapInArrow(scan, SPECTRUM).checkpoint()
    while (count := spectra.count()) > 1:
        groups = -(-count // AT_ONCE)
        # Numbers within a task are close together, so their remainders spread evenly over the groups.
        spectra = spectra.withColumn("_g", F.pmod(F.xxhash64("n", "total"), F.lit(groups))).groupBy("_g").applyInArrow(
            lambda rows: join(rows.drop_columns("_g")), SPECTRUM
        ).checkpoint()
    last = spectra.first()
    if last is None:
        return None
    size = len(last["total"])
    spectrum = Spectrum(size)
    spectrum.add(last["n"], np.array(last["total"]), np.array(last["rows"]).reshape(size, size))
    return spectrum


def summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``of`` gives for the matrix of a batch: one matrix per task, added up by Spark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(b.column(0)).astype(float)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "s"])

    parts = vectors.mapInArrow(scan, "i int, s double").groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    return np.array([r["s"] for r in parts])


def usable_vectors(embeddings: DataFrame, vector: str, keys: tuple[str, ...]) -> DataFrame:
    """Keys and ``x``, the entries in steps of 1/1024 from -100,000 up, of vectors whose entries are all finite numbers."""
    entries = F.col(vector).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    steps = F.when(usable, F.transform(entries, lambda c: F.floor(c * 1024) + 100_000))
    return embeddings.select(*keys, steps.alias("x")).filter(F.col("x").isNotNull())


def whiten(embeddings: DataFrame, vector: str = "embedding", keys: tuple[str, ...] = ("vec_id",), components: int = 8) -> DataFrame:
    """Each vector's place along the principal components, in units of their standard deviation.

    Returns a row per vector and component (from 1, largest variance first): the keys, ``component``,
    ``n`` (vectors used), ``deviation`` (squared distance from the mean times n squared, exact; null from 38 digits on),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``, by how
    much the covariance of the whitened values differs from the identity at most.

    Vectors that are null, empty or hold an entry that is no finite number are left out.  The others
    must be equally long.  Repeated rows count each time.  Components without variance do not appear,
    so equal vectors, a single one or none give an empty result.
    """
    used = usable_vectors(embeddings, vector, keys)
    sizes = used.agg(F.count("*").alias("n"), F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most")).first()
    n, size = sizes["n"], sizes["most"] or 0
    if size != (sizes["least"] or 0):
        raise ValueError(f"vectors have between {sizes['least']} and {size} entries")
    schema = T.StructType([*used.schema.fields[:-1], *T.StructType.fromDDL(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double").fields])
    spectrum = spectrum_of(used.select("x"))
    if spectrum is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    sums = used.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s"), F.min("x"), F.max("x")).orderBy("i").collect()
    total = np.array([r["s"] for r in sums], dtype=object)
    mean = np.array([s / n for s in total], dtype=float)
    basis = spectrum.vectors[:, ::-1]

    def gram(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return y.T @ y

    values, turn = np.linalg.eigh(summed(used.select("x"), gram).reshape(size, size) / n)
    order = [i for i in np.argsort(-values)[:components] if values[i] > size * EPS * values.max() and values[i] > 0]
    scaled, shares = basis @ turn[:, order] / np.sqrt(values[order]), values[order] / values.sum()
    if not order:
        return embeddings.sparkSession.createDataFrame([], schema)
    covariance = summed(used.select("x"), lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)).reshape(len(order), -1) / n
    error = float(np.abs(covariance - np.eye(len(order))).max())
    # 64 bits hold the squared distances unless there are very many vectors; Python's numbers always do.
    furthest = sum(max(abs(n * r[k] - r["s"]) for k in ("min(x)", "max(x)")) ** 2 for r in sums)
    exact = np.int64 if furthest < 2**63 else object

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, k = batch.num_rows, len(order)
            if not rows:
                continue
            x = _matrix(batch.column(len(keys)))
            distance = ((x.astype(exact) * n - total.astype(exact)) ** 2).sum(axis=1)
            each = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays([
                *[c.take(each) for c in batch.columns[:-1]],
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                pa.array([d if d < 10**38 else None for d in distance.tolist()], pa.decimal128(38, 0)).take(each), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(shares, rows)), pa.array(np.full(rows * k, error)),
            ], schema.names)

    return used.mapInArrow(project, schema)
