"""Whitening embeddings with exact covariances, found through sums of squares alone.

Entries become whole numbers, so that every sum is exact and the same on any cluster. The
covariance of two dimensions follows from three variances by polarisation:
``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``. Spark therefore only adds up squared centred
values, one sum per dimension and per pair of dimensions; the driver gets these sums (half
the square of the number of dimensions, whatever the number of vectors) and diagonalises them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8

# Entries from here on are no usable numbers: their squares would not fit a decimal sum.
LARGEST_ENTRY = 2.0**40
# Squares and their sums over one batch fit a 64-bit integer below this distance from the mean.
_SMALL = 1 << 20
_ROWS_AT_ONCE = 4096
_SUMS = "dims int, one int, two int, total decimal(38,0)"


class Whitening(NamedTuple):
    """Whole-number mean and remainder of each dimension, and the unit eigenvectors by falling eigenvalue."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray
    total_variance: float


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _whole_numbers(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors by number of dimensions: that number, their rows in the column, their entries as whole numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == dims)
        entries = flat[starts[rows, None] + np.arange(dims)]
        usable = (np.abs(entries) < LARGEST_ENTRY).all(axis=1)  # false for nulls and what is not finite
        if usable.any():
            yield dims, rows[usable], np.floor(SCALE * entries[usable]).astype(np.int64) + SHIFT


def _exact(values: np.ndarray) -> np.ndarray:
    """The values in a type that holds their squares: 64-bit integers if possible, else Python's own."""
    return values if np.abs(values).max(initial=0) < _SMALL else values.astype(object)


def _entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per number of dimensions: how many vectors there are (at place -1) and the sum of each entry."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for dims, rows, values in _whole_numbers(batch.column(0)):
            sums = np.append(values.astype(object).sum(axis=0) if len(rows) < 2 else values.sum(axis=0), len(rows)).astype(object)
            totals[dims] = totals.get(dims, 0) + sums
    for dims, sums in totals.items():
        place = pa.array([*range(dims), -1], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([dims] * (dims + 1), pa.int32()), place, pa.nulls(dims + 1, pa.int32()), _decimals(sums)],
            names=["dims", "one", "two", "total"],
        )


def _square_sums(dims: int, centre: np.ndarray):
    """Sums of squared centred values: of each dimension (``one`` = ``two``) and of each pair added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, twos = np.triu_indices(dims)
        total = np.zeros(len(ones), dtype=object)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                for size, _, values in _whole_numbers(batch.column(0).slice(first, _ROWS_AT_ONCE)):
                    if size != dims:
                        continue
                    values = _exact(values - centre)
                    sums = []
                    for one in range(dims):
                        added = values[:, one:] + values[:, one, None]
                        added[:, 0] = values[:, one]
                        sums.append((added * added).sum(axis=0))
                    total += np.concatenate(sums).astype(object)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([dims] * len(ones), pa.int32()), pa.array(ones, pa.int32()), pa.array(twos, pa.int32()), _decimals(total)],
                names=["dims", "one", "two", "total"],
            )

    return run


def _summed(vectors: DataFrame, function) -> list:
    sums = vectors.select("embedding").mapInArrow(function, _SUMS)
    return sums.groupBy("dims", "one", "two").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Mean, covariance and its eigenvectors over all usable vectors of the column ``embedding``.

    Vectors with nulls, entries that are not finite, or entries of ``LARGEST_ENTRY`` and more are not
    usable. If vectors differ in length, the most common length counts (of equally common ones the
    greatest). None if there is no usable vector.
    """
    sums = _summed(vectors, _entry_sums)
    counts = {r.dims: int(r.total) for r in sums if r.one == -1}
    if not counts:
        return None
    dims = max(counts, key=lambda d: (counts[d], d))
    n = counts[dims]
    entry = {r.one: int(r.total) for r in sums if r.dims == dims}
    centre = np.array([entry[k] // n for k in range(dims)], dtype=np.int64)
    rest = [entry[k] % n for k in range(dims)]

    squares = {(r.one, r.two): int(r.total) for r in _summed(vectors, _square_sums(dims, centre))}

    def variance(one: int, two: int) -> int:
        """n squared times the variance of a dimension, or of the sum of two."""
        missed = rest[one] + (rest[two] if one != two else 0)  # the mean lies this far, over n, from the whole-number centre
        return n * squares.get((one, two), 0) - missed * missed

    own = [variance(k, k) for k in range(dims)]
    covariance = np.zeros((dims, dims))
    for one in range(dims):
        covariance[one, one] = own[one] / (n * n)
        for two in range(one + 1, dims):
            covariance[one, two] = covariance[two, one] = (variance(one, two) - own[one] - own[two]) / (2 * n * n)
    values, directions = np.linalg.eigh(covariance)
    return Whitening(n, centre, np.array(rest, dtype=object), values[::-1], directions[:, ::-1], sum(own) / (n * n))


def _project(model: Whitening, values: np.ndarray, components: int) -> np.ndarray:
    """Whitened values; not a number for components without variance."""
    centred = values - model.centre - (model.rest / model.n).astype(np.float64)
    spread = model.eigenvalues[:components]
    spread = np.where(spread > 1e-12 * model.total_variance, spread, np.nan)
    return centred @ model.eigenvectors[:, :components] / np.sqrt(spread)


def _deviations(model: Whitening, values: np.ndarray) -> np.ndarray:
    """Sum over dimensions of (n times the entry - the dimension's sum) squared, exact for any n."""
    near = _exact(values - model.centre)
    squares = (near * near).sum(axis=1).astype(object)
    crossed = (near.astype(object) * model.rest).sum(axis=1)
    return model.n**2 * squares - 2 * model.n * crossed + int((model.rest * model.rest).sum())


def identity_error(vectors: DataFrame, model: Whitening, components: int = COMPONENTS) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most; components without variance aside."""
    size = min(components, len(model.centre))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            for dims, _, values in _whole_numbers(batch.column(0)):
                if dims == len(model.centre):
                    white = _project(model, values, components)
                    total[:size] += white.T @ white
                    total[size] += white.sum(axis=0)
        ones, twos = np.divmod(np.arange(total.size), size)
        yield pa.RecordBatch.from_arrays([pa.array(ones), pa.array(twos), pa.array(total.reshape(-1))], names=["one", "two", "total"])

    rows = vectors.select("embedding").mapInArrow(products, "one long, two long, total double").groupBy("one", "two").agg(F.sum("total").alias("total"))
    found = np.zeros((size + 1, size))
    for row in rows.collect():
        found[row.one, row.two] = row.total
    means = found[size] / model.n
    errors = np.abs(found[:size] / model.n - np.outer(means, means) - np.eye(size))
    return float(np.nanmax(errors, initial=0.0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector in whitened coordinates: one row per vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored and repeated rows count as
    often as they occur. Returns vec_id, component (from 1, by falling variance), n, deviation (exact,
    as a decimal), whitened (null for a component without variance), explained (share of all variance,
    0 if there is none) and identity_error. Which vectors are usable, :func:`fit_whitening` tells.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(vectors, model, components)
    size = min(components, len(model.centre))
    shares = model.eigenvalues[:size] / model.total_variance if model.total_variance else np.zeros(size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                for dims, places, values in _whole_numbers(part.column(1)):
                    if dims != len(model.centre):
                        continue
                    repeated = np.repeat(np.arange(len(places)), size)
                    count = len(repeated)
                    white = _project(model, values, components).reshape(-1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(places[repeated])),
                            pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(places))),
                            pa.array(np.full(count, model.n, dtype=np.int64)),
                            _decimals(_deviations(model, values)).take(pa.array(repeated)),
                            pa.array(white, from_pandas=True),
                            pa.array(np.tile(shares, len(places))),
                            pa.array(np.full(count, error)),
                        ],
                        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                    )

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(rows, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's embeddings in whitened coordinates.

    ``deviation`` is a long here, null where it does not fit one; ``exact_deviation`` always has it.
    """
    white = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    exact = white.withColumn("exact_deviation", F.col("deviation"))
    return exact.withColumn("deviation", F.col("deviation").try_cast("long"))
