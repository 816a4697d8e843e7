"""Embedding whitening: components of equal variance without correlation, fitted to distinct vectors.

Vectors are rounded down to a grid, so that equal ones meet, and every distinct vector is handled
once, however often it occurs. It counts in the fit once or as often as it occurs. The covariance
is summed from products of centred vectors, block by block inside the tasks. Each distinct vector
is whitened once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marginflow.llm.text import packed, stored

CELLS_PER_UNIT = 64
COMPONENTS = 16
# Cells beyond this count as this, so that sums of cells stay within a long.
LARGEST_CELL = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` vectors with per-dimension ``sums`` of cells, and the leading components."""

    n: int
    sums: list[int]
    components: np.ndarray  # one unit vector per row, by falling variance
    variances: np.ndarray
    total_variance: float


def grid_cells(vector: Column, cells_per_unit: int = CELLS_PER_UNIT) -> Column:
    """The vector's place on the grid as ``array<bigint>``; NULL if it is empty or has NULL or non-finite entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    bound = float(LARGEST_CELL)
    cells = F.transform(entries, lambda c: F.floor(F.greatest(F.least(c * cells_per_unit, F.lit(bound)), F.lit(-bound))).cast("long"))
    return F.when(finite & (F.size(entries) > 0), cells)


def _rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def _add_rows(key: tuple, table: pa.Table) -> pa.Table:
    total = np.sum(np.stack(table.column("products").to_numpy()), axis=0)
    return pa.table({"i": pa.array([key[0].as_py()], pa.int32()), "products": pa.array([total.tolist()], pa.list_(pa.float64()))})


def covariance(vectors: DataFrame, mean: np.ndarray, n: float) -> np.ndarray:
    """Covariance of the column ``x`` around ``mean``, each row counting ``weight`` times, ``n`` in all.

    A task multiplies its centred rows and gives one partial matrix; the partial matrices are
    added up per matrix row, so the driver gets one matrix.
    """
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _rows_of(batch.column(0), width) - mean
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        flat = pa.ListArray.from_arrays(pa.array(np.arange(width + 1, dtype=np.int32) * width), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), flat], ["i", "products"])

    schema = "i int, products array<double>"
    summed = vectors.select("x", F.col("weight").cast("double")).mapInArrow(products, schema).groupBy("i").applyInArrow(_add_rows, schema)
    rows = {r.i: r.products for r in summed.collect()}
    return np.array([rows[i] for i in range(width)]) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the columns ``x`` (cells) and ``weight``; None without rows. All vectors must have one length.

    Components without variance, apart from rounding, are left out.
    """
    shape = vectors.agg(F.min(F.size("x")).alias("least"), F.max(F.size("x")).alias("most"), F.sum("weight").alias("n")).first()
    if not shape.n:
        return None
    if shape.least != shape.most:
        raise ValueError(f"vectors have {shape.least} to {shape.most} entries; they must all have as many")
    sums = list(vectors.agg(*[F.sum(F.get("x", F.lit(j)) * F.col("weight")) for j in range(shape.most)]).first())
    # Summing x - S/n in whole numbers first would not fit a long; doubles hold both terms exactly here.
    spread = covariance(vectors, np.array([s / shape.n for s in sums]), shape.n)
    variances, vectors_by_column = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0) * 1e-12]
    return Whitening(shape.n, sums, vectors_by_column.T[order], variances[order], float(np.trace(spread)))


def _whitened(model: Whitening):
    mean = np.array([s / model.n for s in model.sums])
    project = model.components / np.sqrt(model.variances)[:, None]

    def whiten_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            values = (_rows_of(cells, len(mean)) - mean) @ project.T
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(project)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    whiten_cells.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(whiten_cells, "array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of the column ``whitened`` minus the identity."""
    k = len(model.variances)
    if not k:
        return 0.0
    sums = vectors.agg(*[F.sum(F.get("whitened", F.lit(j)) * F.col("weight")) for j in range(k)]).first()
    spread = covariance(vectors.select(F.col("whitened").alias("x"), "weight"), np.array(sums) / model.n, model.n)
    return float(np.abs(spread - np.eye(k)).max())


def whiten(
    rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS, count_copies: bool = False, cells_per_unit: int = CELLS_PER_UNIT
) -> tuple[DataFrame, Whitening | None, float]:
    """``rows`` with ``cells`` and ``whitened``, what was fitted, and how far the result is from white.

    ``whitened`` has one entry per component, at most ``components``. Distinct vectors count once in
    the fit, or with ``count_copies`` as often as they occur.

    Rows whose vector is NULL, empty, or holds NULL or non-finite entries are dropped. Repeated rows
    are kept. Columns named ``cells`` or ``whitened`` are replaced. Vectors must have one length. An
    empty table gives no rows and no fit. If all vectors are equal, ``whitened`` is empty.
    """
    rows = rows.drop("cells", "whitened")
    # Two 64-bit hashes, of the cells in both directions, stand for a vector in the shuffles.
    both = {"forward": F.xxhash64("cells"), "backward": F.xxhash64(F.reverse("cells"))}
    placed = packed(rows, cells=grid_cells(F.col(vector), cells_per_unit)).where(F.col("cells").isNotNull()).withColumns(both)
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = stored(placed.groupBy("forward", "backward").agg(F.first("cells").alias("x"), weight.alias("weight")))
    model = fit_whitening(distinct, components)
    if model is None:
        none = placed.select("row.*", "cells", F.lit(None).cast("array<double>").alias("whitened"))
        return none.limit(0), None, 0.0
    done = stored(distinct.withColumn("whitened", _whitened(model)(F.col("x"))))
    # Adaptive execution splits the rows of a vector that occurs very often.
    joined = placed.drop("cells").join(done, ["forward", "backward"]).select("row.*", F.col("x").alias("cells"), "whitened")
    return joined, model, identity_error(done, model)
