"""Pandas kernels run inside Spark tasks (``applyInPandas`` / ``mapInPandas``).

They are used only where built-in expressions cannot state the computation: a
first-order recursion over a daily series, a per-partition QR factor and a
monotone fit. The module is pickled by value, so Python workers need not have this package
installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def adstock_recursion(pdf: pd.DataFrame) -> pd.DataFrame:
    """a(d) = x(d) + decay * a(d - 1) over one decay's calendar, in date order."""
    pdf = pdf.sort_values("date")
    decay = float(pdf["decay"].iloc[0])
    values = pdf["x"].to_numpy(dtype="float64")
    out = np.empty_like(values)
    carry = 0.0
    for i, v in enumerate(values):
        carry = v + decay * carry
        out[i] = carry
    return pd.DataFrame({"decay": decay, "date": pdf["date"].to_numpy(), "x": out})


def qr_blocks(columns: Sequence[str]):
    """Per-partition R factor of the design rows (first pass of a tall-skinny QR).

    Emits at most len(columns) rows per partition plus the partition's row
    count on the first row.
    """
    names = list(columns)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b[names].to_numpy(dtype="float64") for b in batches]
        block = np.vstack(rows) if rows else np.empty((0, len(names)))
        if block.shape[0] == 0:
            return
        r = np.linalg.qr(block, mode="r")
        out = pd.DataFrame(r, columns=names)
        out["_rows"] = 0
        out.loc[0, "_rows"] = block.shape[0]
        yield out

    return run
