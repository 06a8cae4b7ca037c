"""Outlier clipping to interquartile-range fences and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewvault.operators.quantiles import exact_percentiles

CLIP_COLUMNS = ("unit_price", "transaction_qty")

# Rank accuracy of approximate quartiles: the rank error is at most n / accuracy.
APPROX_ACCURACY = 10_000


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None
    lo: float | None
    hi: float | None
    vmin: float | None
    vmax: float | None


def _fences(q1, q3, vmin=None, vmax=None) -> Fences:
    if q1 is None or q3 is None:
        return Fences(None, None, None, None, vmin, vmax)
    iqr = q3 - q1
    return Fences(q1, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr, vmin, vmax)


def fit_fences(df: DataFrame, columns: Sequence[str] = CLIP_COLUMNS) -> dict[str, Fences]:
    """Exact quartiles (linear interpolation at p(n-1)) and the value range of each
    column; the range is given by the percentiles 0 and 1."""
    found = exact_percentiles(df, {c: [0.25, 0.75, 0.0, 1.0] for c in columns})
    return {c: _fences(*(q or [None] * 4)) for c, q in found.items()}


def clip_and_scale(
    df: DataFrame,
    columns: Sequence[str] = CLIP_COLUMNS,
    fences: dict[str, Fences] | None = None,
) -> DataFrame:
    """Clip each column in place to its fences and add ``<c>_minmax`` scaled copies.

    The range of the clipped values follows from the fitted range: the clipped minimum
    is ``max(min, lo)`` and the clipped maximum ``min(max, hi)``, so one aggregate fits
    everything. A constant or empty column scales to 0.0 in every row.
    """
    fences = fit_fences(df, columns) if fences is None else fences
    cols = {}
    for c in columns:
        f = fences[c]
        v = F.col(c).cast("double")
        if f.lo is None:
            cols[c] = v
            cols[f"{c}_minmax"] = F.lit(0.0)
            continue
        clipped = F.when(v < f.lo, F.lit(f.lo)).when(v > f.hi, F.lit(f.hi)).otherwise(v)
        cmin, cmax = max(f.vmin, f.lo), min(f.vmax, f.hi)
        cols[c] = clipped
        if cmax == cmin:
            cols[f"{c}_minmax"] = F.lit(0.0)
        else:
            cols[f"{c}_minmax"] = (clipped - F.lit(cmin)) / F.lit(cmax - cmin)
    return df.withColumns(cols)


def approx_fences(df: DataFrame, columns: Sequence[str] = CLIP_COLUMNS) -> DataFrame:
    """Clipping fences from approximate quartiles, with exact counts of the values
    outside them. Quartiles are actual column values within ``n / APPROX_ACCURACY`` of
    the exact rank; memory stays bounded however many distinct values there are."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.percentile_approx(v, [0.25, 0.75], APPROX_ACCURACY).alias(f"{c}__q"),
        ]
    row = df.agg(*aggs).first()
    counts = []
    rows = []
    for c in columns:
        q = row[f"{c}__q"]
        f = _fences(q[0] if q else None, q[1] if q else None)
        v = F.col(c).cast("double")
        counts += [
            F.count_if(v < F.lit(f.lo)).alias(f"{c}__below"),
            F.count_if(v > F.lit(f.hi)).alias(f"{c}__above"),
        ]
        rows.append((c, row[f"{c}__n"], f))
    tail = df.agg(*counts).first()
    spark = df.sparkSession
    data = [
        (c, n, f.q1, f.q3, f.lo, f.hi, tail[f"{c}__below"], tail[f"{c}__above"])
        for c, n, f in rows
    ]
    return spark.createDataFrame(
        data,
        "column_name string, n_values bigint, q1 double, q3 double, lo double, hi double, "
        "n_below bigint, n_above bigint",
    )
