"""Exact percentiles without holding a column's distinct values in one task.

An approximate percentile brackets each wanted position. Counting the values below the
bracket and those inside it, a few in ten thousand, gives the exact value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewvault.session import materialize

# An approximate percentile is at most 1 / ACCURACY of all values away from the exact one.
ACCURACY = 10_000
# Distinct values inside all brackets that the driver takes.
MAX_VALUES = 100_000


def _between(at: float, value: Callable[[int], float]) -> float:
    """The value at a position between two ranks, interpolated linearly."""
    low, high = value(math.floor(at)), value(math.ceil(at))
    return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high


def exact_percentiles(df: DataFrame, wanted: dict[str, Sequence[float]]) -> dict[str, list[float] | None]:
    """For each column its percentiles, interpolated at position ``p * (n - 1)`` among the
    non-null values as numbers; None for a column without a value.

    ``df`` is read twice. Nothing is stored, and only counts of values next to a percentile
    are shuffled.
    """
    number = lambda name: F.col(name).cast("double")
    near = lambda ps: F.array(*[F.lit(min(1.0, max(0.0, p + side * 2 / ACCURACY))) for p in ps for side in (-1, 1)])
    targets = [(name, p) for name, ps in wanted.items() for p in ps]
    first = df.agg(
        *[F.count(number(name)).alias(f"n{i}") for i, name in enumerate(wanted)],
        # One digest per column, from which all its percentiles are read.
        *[F.percentile_approx(number(name), near(ps), ACCURACY).alias(f"b{i}") for i, (name, ps) in enumerate(wanted.items())],
    ).first()
    size = {name: first[f"n{i}"] for i, name in enumerate(wanted)}
    ends = [first[f"b{i}"][2 * j : 2 * j + 2] if size[name] else None for i, (name, ps) in enumerate(wanted.items()) for j in range(len(ps))]
    # Of few values all are counted: a bracket might not reach both neighbours of a position.
    bracket = lambda i, name: ends[i] if size[name] > 2 * ACCURACY else (-math.inf, math.inf)
    brackets = [(i, name, *bracket(i, name)) for i, (name, _) in enumerate(targets) if size[name]]
    if not brackets:
        return dict.fromkeys(wanted)
    # One value stands for all below its bracket; values above it are left out.
    placed = F.array(*[
        F.when(number(name) <= high, F.struct(F.lit(i).alias("i"), F.when(number(name) >= low, number(name)).alias("v")))
        for i, name, low, high in brackets
    ])
    counts = df.select(F.explode(placed).alias("x")).where("x is not null").groupBy("x.i", "x.v").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.limit(MAX_VALUES + 1).collect()
    if len(rows) > MAX_VALUES:
        return percentiles_by_range(df, wanted)
    by_target: dict[int, list[tuple[float, int]]] = {i: [] for i, *_ in brackets}
    for r in rows:
        by_target[r.i].append((-math.inf if r.v is None else r.v, r.n))

    def value(i: int, rank: int) -> float:
        for v, n in sorted(by_target[i]):
            if rank < n:
                return v
            rank -= n
        return math.inf

    found = {t: _between(t[1] * (size[t[0]] - 1), lambda rank, i=i: value(i, rank)) for i, t in enumerate(targets) if size[t[0]]}
    if any(math.isinf(v) or math.isnan(v) for v in found.values()):
        return percentiles_by_range(df, wanted)  # infinite values, or a bracket that missed
    return {name: [found[name, p] for p in ps] if size[name] else None for name, ps in wanted.items()}


def percentiles_by_range(df: DataFrame, wanted: dict[str, Sequence[float]]) -> dict[str, list[float] | None]:
    """As :func:`exact_percentiles`, for columns with very many values close to a percentile.

    All distinct values are counted and dealt into ordered ranges; the range totals tell which
    ranges hold the wanted positions, and only those are read again.
    """
    names = list(wanted)
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(n).cast("double").alias("v")) for i, n in enumerate(names)]))
    counts = df.select(values.alias("x")).select("x.*").where("v is not null").groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(counts.repartitionByRange("c", "v").withColumn("part", F.spark_partition_id()), "value-counts")
    totals = ranged.groupBy("c", "part").agg(F.sum("n")).orderBy("c", "part").collect()

    # Where each wanted position falls: the range, and the place inside it.
    size = {i: sum(t[2] for t in totals if t[0] == i) for i in range(len(names))}
    places = {}
    for i, name in enumerate(names):
        for p in wanted[name] if size[i] else ():
            at = p * (size[i] - 1)
            for rank in {math.floor(at), math.ceil(at)}:
                before = 0
                for _, part, n in (t for t in totals if t[0] == i):
                    if rank < before + n:
                        places[i, rank] = (part, rank - before)
                        break
                    before += n
    found = {}
    if places:
        spark = df.sparkSession
        asked = spark.createDataFrame([(*k, *v) for k, v in places.items()], "c int, rank bigint, part int, inside bigint")
        upto = Window.partitionBy("c", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        running = ranged.join(F.broadcast(asked.select("c", "part").distinct()), ["c", "part"], "left_semi").withColumn("upto", F.sum("n").over(upto))
        hits = running.join(F.broadcast(asked), ["c", "part"]).where("inside < upto and inside >= upto - n")
        found = {(r.c, r.rank): r.v for r in hits.select("c", "rank", "v").collect()}

    value = lambda i, p: _between(p * (size[i] - 1), lambda rank: found[i, rank])
    return {n: [value(i, p) for p in wanted[n]] if size[i] else None for i, n in enumerate(names)}
