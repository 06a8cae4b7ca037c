"""Decision lists over numeric columns, learned by sequential covering.

A rule is a conjunction of thresholds. It grows on two thirds of the labelled rows, one
condition at a time, and is pruned on the other third; the rows that it catches are then
set aside, and the next rule is learned from the rest. All labelled rows take part: each
step is one Spark aggregation to a small histogram per column, never a sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.session import materialize

# Candidate thresholds per column.
CUTS = 32


@dataclass(frozen=True)
class Condition:
    column: str
    above: bool
    cut: float

    def test(self) -> Column:
        value = F.coalesce(F.col(self.column).cast("double"), F.lit(0.0))
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.test() for c in rule])


def first_match(rules: list[Rule]) -> Column:
    """The number of the first rule that a row meets, from 1; 0 if it meets none."""
    chain = F
    for i, rule in enumerate(rules, 1):
        chain = chain.when(matches(rule), F.lit(i))
    return chain.otherwise(F.lit(0)) if rules else F.lit(0)


def _candidates(rows: DataFrame, columns: list[str], cuts: dict[str, list[float]]) -> list[tuple[Condition, list[int]]]:
    """Every condition with its counts: caught and spared rows of the growing part, then of
    the pruning part."""
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    bins = F.array(*[
        F.struct(F.lit(i).alias("column"), F.size(F.filter(F.array(*map(F.lit, cuts[c])), lambda t: t < value(c))).alias("bin"))
        for i, c in enumerate(columns)
    ])
    counts = (
        rows.select("_bv_bad", "_bv_grow", F.inline(bins))
        .groupBy("column", "bin")
        .agg(*[F.count_if((F.col("_bv_grow") == g) & (F.col("_bv_bad") == b)) for g in (True, False) for b in (True, False)])
        .collect()
    )
    out = []
    for i, c in enumerate(columns):
        table = [[0] * 4 for _ in range(len(cuts[c]) + 1)]
        for r in counts:
            if r[0] == i:
                table[r[1]] = list(r[2:])
        total, below = [sum(x) for x in zip(*table)], [0] * 4
        for k, cut in enumerate(cuts[c]):
            below = [a + b for a, b in zip(below, table[k])]
            out.append((Condition(c, False, cut), below))
            out.append((Condition(c, True, cut), [t - b for t, b in zip(total, below)]))
    return out


def learn(
    rows: DataFrame, columns: list[str], bad: Column, key: Column,
    precision: float = 0.97, support: int = 5, max_rules: int = 8, max_conditions: int = 3,
) -> list[Rule]:
    """Ordered rules that catch the rows where ``bad`` holds.

    ``key`` deals rows to the growing or the pruning part by hash. A rule is kept if it
    catches at least ``support`` rows and at least ``precision`` of them are bad, in each
    part that it reaches. Null values count as 0. Rows with a null label are left out;
    without labelled rows, or with one class only, the list is empty.
    """
    labelled = materialize(
        rows.select(*columns, bad.alias("_bv_bad"), (F.pmod(F.xxhash64(key), F.lit(3)) > 0).alias("_bv_grow")).where("_bv_bad is not null"),
        "labelled-statistics",
    )
    steps = F.array(*[F.lit((i + 0.5) / CUTS) for i in range(CUTS)])
    found = labelled.groupBy("_bv_bad").agg(*[F.percentile_approx(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), steps, F.lit(10_000)) for c in columns]).collect()
    # Quantiles of both classes, so that a small class has cuts of its own.
    cuts = {c: sorted({v for r in found for v in r[i + 1]}) for i, c in enumerate(columns)}
    rules: list[Rule] = []
    left = labelled
    while len(found) == 2 and len(rules) < max_rules:
        rule, caught, steps_seen = (), left, []
        while len(rule) < max_conditions:
            options = _candidates(caught, columns, cuts)
            # A threshold splits the rows in two, so its two sides add up to all of them.
            bads, goods = (options[0][1][i] + options[1][1][i] for i in (0, 1))
            if not bads or (rule and not goods):
                break
            before = math.log2(bads / (bads + goods))
            gain = lambda n: n[0] * (math.log2(n[0] / (n[0] + n[1])) - before) if n[0] else 0.0
            best, n = max(options, key=lambda o: (gain(o[1]), o[1][0], o[0].column, o[0].cut, o[0].above))
            if gain(n) <= 0:
                break
            rule += (best,)
            steps_seen.append(n)
            caught = caught.where(best.test())
        # Prune: the shortest beginning of the rule that is best on the rows kept apart.
        worth = [(n[2] - n[3]) / max(1, n[2] + n[3]) for n in steps_seen]
        if not worth:
            break
        length = worth.index(max(worth)) + 1
        rule, n = rule[:length], steps_seen[length - 1]
        good_enough = all(b >= precision * (b + g) for b, g in ((n[0], n[1]), (n[2], n[3])))
        if n[0] + n[2] < support or not good_enough:
            break
        rules.append(rule)
        left = left.where(~matches(rule))
    return rules
