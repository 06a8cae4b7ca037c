"""Data-quality rules of the transform-first route.

Each rule checks the rows as repaired by the rules before it and, when it fails,
repairs them. The uniqueness, not-null, range, datatype and date-consistency repairs
only change rows that fail their own check, so applying them unconditionally gives the
same rows as applying them only on failure; that lets one aggregate evaluate all of
those checks, and the distribution percentiles, in a single pass per suite run. Only
the distribution cap depends on its outcome and is applied afterwards.

Rows carry ``transaction_key``, ``parsed_date``, ``date_key``, ``gross_revenue`` and
the landing-order columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brewvault.operators.quantiles import exact_percentiles
from brewvault.operators.dedup import first_per_key
from brewvault.presets import LANDING_ORDER
from brewvault.session import materialize

UNIQUENESS = ("uniqueness_check", "transaction_id")
NOT_NULL = ("null_check", "transaction_id,date_key,gross_revenue")
RANGE = ("range_check", "gross_revenue>=0")
DATATYPE = ("datatype_consistency", "date_key:int64")
REFERENTIAL = ("referential_integrity", "date_key <-> transaction_date")
DISTRIBUTION = ("distribution_check", "gross_revenue p99/median<=50")
SUITE = (UNIQUENESS, NOT_NULL, RANGE, DATATYPE, REFERENTIAL, DISTRIBUTION)
# The basic rule set: uniqueness, not-null without dropping keyless rows, and range.
BASIC = (UNIQUENESS, NOT_NULL, RANGE)

# Largest allowed ratio of the 99th percentile of revenue to its median.
MAX_P99_OVER_MEDIAN = 50.0

def key():
    return F.col("transaction_key")


def rev():
    return F.col("gross_revenue")


def dkey():
    return F.col("date_key")


def pdate():
    return F.col("parsed_date")



def dedup_first(rows: DataFrame) -> DataFrame:
    """Uniqueness repair: the first landed row per key (nulls as one key), with the
    group's size in ``_n``."""
    return first_per_key(rows, ["transaction_key"], LANDING_ORDER, count_col="_n")


def not_null_fail():
    return key().isNull() | dkey().isNull() | rev().isNull()


def repair_not_null(rows: DataFrame) -> DataFrame:
    return rows.filter(key().isNotNull()).withColumns(
        {"gross_revenue": F.coalesce(rev(), F.lit(0.0)), "date_key": F.coalesce(dkey(), F.lit(0).cast("bigint"))}
    )


def fill_not_null(rows: DataFrame) -> DataFrame:
    """Not-null repair of the basic rule set: zero-fill revenue and date key, keep
    keyless rows."""
    return rows.withColumns(
        {"gross_revenue": F.coalesce(rev(), F.lit(0.0)), "date_key": F.coalesce(dkey(), F.lit(0).cast("bigint"))}
    )


def repair_range(rows: DataFrame) -> DataFrame:
    return rows.withColumn("gross_revenue", F.when(rev() < 0, F.lit(0.0)).otherwise(rev()))


def referential_fail():
    return (F.coalesce(dkey(), F.lit(0)) != 0) != pdate().isNotNull()


def repair_datatype(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_key", F.coalesce(dkey(), F.lit(0).cast("bigint")))


def repair_referential(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_key", F.when(pdate().isNull(), F.lit(0).cast("bigint")).otherwise(dkey()))


def distribution_ok(median, p99) -> bool:
    if median is None:
        return False
    if median == 0:
        return True
    return p99 / median <= MAX_P99_OVER_MEDIAN


def cap_revenue(rows: DataFrame, p99: float) -> DataFrame:
    return rows.withColumn("gross_revenue", F.when(rev() > F.lit(p99), F.lit(p99)).otherwise(rev()))


@dataclass
class PassResult:
    rows: DataFrame
    report: list[tuple]


def uniqueness_failures(rows: DataFrame) -> int:
    """Rows beyond the first per key (nulls as one key), from the keys alone."""
    r = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(key()).alias("d"),
        F.max(key().isNull().cast("int")).alias("z"),
    ).first()
    return int(r.n - r.d - (r.z or 0))


def run_pass(rows: DataFrame, label: str = "dq_pass") -> PassResult:
    """Apply the six rules in order to ``rows``; report (rule, target, ok, n_failing).

    Uniqueness is checked on the key column alone, and the whole-row keep-first
    shuffle only runs when some key repeats; its result is stored. The other checks read
    only their own columns, and the repairs are cheap expressions over the rows as they are
    stored, so no pass writes all columns again.
    """
    uniq = uniqueness_failures(rows)
    d = materialize(dedup_first(rows).drop("_n"), label) if uniq else rows
    kept = key().isNotNull()
    rev_nn = F.coalesce(rev(), F.lit(0.0))
    dkey_nn = F.coalesce(dkey(), F.lit(0))
    stats = d.agg(
        F.count_if(not_null_fail()).alias("nn"),
        F.count_if(kept & (rev_nn < 0)).alias("rng"),
        F.count_if(kept & dkey_nn.isNull()).alias("dt"),
        F.count_if(kept & ((dkey_nn != 0) != pdate().isNotNull())).alias("ri"),
    ).first()
    fixed = repair_referential(repair_datatype(repair_range(repair_not_null(d))))
    q = exact_percentiles(fixed, {"gross_revenue": [0.5, 0.99]})["gross_revenue"]
    median, p99 = (q[0], q[1]) if q else (None, None)
    dist_ok = distribution_ok(median, p99)
    n_capped = 0
    if not dist_ok and p99 is not None:
        n_capped = fixed.filter(rev() > F.lit(p99)).count()
        fixed = cap_revenue(fixed, p99)
    report = [
        (*UNIQUENESS, uniq == 0, uniq),
        (*NOT_NULL, stats["nn"] == 0, int(stats["nn"])),
        (*RANGE, stats["rng"] == 0, int(stats["rng"])),
        (*DATATYPE, stats["dt"] == 0, int(stats["dt"])),
        (*REFERENTIAL, stats["ri"] == 0, int(stats["ri"])),
        (*DISTRIBUTION, dist_ok, int(n_capped)),
    ]
    return PassResult(fixed, report)


def run_basic_pass(rows: DataFrame, label: str = "dq_basic") -> PassResult:
    """The basic rule set in order: uniqueness (keep the first landed row per key),
    not-null (zero-fill revenue and date key; keyless rows stay) and range (negative
    revenue to 0)."""
    uniq = uniqueness_failures(rows)
    d = dedup_first(rows).drop("_n") if uniq else rows
    rev_nn = F.coalesce(rev(), F.lit(0.0))
    obs = Observation(f"{label}_checks")
    observed = d.observe(
        obs,
        F.count_if(not_null_fail()).alias("nn"),
        F.count_if(rev_nn < 0).alias("rng"),
    )
    fixed = materialize(repair_range(fill_not_null(observed)), label)
    stats = obs.get
    report = [
        (*UNIQUENESS, uniq == 0, uniq),
        (*NOT_NULL, stats["nn"] == 0, int(stats["nn"])),
        (*RANGE, stats["rng"] == 0, int(stats["rng"])),
    ]
    return PassResult(fixed, report)
