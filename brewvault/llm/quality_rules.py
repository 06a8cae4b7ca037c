"""Quality verdicts on texts: two fixed limits, then a decision list learned from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.llm.decision_list import Rule, first_match, learn
from brewvault.llm.text_stats import SHARES

MIN_WORDS = 50
FEATURES = ["n_words", *SHARES]


def base_failed() -> Column:
    """Whether a text has under ``MIN_WORDS`` words or repeats over half of them."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_quality_rules(stats: DataFrame, labels: DataFrame, key: str = "doc_id") -> list[Rule]:
    """Rules that catch texts labelled as low quality (``quality`` 0) among those that pass
    the fixed limits.

    ``stats`` holds the text statistics and ``key``. Labels of one key that disagree count
    as low quality; null labels and keys are left out.
    """
    verdicts = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("quality").alias("_bv_quality"))
    known = stats.select(key, *FEATURES, base_failed().alias("_bv_failed")).join(verdicts, key)
    return learn(known.where("not _bv_failed"), FEATURES, F.col("_bv_quality") == 0, F.col(key))


def with_verdict(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (number of the first rule met, 0 for none) and ``kept``."""
    return (
        stats.withColumn("base_failed", base_failed())
        .withColumn("rule", first_match(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )
