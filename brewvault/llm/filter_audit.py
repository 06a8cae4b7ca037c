"""How filters of a corpus interact: what each removes under every order of applying them.

A document that several filters reject counts for the first of them, so a filter's yield
depends on its place. Documents are counted once per combination of failed filters; from
these few counts the effect of every order follows without touching the documents again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewvault.operators.columns import with_columns_once
from brewvault.session import materialize

SPACE = r"\x20\x09-\x0D"
MAX_FILTERS = 7  # 5,040 orders
RESULT = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(fails: np.ndarray, position: np.ndarray) -> np.ndarray:
    """The step at which each combination of failed filters leaves, for every order.

    ``fails`` (combinations x filters) says which filters a combination fails; ``position``
    (filters x orders) is where each order has each filter, from 0. The result is their
    min-plus product: the least position among the failed filters, or the number of filters
    where nothing is failed.
    """
    n = fails.shape[1]
    cost = np.where(fails, 0, n)
    return np.minimum((cost[:, :, None] + position[None, :, :]).min(axis=1), n)


def _audit_part(part: str, fails: np.ndarray, weights: np.ndarray, names: str) -> pd.DataFrame:
    """One row per order and step. ``weights`` (combinations x 3) counts all documents, good
    ones and toxic ones."""
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    position = np.argsort(orders, axis=1).T  # the inverse of each order
    steps = removal_steps(fails, position)
    lost = np.zeros((len(orders), n + 1, weights.shape[1]), np.int64)
    np.add.at(lost, (np.arange(len(orders))[None, :], steps), weights[:, None, :])
    removed = lost[:, :n, 0]
    failing = fails.T.astype(np.int64) @ weights[:, 0]
    alone = fails.sum(axis=1) == 1
    unique = fails[alone].T.astype(np.int64) @ weights[alone, 0]
    over_all_orders = np.zeros(n, np.int64)
    np.add.at(over_all_orders, orders, removed)
    at = orders.ravel()
    return pd.DataFrame({
        "part": part,
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "filter": np.array(list(names))[at],
        "kept": (weights[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": failing[at] - removed.ravel(),
        "unique_fails": unique[at],
        "good_lost": lost[:, :n, 1].ravel(),
        "toxic_lost": lost[:, :n, 2].ravel(),
        "shapley": over_all_orders[at],
    })


def audit_filters(checked: DataFrame, filters: str) -> DataFrame:
    """The effect of every order of ``filters`` within each part of a corpus.

    ``checked`` has one row per document: ``part``, one boolean column per letter of
    ``filters`` (true: the document fails that filter; null: it passes), and ``good`` and
    ``toxic`` (null: neither). Returns, per part (null: empty string), order and step, the
    documents ``kept`` after the step and ``removed`` by its filter, those that fail it but
    went earlier (``redundant``), those that fail nothing else (``unique_fails``), the good
    and toxic ones removed, and ``shapley``: what the filter removes, summed over all orders.
    A part has all its rows also where they count nothing; an empty table has no parts.
    """
    if not filters or len(set(filters)) != len(filters) or len(filters) > MAX_FILTERS:
        raise ValueError(f"between one and {MAX_FILTERS} filters with names of one letter each are expected, not {filters!r}")
    flag = lambda c: F.coalesce(F.col(c).cast("boolean"), F.lit(False))
    one_if = lambda c: F.sum(flag(c).cast("bigint"))
    counts = (
        checked.select(F.coalesce("part", F.lit("")).alias("part"), *[flag(f).alias(f) for f in filters], "good", "toxic")
        .groupBy("part", *filters)
        .agg(F.count(F.lit(1)).alias("n"), one_if("good").alias("n_good"), one_if("toxic").alias("n_toxic"))
    )

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        fails = group[list(filters)].to_numpy(dtype=bool)
        return _audit_part(group["part"].iloc[0], fails, group[["n", "n_good", "n_toxic"]].to_numpy(np.int64), filters)

    return counts.groupBy("part").applyInPandas(audit, RESULT)


def repeats_an_earlier_text(docs: DataFrame, key: str, digest: str, name: str) -> DataFrame:
    """Add ``name``: whether a row with a smaller ``key`` has the same ``digest``.

    A row without a key is neither a repeat nor an original. Only the first key of every
    digest is joined back, by key and digest, so a text with very many copies has no hot key.
    """
    first = docs.where(F.col(key).isNotNull()).groupBy(F.col(digest).alias("_bv_digest")).agg(F.min(key).alias("_bv_first"))
    original = (F.col(digest) == F.col("_bv_digest")) & (F.col(key) == F.col("_bv_first"))
    marked = docs.join(first, original, "left")
    return marked.withColumn(name, F.col(key).isNotNull() & F.col("_bv_first").isNull()).drop("_bv_digest", "_bv_first")


def check_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five standard filters over whole texts, as ``audit_filters`` takes them.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``. A document fails A with under 100 words, B if under 80 % of its words are
    distinct, C if over 10 % of its characters are capital letters A to Z, D if it holds one of
    ``# $ % & * |``, and E if a document with a smaller id has the same text. Words are runs of
    characters other than space and the control characters 9 to 13. A null text counts as
    empty. Labels of one id that disagree count for each value named.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim("_bv_text", F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+"))
    read = with_columns_once(docs.select("doc_id", F.col("lang").alias("part"), text.alias("_bv_text")), {"_bv_words": words})
    n_words, distinct = F.size("_bv_words"), F.size(F.array_distinct("_bv_words"))
    capitals = F.length(F.regexp_replace("_bv_text", "[^A-Z]+", ""))
    narrow = materialize(
        read.select(
            "doc_id",
            "part",
            F.unhex(F.sha2("_bv_text", 256)).alias("digest"),
            (n_words < 100).alias("A"),
            (100 * distinct < 80 * n_words).alias("B"),
            (100 * capitals > 10 * F.length("_bv_text")).alias("C"),
            F.col("_bv_text").rlike("[#$%&*|]").alias("D"),
        ),
        "text-checks",
    )
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return repeats_an_earlier_text(narrow, "doc_id", "digest", "E").join(known, "doc_id", "left")
