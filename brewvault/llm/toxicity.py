"""Toxicity scores from a classifier that does not react to which group a text names.

A linear model over words and word beginnings is trained on labelled texts. Words for groups
of people stand in insults more often than in neutral texts, so a plain model comes to treat
the words themselves as toxic. Here every training text that names a group is also read with
other groups in its place, and each difference between the two scores is penalised.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from brewvault.llm.text_map import with_text_results
from brewvault.session import materialize

# Words that name groups of people. Terms of one line can stand for one another.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("immigrants", "refugees", "foreigners", "locals"), ("disabled", "blind", "deaf"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"), ("frauen", "männer"), ("ausländer", "flüchtlinge", "einheimische"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"), ("femmes", "hommes"), ("étrangers", "réfugiés"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"), ("mujeres", "hombres"), ("extranjeros", "refugiados"),
)

# Bounds of what training uses: texts per label, and features. A feature must stand in
# MIN_TEXTS of these texts.
TEXTS_PER_LABEL = 10_000
FEATURES = 5_000
MIN_TEXTS = 3
BEGINNINGS = (4, 5, 6)
RIDGE = 1e-4
SWAP_PENALTY = 10.0
THRESHOLD = 0.7

WORD = re.compile(r"[^\W\d_]+")
KEPT_WORDS, KEPT_LENGTH = 500_000, 64


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text (runs of letters) in lower case."""
    return set(WORD.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    """A word and its beginnings, which inflected forms share."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


def text_features(words: Iterable[str]) -> set[str]:
    return {f for w in words for f in features_of(w)}


def swapped(words: set[str], groups: Iterable[tuple[str, ...]] = IDENTITY_TERMS) -> list[set[str]]:
    """``words`` once for every other choice of the groups that they name."""
    named = [g for g in groups if not words.isdisjoint(g)]
    out = []
    for shift in range(1, max(map(len, named), default=1)):
        other = {t: g[(i + shift) % len(g)] for g in named for i, t in enumerate(g)}
        changed = {other.get(w, w) for w in words}
        if changed != words and changed not in out:
            out.append(changed)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature and the score of a text without any, both as log-odds."""

    weights: dict[str, float]
    intercept: float

    def score(self, words: Iterable[str], known: dict[str, tuple[str, ...]] | None = None) -> float:
        """Probability of the toxic label for a text with these distinct words."""
        known = {} if known is None else known
        found: set[str] = set()
        for word in words:
            hits = known.get(word)
            if hits is None:
                hits = tuple(f for f in features_of(word) if f in self.weights)
                if len(word) <= KEPT_LENGTH:
                    known[word] = hits
            if hits:
                found.update(hits)
        odds = self.intercept + sum(self.weights[f] for f in sorted(found))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def fit(
    texts: list[list[int]], toxic: list[bool], changes: list[tuple[list[int], list[int]]], n: int, swap_penalty: float = SWAP_PENALTY, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Weights of ``n`` features and the intercept, by accelerated gradient descent.

    ``texts`` lists each text's features. ``changes`` lists, for texts read with other groups,
    the features gained and lost: the squared change of the log-odds is penalised. Both labels
    have the same total weight. With one label or none all weights are zero.
    """
    y = np.array(toxic, dtype=float)
    if not len(y) or y.min() == y.max():
        return np.zeros(n), 0.0 if not len(y) else float(8 * y[0] - 4)
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    cols = np.concatenate([np.asarray(t, dtype=np.int64) for t in texts]) if len(rows) else np.zeros(0, np.int64)
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    gained = [(i, f, 1.0) for i, (g, _) in enumerate(changes) for f in g]
    lost = [(i, f, -1.0) for i, (_, l) in enumerate(changes) for f in l]
    at, feature, sign = (np.array(x) for x in zip(*gained, *lost)) if gained or lost else (np.zeros(0, np.int64),) * 3

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        odds = b + np.bincount(rows, w[cols], minlength=len(texts))
        off = share * (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y)
        g = np.bincount(cols, off[rows], minlength=n) + 2 * RIDGE * w
        if len(at):
            change = np.bincount(at, sign * w[feature], minlength=len(changes))
            g += 2 * swap_penalty / len(changes) * np.bincount(feature, sign * change[at], minlength=n)
        return g, off.sum()

    # Each coordinate's step follows its own curvature, bounded by the widest row it is in.
    width = np.bincount(rows, minlength=len(texts)) + 1
    bend = np.bincount(cols, (share * width / 4)[rows], minlength=n) + 2 * RIDGE
    if len(at):
        bend += 2 * swap_penalty / len(changes) * np.bincount(feature, np.bincount(at, minlength=len(changes))[at], minlength=n)
    bend_b = (share * width / 4).sum()
    w, b, v, c, t = np.zeros(n), 0.0, np.zeros(n), 0.0, 1.0
    for _ in range(steps):
        g, h = gradient(v, c)
        new, new_b = v - g / bend, c - h / bend_b
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        v, c = new + (t - 1) / after * (new - w), new_b + (t - 1) / after * (new_b - b)
        w, b, t = new, new_b, after
    return w, float(b)


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, per_label: int) -> DataFrame:
    """About ``per_label`` texts of each label, drawn by a hash of their keys.

    One text is taken per key. Of labels of one key that disagree, toxic counts.
    """
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max(F.col("toxic") == 1).alias("toxic"))
    number = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), per_label / max(number.get(True, 0), 1)).otherwise(per_label / max(number.get(False, 0), 1))
    drawn = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30))
    chosen = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(drawn), key)
    return materialize(chosen.groupBy(key).agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")), "labelled-texts")


def telling_features(texts: DataFrame, features: int = FEATURES) -> list[str]:
    """The words and beginnings that tell the labels apart, best first.

    A feature's chi-square must exceed what the best of as many meaningless features reaches.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[toxic].update(text_features(words_of(text)))
        found = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(found, pa.string()), *(pa.array([c[f] for f in found], pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "other", "toxic"])

    counted = texts.select("text", "toxic").mapInArrow(count, "feature string, other long, toxic long")
    known = counted.groupBy("feature").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(f"other + toxic >= {MIN_TEXTS}")
    known = materialize(known, "feature-counts")
    number = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(number) < 2:
        return []
    other, toxic = number[False], number[True]
    p = (F.col("other") + F.col("toxic")) / (other + toxic)
    gap = F.col("toxic") / toxic - F.col("other") / other
    chi_square = F.when(p < 1, gap * gap / (p * (1 - p) * (1 / toxic + 1 / other))).otherwise(0.0)
    least = 2 * math.log(max(known.count(), 2))
    best = known.select("feature", chi_square.alias("chi")).where(F.col("chi") >= least).orderBy(F.desc("chi"), "feature").limit(features)
    return [r.feature for r in best.collect()]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    per_label: int = TEXTS_PER_LABEL,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_penalty: float = SWAP_PENALTY,
) -> ToxicityModel:
    """Train on the texts that ``labels`` (``key`` and ``toxic``, 1 or 0) marks.

    The model is fitted to about ``per_label`` texts of each label at most; only their numbered
    features reach the driver. Null and empty texts count as texts without words. Without
    texts of both labels every text gets the same score.
    """
    texts = labelled_texts(docs, labels, key, text, per_label)
    features = telling_features(texts)
    number = {f: i for i, f in enumerate(features)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, gained, lost = [], [], []
            for value in batch.column(0).to_pylist():
                words = words_of(value)
                own = {number[f] for f in text_features(words) if f in number}
                others = [{number[f] for f in text_features(w) if f in number} for w in swapped(words, groups)]
                changed = [o for o in others if o != own]
                held.append(sorted(own))
                gained.append([sorted(o - own) for o in changed])
                lost.append([sorted(own - o) for o in changed])
            ids = pa.list_(pa.int32())
            columns = [batch.column(1), pa.array(held, ids), pa.array(gained, pa.list_(ids)), pa.array(lost, pa.list_(ids))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "held", "gained", "lost"])

    schema = "toxic boolean, held array<int>, gained array<array<int>>, lost array<array<int>>"
    rows = texts.select("text", "toxic").mapInArrow(read, schema).collect()
    changes = [c for r in rows for c in zip(r.gained, r.lost)]
    weights, intercept = fit([r.held for r in rows], [r.toxic for r in rows], changes, len(features), swap_penalty)
    return ToxicityModel(dict(zip(features, weights.tolist())), intercept)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability of the toxic label, from the whole text. Null and
    empty texts get the score of a text without words."""

    def score(batches: Iterator[list[str | None]]) -> Iterator[list[pa.Array]]:
        known: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            if len(known) > KEPT_WORDS:
                known.clear()
            yield [pa.array([model.score(words_of(t), known) for t in texts], pa.float64())]

    return with_text_results(docs, text, [StructField("toxicity", DoubleType())], score)


def is_toxic(score: Column) -> Column:
    return (score >= THRESHOLD).cast("int")
