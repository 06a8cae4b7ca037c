"""Passages of test items inside training documents.

All word n-grams of the items are seeds. A document that holds a seed is aligned with that
item by the Smith-Waterman method on words, so copies with changed, added or missing words
are found as well. Alignments that cannot reach the least score are ruled out beforehand by
the word pairs that document and item share. The items are taken in blocks that fit in
memory; every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from brewvault.llm.shingles import shingle_hashes, word_hashes
from brewvault.llm.text_map import with_text_results

SEED_WORDS = 3
# Alignment score per word of the item: 1 a match, -1 a change, a word added or missing.
MIN_SCORE = 0.5
ITEMS_PER_BLOCK = 20_000


def _words(text: str | None) -> np.ndarray:
    """Word hashes without regard to case, in any alphabet."""
    return word_hashes(text and text.lower())


@dataclass(frozen=True)
class Match:
    item_id: int
    score: float
    start: int  # in words of the document
    end: int


def _align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the number of ``words`` up to its end."""
    row = np.zeros(len(words) + 1, dtype=np.int64)
    steps = np.arange(len(words) + 1)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == word, 1, -1))
        # A run of added words costs one each, from the best cell to the left.
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(score, start, end) of the best local alignment of an item within ``words``."""
    score, end = _align(item, words)
    return score, end - _align(item[::-1], words[:end][::-1])[1], end


def can_align(item_pairs: np.ndarray, pairs: np.ndarray) -> bool:
    """Whether a text can hold an item at the least score, judged by the hashes of their word
    pairs (those of the item sorted).

    Each change, added or missing word splits the matching words into one more run at most,
    so an alignment of score s has at least s - 1 matching pairs. They lie within twice the
    item's length. No alignment that reaches the score is ruled out.
    """
    length = len(item_pairs) + 1
    least = ceil(MIN_SCORE * length) - 1
    at = np.minimum(np.searchsorted(item_pairs, pairs), len(item_pairs) - 1)
    shared = np.flatnonzero(item_pairs[at] == pairs)
    if len(shared) < least:
        return False
    return bool((shared[least - 1 :] - shared[: len(shared) - least + 1] < 2 * length).any())


@dataclass(frozen=True)
class Seeds:
    """A block of items with its seeds, sorted by hash."""

    ids: list
    words: list[np.ndarray]
    pairs: list[np.ndarray]
    hashes: np.ndarray
    items: np.ndarray

    def matches(self, text: str | None) -> list[Match]:
        """Every item that aligns with ``text``, each with its best passage."""
        words = _words(text)
        if len(words) < SEED_WORDS or not len(self.hashes):
            return []
        grams = shingle_hashes(words, SEED_WORDS)
        low, high = (np.searchsorted(self.hashes, grams, side=s) for s in ("left", "right"))
        found: dict[int, list[int]] = {}
        for at in np.flatnonzero(high > low):
            for i in set(self.items[low[at] : high[at]].tolist()):
                found.setdefault(i, []).append(int(at))
        out, pairs = [], shingle_hashes(words, 2)
        for i, places in found.items():
            if not can_align(self.pairs[i], pairs):
                continue
            item, best = self.words[i], (0, 0, 0)
            # An alignment with a positive score lies within twice the item's length.
            reach, begin = 2 * len(item), None
            for at, after in zip(places, [*places[1:], None]):
                begin = max(0, at - reach) if begin is None else begin
                if after is None or after - reach > at + reach:
                    score, start, end = align(item, words[begin : at + reach])
                    best, begin = max(best, (score, begin + start, begin + end), key=lambda b: b[0]), None
            if best[0] >= MIN_SCORE * len(item):
                out.append(Match(self.ids[i], best[0] / len(item), *best[1:]))
        return out


def index_seeds(items: list[tuple]) -> Seeds:
    """Every n-gram of every item (id, text)."""
    words = [_words(text) for _, text in items]
    grams = [np.unique(shingle_hashes(w, SEED_WORDS)) if len(w) >= SEED_WORDS else w[:0] for w in words]
    hashes, owners = np.concatenate(grams), np.repeat(np.arange(len(items)), [len(g) for g in grams])
    order = np.argsort(hashes)
    return Seeds([k for k, _ in items], words, [np.sort(shingle_hashes(w, 2)) for w in words], hashes[order], owners[order])


def seed_blocks(items: DataFrame) -> Iterator[Seeds]:
    """Seeds of all ``items`` (``item_id``, ``text``), a block at a time."""
    rows = items.where("text is not null").select("item_id", "text").toLocalIterator()
    for block in batched(((r.item_id, r.text) for r in rows), ITEMS_PER_BLOCK):
        yield index_seeds(list(block))


def find_test_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and test item that it holds: ``doc_id``, ``item_id``, ``score`` (1
    for a full copy) and the passage's place, ``start_word`` and ``end_word`` (exclusive).

    Null or empty texts hold nothing. Items of fewer words than a seed stand in any text by
    chance and are never reported. No items or no documents give an empty table.
    """
    schema = "doc_id bigint, item_id bigint, score double, start_word bigint, end_word bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for seeds in seed_blocks(items):
        def search(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (k.as_py(), m.item_id, m.score, m.start, m.end)
                    for k, t in zip(*batch.columns) for m in seeds.matches(t.as_py())
                ]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "score", "start_word", "end_word"])

        found = found.unionByName(docs.select(F.col(key).cast("bigint"), text).mapInArrow(search, schema))
    return found


def without_test_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a test item; other rows stay as they are."""
    for seeds in seed_blocks(items):
        def search(batches: Iterator[list[str | None]], seeds: Seeds = seeds) -> Iterator[list[pa.Array]]:
            for texts in batches:
                yield [pa.array([bool(seeds.matches(t)) for t in texts], pa.bool_())]

        docs = with_text_results(docs, text, [StructField("_bv_found", BooleanType())], search).where("not _bv_found").drop("_bv_found")
    return docs
