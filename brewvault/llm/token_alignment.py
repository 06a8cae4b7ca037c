"""How the tokens of two tokenizers correspond, from the texts that both have encoded.

Both token sequences of a text cover the same bytes. Offsets where tokens of both end cut them
into groups, and every token of a group is linked with every token of the other side. Most
groups hold one token of each side with the same bytes; which these are is known from the two
vocabularies, so their texts are counted in a vector as long as a vocabulary. Only the other
pairs of ids are counted through a shuffle.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from brewvault.llm.tokens import ByteLevelIds, WordCache, cut_words
from brewvault.session import materialize

PIECE_FILE = "piece_bpe_32k.model"

# Aligned words kept per Python worker, and texts cut into words at a time.
KEPT_WORDS = 300_000
TEXTS_AT_ONCE = 200
# From so many links on, a group's pairs are stored once with their number.
LARGE_GROUP = 1_024
# Pairs of ids whose counts travel to every task; the others are joined.
COMMON_PAIRS = 1_000_000

SUMS = ("n_a", "n_b", "n_groups", "n_links")


def piece_model_path(folder: str | None = None) -> str:
    """The piece model file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def byte_level_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which writes each byte as one
    character: visible Latin-1 characters as themselves, the others from U+0100 on in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    found = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        found[i] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return found


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece of a sentence-piece model."""
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Aligner:
    """Aligns texts token by token. A word after a single space has the same tokens wherever it
    stands, and no token crosses that space, so each word is aligned once."""

    def __init__(self, content: str, model: bytes):
        self.byte_level = ByteLevelIds(content, plain_specials=True)
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.bytes_a, self.bytes_b = byte_level_bytes(self.byte_level.tokenizer.get_vocab()), piece_bytes(self.pieces)
        self.length_a, self.length_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        self.n_b = len(self.bytes_b)
        same = {x: i for i, x in reversed([*enumerate(self.bytes_b)]) if not self.pieces.is_byte(i)}
        self.same_bytes = np.array([same.get(x, -1) for x in self.bytes_a])
        # Decimal ids with what follows them: a comma inside a group's side, else its end.
        a, b = range(len(self.bytes_a)), range(self.n_b)
        self.written = [*(f"{i}," for i in a), *(f"{i}|" for i in a), *(f"{i}," for i in b), *(f"{i};" for i in b)]
        self.words = WordCache(self._align_words, KEPT_WORDS)

    def _spelled(self, words: list[str], ids_a: list[bytes], ids_b: list[list[int]]) -> list[bool] | None:
        """Which words both sides' tokens spell, after a space; None if they spell all."""
        join_a = lambda ids: b"".join(map(self.bytes_a.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        join_b = lambda ids: b"".join(map(self.bytes_b.__getitem__, ids))
        if all(words) and join_a(b"".join(ids_a)) == (raw := f" {' '.join(words)}".encode()) and join_b(chain.from_iterable(ids_b)) == raw:
            return None
        sound = [w != "" and join_a(a) == (raw := f" {w}".encode()) and join_b(b) == raw for w, a, b in zip(words, ids_a, ids_b)]
        return None if all(sound) else sound

    def _align_words(self, words: list[str]) -> list[tuple | None]:
        """Per word: its groups as text, its ``SUMS``, the pairs of ids it links, and the pairs
        of large groups with their numbers. None for a word whose tokens do not spell it."""
        if not words:
            return []
        ids_a, ids_b = self.byte_level.encode_words(words), self.pieces.encode(words, num_threads=1)
        sound = self._spelled(words, ids_a, ids_b)
        if sound is not None:
            rest = iter(self._align_words([w for w, s in zip(words, sound) if s]) if any(sound) else [])
            return [next(rest) if s else None for s in sound]
        a, b = np.frombuffer(b"".join(ids_a), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(ids_b), np.int64)
        # All words in a row are one long text: both sides end where a word ends.
        end_a, end_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        ends = np.zeros(end_a[-1] + 1, np.int8)
        ends[end_a] += 1
        ends[end_b] += 1
        last_a, last_b = ends[end_a] == 2, ends[end_b] == 2
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_a, size_b = np.diff(stop_a, prepend=0), np.diff(stop_b, prepend=0)
        # The written form has each group's tokens of one side, then those of the other.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(stop_b - size_b, size_a)] = a + len(self.bytes_a) * last_a
        order[np.arange(len(b)) + np.repeat(stop_a, size_b)] = 2 * len(self.bytes_a) + b + self.n_b * last_b
        text = list(map(self.written.__getitem__, order.tolist()))
        # Every token of the one side with every token of the other, but for large groups.
        links = size_a * size_b
        large = links >= LARGE_GROUP
        width = np.repeat(np.where(large, 0, size_b), size_a)
        shift = np.arange(width.sum()) - np.repeat(width.cumsum() - width, width)
        pairs = np.repeat(a, width) * self.n_b + b[np.repeat(np.repeat(stop_b - size_b, size_a), width) + shift]
        packed = pairs.astype("<u4").tobytes()
        # Where each word ends among tokens, groups and pairs.
        word_a, word_b = np.cumsum(list(map(len, ids_a))) // 4, np.cumsum(list(map(len, ids_b)))
        word_groups = np.searchsorted(stop_a, word_a) + 1
        word_pairs = np.append(0, width.cumsum())[word_a]
        sums = np.stack([word_a, word_b, word_groups, links.cumsum()[word_groups - 1]], axis=1)
        packed_sums = np.diff(sums, axis=0, prepend=np.zeros((1, 4), np.int64)).astype("<i8").tobytes()
        found, at_text, at_pairs = [], 0, 0
        for i, (t, p) in enumerate(zip((word_a + word_b).tolist(), (4 * word_pairs).tolist())):
            found.append(("".join(text[at_text:t]), packed_sums[32 * i : 32 * i + 32], packed[at_pairs:p], None))
            at_text, at_pairs = t, p
        for g in np.flatnonzero(large):
            i = int(np.searchsorted(word_groups, g, side="right"))
            left, n_left = np.unique(a[stop_a[g] - size_a[g] : stop_a[g]], return_counts=True)
            right, n_right = np.unique(b[stop_b[g] - size_b[g] : stop_b[g]], return_counts=True)
            more = (left[:, None] * self.n_b + right).ravel(), (n_left[:, None] * n_right).ravel()
            found[i] = (*found[i][:3], [*(found[i][3] or []), more])
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Per text: its ``SUMS``, the SHA-256 of its groups, the distinct pairs of ids that it
        links (first id times the second vocabulary's size plus second id) and how often."""
        nothing = [0] * 4, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts = (texts[i : i + TEXTS_AT_ONCE] for i in range(0, len(texts), TEXTS_AT_ONCE))
        for words in chain.from_iterable(self.words.look_up([cut_words(t) if t else [] for t in part]) for part in parts):
            if not words or None in words:
                yield nothing
                continue
            written, sums, pairs, large = zip(*words)
            total = np.frombuffer(b"".join(sums), "<i8").reshape(-1, 4).sum(axis=0).tolist()
            distinct, times = np.unique(np.frombuffer(b"".join(pairs), "<u4"), return_counts=True)
            more = [m for found in large if found for m in found]
            if more:
                keys = np.concatenate([distinct, *[m[0] for m in more]])
                times = np.concatenate([times, *[m[1] for m in more]])
                distinct, at = np.unique(keys, return_inverse=True)
                summed = np.zeros(len(distinct), np.int64)
                np.add.at(summed, at, times)
                times = summed
            yield total, hashlib.sha256("".join(written)[:-1].encode()).hexdigest(), distinct.astype(np.int64), times


@lru_cache(maxsize=1)
def _aligner(content: str, model: bytes) -> Aligner:
    return Aligner(content, model)


def aligned(docs: DataFrame, content: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its ``SUMS``, ``groups_sha256``, and its distinct linked pairs with their numbers
    as packed integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, digests, pairs, times = zip(*_aligner(content, model).align(batch.column(2).to_pylist())) if len(batch) else [[]] * 4
            columns = [pa.array([s[i] for s in sums], pa.int64()) for i in range(4)]
            packed = [pa.array([p.astype("<u4").tobytes() for p in pairs], pa.binary()), pa.array([t.astype("<i8").tobytes() for t in times], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns, pa.array(digests, pa.string()), *packed], names)

    names = ["row", "key", *SUMS, "groups_sha256", "pairs", "times"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["key"]
    return rows.mapInArrow(run, f"row long, key {kind}, {', '.join(f'{s} long' for s in SUMS)}, groups_sha256 string, pairs binary, times binary")


def count_texts(links: DataFrame, same_bytes: np.ndarray, n_b: int) -> DataFrame:
    """In how many texts each pair of ids is linked, per task: ``pair``, ``n`` and ``same``
    (both tokens have the same bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same_bytes), np.int64)
        pairs, numbers = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4").astype(np.int64)
            same = same_bytes[new // n_b] == new % n_b
            vector += np.bincount(new[same] // n_b, minlength=len(vector))
            merged, at = np.unique(np.concatenate([pairs, new[~same]]), return_inverse=True)
            numbers = np.bincount(at, np.concatenate([numbers, np.ones(len(at) - len(pairs), np.int64)]), len(merged)).astype(np.int64)
            pairs = merged
        exact = np.flatnonzero(vector)
        for keys, n, same in ((exact * n_b + same_bytes[exact], vector[exact], True), (pairs, numbers, False)):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(np.full(len(keys), same))], ["pair", "n", "same"])

    return links.select("pairs").mapInArrow(run, "pair long, n long, same boolean")


def _common(pairs: DataFrame, most: int) -> int:
    """The least power of two such that at most ``most`` pairs have as large an ``n``."""
    sizes = {r.bits: r["count"] for r in pairs.groupBy(F.length(F.bin("n")).alias("bits")).count().collect()}
    least, total = max(sizes, default=0) + 1, 0
    while least > 1 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << (least - 1)


def align_tokens(
    docs: DataFrame, content: str, model: bytes, key: str = "doc_id", text: str = "text", common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Align every text's tokens by a byte-level tokenizer (``content`` of its file) with its
    pieces by a sentence-piece model (``model``, its file's bytes).

    A leading space goes before each text for the first tokenizer; the second adds its own.
    Names of special tokens in a text are ordinary text. Returns ``key``, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (over ``a1,a2|b1;a3|b2`` with decimal
    ids), ``n_best`` (links whose pair of ids stands in as many texts as any pair of its first
    id) and ``count_sum`` (the texts of each link's pair, summed over links). A text that is
    null, empty or not spelled by its tokens has zeros and an empty digest.

    The numbers of the most common pairs, ``common_pairs`` at most, and one number per first id
    go to every task; texts meet the rest in a join.
    """
    aligner = Aligner(content, model)
    same_bytes, n_b = aligner.same_bytes, aligner.n_b
    links = materialize(aligned(docs, content, model, key, text), "aligned-texts")
    counted = materialize(count_texts(links, same_bytes, n_b), "pair-counts-by-task")
    first = F.floor(F.col("pair") / n_b).cast("long")
    exact = np.zeros(len(same_bytes), np.int64)
    for r in counted.where("same").groupBy(first.alias("a")).agg(F.sum("n").alias("n")).collect():
        exact[r.a] = r.n
    pairs = materialize(counted.where("not same").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = exact.copy()
    for r in pairs.groupBy(first.alias("a")).agg(F.max("n").alias("n")).collect():
        best[r.a] = max(best[r.a], r.n)
    least = _common(pairs, common_pairs)
    table = pairs.where(F.col("n") >= least).toArrow()
    common = table["pair"].to_numpy()
    order = np.argsort(common)
    common, numbers = common[order], table["n"].to_numpy()[order]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, sums, rare = [], [], []
            for packed, packed_times in zip(batch.column(names.index("pairs")).to_pylist(), batch.column(names.index("times")).to_pylist()):
                mine, times = np.frombuffer(packed, "<u4").astype(np.int64), np.frombuffer(packed_times, "<i8")
                a = mine // n_b
                n = np.where(same_bytes[a] == mine % n_b, exact[a], 0)
                if len(common):
                    at = np.minimum(np.searchsorted(common, mine), len(common) - 1)
                    n = np.where(common[at] == mine, numbers[at], n)
                n_best.append(int(times[n == best[a]].sum()))
                sums.append(int((n * times).sum()))
                rare.append([{"pair": p, "times": t} for p, t in zip(mine[n == 0].tolist(), times[n == 0].tolist())])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            columns = [c for c, name in zip(batch.columns, names) if name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_best, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, kind)], [*kept, "n_best", "count_sum", "rare"])

    names, kept = links.columns, links.columns[:-2]
    schema = ", ".join(f"{c} {t}" for c, t in links.dtypes[:-2])
    known = materialize(links.mapInArrow(look_up, f"{schema}, n_best long, count_sum long, rare array<struct<pair:long,times:long>>"), "common-pairs-applied")
    firsts = docs.sparkSession.createDataFrame([(a, int(n)) for a, n in enumerate(best) if n], "a long, best long")
    numbered = pairs.where(F.col("n") < least).withColumn("a", first).join(F.broadcast(firsts), "a")
    rest = known.select("row", F.inline("rare")).join(numbered, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more_sum")
    )
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return known.join(rest, "row", "left").select(
        F.col("key").alias(key), *SUMS, added("n_best", "more_best"), added("count_sum", "more_sum"), "groups_sha256"
    )
