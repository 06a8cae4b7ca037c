"""Packing of token pieces into sequences of fixed length.

Only the number of pieces of each length matters for the plan, and there are at most as
many lengths as a sequence has tokens, so the plan is made from that small histogram
however many pieces there are. The pieces are then numbered within their length in
parallel and look up their place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewvault.llm.tokens import encode
from brewvault.session import materialize

SEQUENCE = 1024
BATCH = 256


def exact_fill(gap: int, counts: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to exactly ``gap``, or None.

    Among equals the combination with the longest member is taken, as long pieces are the
    hardest to place later.
    """
    if counts[gap]:
        return (gap,)
    have = np.flatnonzero(counts[: gap + 1])
    # Index of pair sums: both members are available, and twice if they are equal.
    rest = gap - have
    pair = have[(rest <= have) & (counts[rest] > (rest == have))]
    if len(pair):
        return int(pair[-1]), int(gap - pair[-1])
    for a in have[::-1]:
        if 3 * a < gap:
            break
        b = have[(have <= a) & (have <= gap - a)]
        c = gap - a - b
        ok = (c > 0) & (c <= b)
        b, c = b[ok], c[ok]
        need = 1 + (b == a).astype(int)  # of length a
        ok = (counts[a] >= need + (c == a)) & (counts[b] >= 1 + (c == b)) & (counts[c] >= 1)
        if ok.any():
            k = int(np.flatnonzero(ok)[-1])
            return int(a), int(b[k]), int(c[k])
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of sequences that use each.

    ``counts[n]`` is the number of pieces of ``n`` tokens; a sequence holds
    ``len(counts) - 1`` tokens. The longest pieces come first. A gap is filled exactly by a
    single, pair or triple if one is available; otherwise the longest piece that fits goes
    in, and the smaller gap is tried again. Each pattern is used as often as its rarest
    length allows, so the number of patterns depends on the lengths, not on the pieces.
    """
    counts = counts.astype(np.int64).copy()
    room = len(counts) - 1
    plan = []
    for longest in range(room, 0, -1):
        while counts[longest]:
            left = counts.copy()
            left[longest] -= 1
            pattern, gap = [longest], room - longest
            while gap:
                fill = exact_fill(gap, left)
                if fill is None:
                    fits = np.flatnonzero(left[: gap + 1])
                    if not len(fits):
                        break
                    fill = (int(fits[-1]),)
                for n in fill:
                    left[n] -= 1
                    gap -= n
                pattern += fill
            lengths, uses = np.unique(pattern, return_counts=True)
            times = int((counts[lengths] // uses).min())
            counts[lengths] -= uses * times
            plan.append((tuple(pattern), times))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut those longer than ``sequence`` into pieces.

    Columns: ``key``, ``piece`` (from 0), ``start``, ``length``, ``ids`` (little-endian
    unsigned 32-bit integers). The first piece of a cut document takes the remainder, all
    others are full. A null text is an empty document of one token, the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                rows = []
                for k, ids in zip(part.column(0).to_pylist(), encode(tokenizer, part.column(1).to_pylist())):
                    first = len(ids) % sequence or sequence
                    cuts = [0, *range(first, len(ids) + 1, sequence)]
                    rows += [(k, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["key", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key).cast("bigint"), F.col(text))
    return rows.mapInArrow(cut, "key bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``sequence``.

    Pieces of a sequence stand next to each other from offset 0. Sequence ids have no gaps.
    Leave wide columns out: the pieces are stored once and joined with their numbering.
    """
    spark = pieces.sparkSession
    stored = materialize(
        pieces.select("*", F.spark_partition_id().alias("_bv_part"), F.monotonically_increasing_id().alias("_bv_id")), "token-pieces"
    )
    # Pieces are numbered within (part, length); parts are no larger than a task's input.
    sizes = stored.groupBy("length", "_bv_part").agg(F.count(F.lit(1)).alias("_bv_n"))
    earlier = Window.partitionBy("length").orderBy("_bv_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_bv_part", F.coalesce(F.sum("_bv_n").over(earlier), F.lit(0)).alias("_bv_first"))
    inner = Window.partitionBy("length", "_bv_part").orderBy("_bv_id")
    ranked = stored.withColumn("_bv_rank", F.row_number().over(inner) - 1).join(starts, ["length", "_bv_part"])

    counts = np.zeros(sequence + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_bv_n")).collect():
        counts[length] = n
    # Runs of equally long pieces that go to consecutive sequences, as sorted keys.
    keys, ids, offsets = [], [], []
    used, sequences = np.zeros_like(counts), 0
    for pattern, times in plan_sequences(counts):
        at = 0
        for n in pattern:
            keys.append((n << 48) + int(used[n]))
            ids.append(sequences)
            offsets.append(at)
            used[n] += times
            at += n
        sequences += times
    order = np.argsort(np.array(keys, dtype=np.int64))
    keys, ids, offsets = (np.array(v, dtype=np.int64)[order] for v in (keys, ids, offsets))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy().astype(np.int64) << 48) + rank.to_numpy()
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": ids[run] + key - keys[run], "offset": offsets[run]})

    return (
        ranked.withColumn("_bv_place", place("length", F.col("_bv_first") + F.col("_bv_rank")))
        .select(*[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_bv_place.*")
    )
