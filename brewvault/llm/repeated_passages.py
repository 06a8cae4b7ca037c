"""Exact removal of passages that already stand in an earlier document.

A byte goes if it lies in a string of ``WIDTH`` bytes that also starts in a document with a
smaller id. Comparing all strings would multiply the corpus, so they are grouped first:
every string is filed under the least hash among its ``GRAM``-byte parts. Equal strings have
equal keys, and neighbouring strings mostly share theirs, so a document becomes a list of
short segments. Segments under keys of one document only are dropped at once. Where
segments under one key are all equal, the first document keeps its copy. Where they differ,
suffix arrays over the distinct segments find the maximal repeats among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from brewvault.llm.shingles import mix
from brewvault.llm.suffix_repeats import maximal_repeats
from brewvault.session import broadcast_if_small, materialize, temporary_tables

WIDTH, GRAM = 50, 16
# Strings under one key in one segment, and strings handled at once in a long text.
SEGMENT, BLOCK = 64, 1 << 20
# Distinct segments under one key that one suffix array takes. Keys with more are compared
# string by string instead, spread over all tasks.
CROWDED = 5_000
# Bytes of text that one task compares at a time.
CHUNK_BYTES = 1 << 24
# Bytes of segments in one suffix array.
ARRAY_BYTES = 1 << 18


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, length) of the segments that hold all ``WIDTH``-byte strings of ``data``."""
    keys, starts, lengths = [], [], []
    for at in range(0, len(data) - WIDTH + 1, BLOCK):
        part = np.frombuffer(data, np.uint8)[at : at + BLOCK + WIDTH - 1]
        words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(part, 8)).view("<u8").ravel()
        least = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:])
        # Minimum over all parts of a string, by windows of doubling length.
        parts, size = WIDTH - GRAM + 1, 1
        while size < parts:
            step = min(size, parts - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        edge = np.flatnonzero(np.diff(least)) + 1
        begin = np.concatenate([[0], edge])
        end = np.append(edge, len(least))
        pieces = -(-(end - begin) // SEGMENT)  # long runs, as in periodic text, are split
        if (pieces > 1).any():
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin, end = np.repeat(begin, pieces) + nth * SEGMENT, np.repeat(end, pieces)
            end = np.minimum(end, begin + SEGMENT)
        keys.append(least[begin].view(np.int64))
        starts.append(begin + at)
        lengths.append(end - begin + WIDTH - 1)
    none = np.empty(0, np.int64)
    return tuple(np.concatenate(x) if x else none for x in (keys, starts, lengths))


def _shared_segments(docs: DataFrame) -> DataFrame:
    """Segments of ``docs`` (``doc_id``, ``text_id``, ``data``) whose key also occurs in another
    document: (``key``, ``content``, ``doc_id``, ``text_id``, ``start``, ``length``).

    Documents are dealt into chunks of bounded size. A chunk sends each of its keys once,
    packed with others, however many of its documents have it, and gets back those that
    are shared; only then are segments written as rows.
    """
    total = docs.agg(F.sum(F.length("data"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_id"), F.lit(chunks)))

    def offer(table: pa.Table) -> pa.Table:
        found = [np.unique(segments(d.as_py())[0]) for d in table["data"]]
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        # Two documents of one chunk suffice to share a key: it is then sent twice.
        keys = np.repeat(keys, np.minimum(counts, 2))
        bucket = keys.view(np.uint64) % np.uint64(chunks)
        order = np.argsort(bucket, kind="stable")
        names, first = np.unique(bucket[order], return_index=True)
        packed = [k.tobytes() for k in np.split(keys[order], first[1:])]
        chunk = [table["chunk"][0].as_py()] * len(names)
        return pa.table({"bucket": names.astype(np.int64), "chunk": pa.array(chunk, pa.int64()), "keys": pa.array(packed, pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(k.as_buffer(), np.int64) for k in table["keys"]]
        keys, counts = np.unique(np.concatenate(packed), return_counts=True)
        shared = keys[counts > 1]
        answers = [np.intersect1d(k, shared).tobytes() for k in packed]
        return pa.table({"chunk": table["chunk"], "keys": pa.array(answers, pa.binary())})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        # Sorted, with the largest number as a last entry that every search can land on.
        shared = np.unique(np.concatenate([np.array([np.iinfo(np.int64).max]), *[np.frombuffer(k.as_buffer(), np.int64) for k in right["keys"]]]))
        rows = [(np.empty(0, np.int64),) * len(names)]
        for doc, text, data in zip(*(left[c].to_pylist() for c in ("doc_id", "text_id", "data"))):
            found = segments(data)
            known = shared[np.searchsorted(shared, found[0])] == found[0]
            key, start, length = (x[known] for x in found)
            pieces = (data[s : s + n] for s, n in zip(start.tolist(), length.tolist()))
            content = np.fromiter(map(xxh3_64_intdigest, pieces), np.uint64, len(key)).view(np.int64)
            rows.append((key, content, np.full(len(key), doc), np.full(len(key), text), start, length))
        return pa.table({n: pa.array(np.concatenate(c), pa.int64()) for n, c in zip(names, zip(*rows))})

    names = ["key", "content", "doc_id", "text_id", "start", "length"]
    # Both passes take the same columns, so that Spark shuffles the texts once for them.
    offers = dealt.groupBy("chunk").applyInArrow(offer, "bucket bigint, chunk bigint, keys binary")
    answers = offers.groupBy("bucket").applyInArrow(match, "chunk bigint, keys binary")
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(cut, ", ".join(f"{n} bigint" for n in names))


def _repeats_in_groups(rows: DataFrame) -> DataFrame:
    """For each distinct segment, the parts ``at`` to ``end`` that also stand in a segment of an
    earlier document under the same key: (``doc_id``, ``text_id``, ``start``, ``at``, ``end``)."""

    names = ["doc_id", "text_id", "start", "at", "end"]

    def analyse(held: list[tuple]) -> pa.RecordBatch:
        docs, texts = np.array([r[1] for r in held]), [r[-1] for r in held]
        begin = np.cumsum([0, *[len(t) + 1 for t in texts]])
        # Steps up and down at the ends of every repeat; where they add up to more than
        # zero, a byte is covered. The byte after each text stays free.
        steps = np.zeros(begin[-1] + 1, dtype=np.int64)
        for length, owner, place in maximal_repeats(texts, WIDTH):
            later = docs[owner] > docs[owner].min()
            at = begin[owner[later]] + place[later]
            steps[at] += 1
            steps[at + length] -= 1
        edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
        owner = np.searchsorted(begin, edges[::2], side="right") - 1
        spans = [edges[::2] - begin[owner], edges[1::2] - begin[owner]]
        own = np.array([r[1:4] for r in held], dtype=np.int64)[owner]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*own.T, *spans)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                    yield analyse(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield analyse(held)

    ordered = rows.select("key", "doc_id", "text_id", "start", "data").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(scan, ", ".join(f"{n} bigint" for n in names))


def _repeats_by_string(rows: DataFrame) -> DataFrame:
    """The same as ``_repeats_in_groups`` for crowded keys, by grouping every string."""
    strings = rows.select("doc_id", "text_id", "start", "data", F.explode(F.sequence(F.lit(0), F.length("data") - WIDTH)).alias("at")).withColumn(
        "string", F.expr(f"substring(data, at + 1, {WIDTH})")
    )
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
    return strings.join(first, "string").where("doc_id > first").select(
        "doc_id", "text_id", "start", F.col("at").cast("bigint"), (F.col("at") + WIDTH).cast("bigint").alias("end")
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the bytes that
    are left), one row per input row.

    Texts are compared as UTF-8 bytes as they came in, so what one document loses does not
    change another's result. A null text is empty. Rows that share an id never count as
    earlier than each other. Rows with a null id are left whole and take nothing away.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    # The text's hash tells rows that share an id apart.
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.xxhash64(data).alias("text_id"), data.alias("data"))
    one = ["doc_id", "text_id"]
    long = rows.where(f"doc_id is not null and length(data) >= {WIDTH}")

    with temporary_tables(docs.sparkSession):
        spans = materialize(_repeated_spans(long), "spans", keep=True)
    return _cut(rows.join(spans, one, "left"))


def _repeated_spans(long: DataFrame) -> DataFrame:
    """``spans`` to remove per ``doc_id`` and ``text_id``, for texts that lose something."""
    one = ["doc_id", "text_id"]
    # Whole copies need no comparison: all but the first go entirely.
    digests = long.select(*one, F.md5("data").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = materialize(digests.join(first, "digest").where("doc_id > first").select(*one).distinct(), "copies")
    distinct = long.join(broadcast_if_small(copies), one, "left_anti")

    # Only what the comparison still needs outlives the segments' own tables.
    with temporary_tables(long.sparkSession):
        shared = materialize(_shared_segments(distinct), "shared-segments")
        holder = materialize(
            shared.groupBy("key", "content").agg(F.min(F.struct("doc_id", "text_id", "start", "length")).alias("at")).select("key", "content", "at.*"),
            "distinct-segments",
        )
        # Every further place of a segment, beside its first one.
        again = shared.join(holder.select("key", "content", *[F.col(c).alias(f"first_{c}") for c in (*one, "start")]), ["key", "content"]).where(
            "doc_id > first_doc_id or text_id <> first_text_id or start <> first_start"
        )
        beside = materialize(again.drop("key", "content"), "further-places", keep=True)
        counts = holder.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        differing = holder.join(counts, "key").groupBy(*one).agg(F.collect_list(F.struct("key", "start", "length", "n")).alias("pieces"))
        wanted = materialize(differing, "differing-places", keep=True)
    whole = beside.where("doc_id > first_doc_id").select(*one, "start", (F.col("start") + F.col("length")).alias("end"))
    # Further places of a segment in the document that holds it first.
    twins = beside.where("doc_id = first_doc_id").select("doc_id", "first_text_id", "first_start", "text_id", "start")

    pieces = materialize(
        distinct.join(wanted, one).select(*one, "data", F.explode("pieces").alias("p"))
        .select(*one, "p.key", "p.start", "p.n", F.expr("substring(data, cast(p.start + 1 as int), cast(p.length as int))").alias("data")),
        "differing-segments",
    )
    parts = materialize(
        _repeats_in_groups(pieces.where(f"n <= {CROWDED}")).unionByName(_repeats_by_string(pieces.where(f"n > {CROWDED}"))), "repeated-parts"
    )
    placed = lambda found: found.select(*one, (F.col("start") + F.col("at")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    named = parts.withColumnsRenamed({"text_id": "first_text_id", "start": "first_start"})
    spans = (
        whole.withColumnRenamed("start", "begin")
        .unionByName(placed(parts)).unionByName(placed(named.join(twins, ["doc_id", "first_text_id", "first_start"])))
        .groupBy(*one).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    )
    # A copy loses its whole text as one span.
    everything = copies.select(*one, F.array(F.struct(F.lit(0).cast("bigint").alias("begin"), F.lit(None).cast("bigint").alias("end"))).alias("spans"))
    return spans.unionByName(everything)


def _cut(rows: DataFrame) -> DataFrame:
    """Take the ``spans`` out of ``data``; a span without an end goes to the end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, data, spans in zip(*(c.to_pylist() for c in batch.columns)):
                merged: list[list[int]] = []
                for begin, end in ((s["begin"], s["end"] or len(data)) for s in spans or []):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                edges = [0, *[x for m in merged for x in m], len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc, len(data), len(data) - len(left), len(merged), left))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    return rows.select("doc_id", "data", "spans").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
