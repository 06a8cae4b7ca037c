"""Archives of tokenized documents in ascending key order.

An archive is a Parquet dataset of segments. A segment holds whole documents: their keys
and lengths, a frequency table, and the entropy-coded token ids. Spark's writer commits
each task's segments at once, and any store that Spark writes to can hold an archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.llm import rans
from brewvault.llm.offsets import range_starts
from brewvault.llm.tokens import encode

# A segment closes with the document that reaches this many tokens.
SEGMENT = 1 << 21
# Texts tokenized in one call.
BATCH = 256

SCHEMA = pa.schema([
    ("part", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("table", pa.binary()), ("data", pa.binary()),
])
SEGMENTS = (
    "part int, first_token bigint, tokens bigint, keys array<bigint>, lengths array<bigint>, `table` binary, data binary"
)


def write_token_archive(docs: DataFrame, tokenizer: str, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write an archive to the new folder ``path``.

    ``tokenizer`` is the tokenizer file's content. Documents are stored by ascending key,
    null keys first; rows with equal keys are all stored, in input order. A null text is
    an empty document, which holds the end id alone.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            table = rans.frequency_table(tokens)
            row = [part, first, size, keys, [len(h) for h in held], table.to_bytes(), rans.encode(tokens, table)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SCHEMA)], schema=SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                piece = batch.slice(at, BATCH)
                for k, ids in zip(piece.column(0).to_pylist(), encode(tokenizer, piece.column(1).to_pylist())):
                    keys.append(k)
                    held.append(ids)
                    size += len(ids)
                    if size >= SEGMENT:
                        yield close()
                        first, keys, held, size = first + size, [], [], 0
        if held:
            yield close()

    (
        docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange("key", "tie")
        .sortWithinPartitions("key", "tie")
        .select("key", "text")
        .mapInArrow(segments, SEGMENTS)
        .write.mode("errorifexists")
        .parquet(path)
    )


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``key``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, _, keys, lengths, table, data = (c[row] for c in batch.columns)
                tokens = rans.decode(data.as_py(), rans.Table.from_bytes(table.as_py()))
                lengths = np.asarray(lengths.values)
                ends = np.cumsum(lengths)
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(ends),
                    [None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64) * 4), pa.py_buffer(tokens)],
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), keys.values, pa.array(first.as_py() + ends - lengths),
                     pa.array(lengths), ids.cast(pa.binary())],
                    ["part", "key", "start", "n_tokens", "ids"],
                )

    stored = spark.read.schema(SEGMENTS).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    starts = range_starts(totals, "part", {"tokens": "before"})
    docs = stored.mapInArrow(documents, "part int, key bigint, start bigint, n_tokens bigint, ids binary")
    # One row per written part: as many as the archive has files.
    return docs.join(F.broadcast(starts), "part").select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
