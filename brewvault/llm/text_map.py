"""Adding columns that Python computes from whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def with_text_results(
    docs: DataFrame, text: str, results: list[StructField], compute: Callable[[Iterator[list[str | None]]], Iterator[list[pa.Array]]]
) -> DataFrame:
    """Add the columns ``results``, replacing those of the same names.

    ``compute`` gets an iterator over the texts of each batch and yields one array per result
    and batch. The other columns travel in one struct, so their names may hold any character.
    """
    docs = docs.drop(*[r.name for r in results])
    others = [c for c in docs.columns if c != text]
    row = F.struct(F.lit(0).alias("_bv_0"), *[F.col(f"`{c}`") for c in others])
    packed = docs.select(row.alias("_bv_row"), F.col(f"`{text}`").alias("_bv_text"))
    names = ["_bv_row", "_bv_text", *[f"_bv_result_{i}" for i in range(len(results))]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def texts() -> Iterator[list[str | None]]:
            for batch in batches:
                waiting.append(batch)
                yield batch.column(1).to_pylist()

        for made in compute(texts()):
            yield pa.RecordBatch.from_arrays([*waiting.pop().columns, *made], names)

    schema = StructType([*packed.schema.fields, *[StructField(n, r.dataType) for n, r in zip(names[2:], results)]])
    mapped = packed.mapInArrow(run, schema)
    return mapped.select(
        *[(F.col("_bv_text") if c == text else F.col("_bv_row").getField(c)).alias(c) for c in docs.columns],
        *[F.col(n).alias(r.name) for n, r in zip(names[2:], results)],
    )
