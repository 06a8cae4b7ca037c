"""Durable, replay-safe storage of per-batch outputs of a streaming job."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brewvault.session import checkpoint_root


# Layout version of the stored batch outputs; a change of layout starts fresh state.
STATE_VERSION = 4


def stream_base(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one source: progress and outputs live here, so a
    restart over the same source resumes where it stopped."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/brewvault-streams-v{STATE_VERSION}/{job}-{tag}"


class BatchLog:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.base).getFileSystem(spark._jsc.hadoopConfiguration())

    def write(self, part: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        path = f"{self.base}/{part}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    def paths(self, part: str, before: int | None = None) -> list[str]:
        """One committed attempt per batch (ids below ``before`` when given)."""
        root = self._Path(f"{self.base}/{part}")
        if not self._fs.exists(root):
            return []
        out = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if not name.startswith("batch_id="):
                continue
            bid = int(name.split("=", 1)[1])
            if before is not None and bid >= before:
                continue
            attempts = sorted(
                a.getPath().toString() for a in self._fs.listStatus(st.getPath())
                if a.getPath().getName().startswith("attempt=")
                and self._fs.exists(self._Path(a.getPath(), "_SUCCESS"))
            )
            if attempts:
                out.append(attempts[0])
        return sorted(out)

    def read(self, part: str, schema: StructType | str, before: int | None = None) -> DataFrame:
        paths = self.paths(part, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # The batch and attempt folders are read as partition columns under one base,
        # together with any partitioning of the outputs themselves.
        return self.spark.read.schema(schema).option("basePath", f"{self.base}/{part}").parquet(*paths)
