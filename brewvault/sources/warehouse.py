"""A versioned Parquet warehouse with all-or-nothing refresh, and the run audit log.

Each write goes to a fresh version folder ``<root>/<table>/v-<run>``; nothing is
visible until :meth:`Warehouse.commit` creates the next numbered manifest file, which
names the current version of every table. Creating one small file is atomic on the
Hadoop file systems (create fails if the file exists), so a failed or concurrent run
leaves the previous contents of every table in place, and several tables can be
replaced together. Where a table format with its own commit log (Delta Lake, Iceberg)
is available, it can take this role.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MANIFEST_DIR = "_manifest"

# Types that a column may have besides its own, because every value fits.
_WIDER = {"int": {"bigint", "double"}, "smallint": {"int", "bigint", "double"}, "tinyint": {"smallint", "int", "bigint", "double"}, "float": {"double"}}


class ColumnMismatch(ValueError):
    """Rows do not fit the columns that a warehouse table was declared with."""


def fit_columns(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """``df`` with the columns of ``declared`` in their order and types.

    A missing column is null. An unknown column, or one whose values might not fit the
    declared type, raises ``ColumnMismatch``.
    """
    types = dict(df.dtypes)
    unknown = [c for c in df.columns if c not in declared.names]
    if unknown:
        raise ColumnMismatch(f"table {table!r} has no column {', '.join(map(repr, unknown))}")
    wrong = [
        f"{f.name} is {types[f.name]}, not {f.dataType.simpleString()}"
        for f in declared.fields
        if f.name in types and types[f.name] != (own := f.dataType.simpleString()) and own not in _WIDER.get(types[f.name], ())
    ]
    if wrong:
        raise ColumnMismatch(f"table {table!r}: {'; '.join(wrong)}")
    return df.select(*[(F.col(f"`{f.name}`") if f.name in types else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared.fields])


def warehouse_root(spark: SparkSession, namespace: str) -> str:
    """The folder of one warehouse namespace under the session's warehouse folder."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/brewvault/{namespace}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self._pending: dict[str, str] = {}
        self._declared: dict[str, StructType] = {}
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # manifest -----------------------------------------------------------------
    def _manifest_numbers(self) -> list[int]:
        d = self._Path(f"{self.root}/{_MANIFEST_DIR}")
        if not self._fs.exists(d):
            return []
        out = []
        for st in self._fs.listStatus(d):
            name = st.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def manifest(self) -> dict[str, str]:
        """Current version folder of each committed table."""
        return self._read_manifest().get("tables", {})

    def columns(self, name: str) -> StructType | None:
        """The columns that a committed table was declared with, if any."""
        declared = self._read_manifest().get("columns", {}).get(name)
        return None if declared is None else StructType.fromJson(declared)

    def _read_manifest(self) -> dict:
        nums = self._manifest_numbers()
        if not nums:
            return {}
        stream = self._fs.open(self._Path(f"{self.root}/{_MANIFEST_DIR}/{nums[-1]:09d}.json"))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(text))

    # writes -------------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None, columns: StructType | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of table ``name``.

        ``columns`` declares the table's columns on its first write. From then on every write
        must fit them, see :func:`fit_columns`; one that does not leaves the table as it was.
        A table written without them takes any columns.
        """
        columns = self.columns(name) or columns
        if columns is not None:
            df = fit_columns(df, columns, name)
            self._declared[name] = columns
        path = f"{self.root}/{name}/v-{self.run_id}"
        if partition_by:
            # Group each partition's rows into few files; adaptive execution splits a
            # partition that holds an outsized share of the rows.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._pending[name] = path
        return path

    def commit(self) -> None:
        """Make every staged table visible at once."""
        if not self._pending:
            return
        current = self._read_manifest()
        tables = current.get("tables", {}) | self._pending
        columns = current.get("columns", {}) | {n: c.jsonValue() for n, c in self._declared.items()}
        nums = self._manifest_numbers()
        nxt = (nums[-1] + 1) if nums else 1
        target = self._Path(f"{self.root}/{_MANIFEST_DIR}/{nxt:09d}.json")
        body = json.dumps({"run_id": self.run_id, "tables": tables, "columns": columns}, sort_keys=True)
        out = self._fs.create(target, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        self._pending.clear()
        self._declared.clear()

    def abort(self) -> None:
        """Forget staged tables; the folders written by this run are removed."""
        for path in self._pending.values():
            self._fs.delete(self._Path(path), True)
        self._pending.clear()
        self._declared.clear()

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Stage every table in order, then commit them together; on any failure the
        staged versions are dropped and the previous contents stay current."""
        try:
            for name, df in tables.items():
                self.stage(name, df)
            self.commit()
        except Exception:
            self.abort()
            raise

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the committed tables, each visible under its name."""
        for name in self.manifest():
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def table(self, name: str) -> DataFrame:
        m = self.manifest()
        if name not in m:
            raise KeyError(f"table {name!r} has not been written under {self.root}")
        return self.spark.read.parquet(m[name])


# audit ------------------------------------------------------------------------

AUDIT_SCHEMA = (
    "run_id string, stage string, status string, exec_seconds double, logged_at timestamp, "
    "output_file string, rows bigint, cols int, message string, details string"
)


def audit_path(root: str) -> str:
    return f"{root.rstrip('/')}/_audit"


def record_run(spark: SparkSession, root: str, record: dict) -> None:
    """Append one run record to the audit log of a warehouse namespace."""
    row = {
        "run_id": record.get("run_id", uuid.uuid4().hex),
        "stage": record["stage"],
        "status": record.get("status"),
        "exec_seconds": float(record.get("exec_seconds", 0.0)),
        "logged_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "output_file": record.get("output_file"),
        "rows": record.get("rows"),
        "cols": record.get("cols"),
        "message": record.get("message"),
        "details": json.dumps(record.get("details", {}), sort_keys=True, default=str),
    }
    spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").json(audit_path(root))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).json(audit_path(root))


@contextmanager
def audited(spark: SparkSession, root: str, stage: str, **fields):
    """Time a stage and record it as 'success' or, with its error, 'failed'.

    The body may fill ``info`` (rows, cols, output_file, details) for the record.
    """
    info: dict = dict(fields)
    start = time.monotonic()
    try:
        yield info
    except Exception as exc:
        record_run(spark, root, {**info, "stage": stage, "status": "failed",
                                 "exec_seconds": time.monotonic() - start, "message": str(exc)})
        raise
    record_run(spark, root, {**info, "stage": stage, "status": "success",
                             "exec_seconds": time.monotonic() - start})


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
