"""Web archives: reading the older ARC format, writing and reading WARC.

Archives are read as a stream of lines in file order and put together again by the
lengths that their records declare, so a task never holds more than a batch of lines and
one record. That needs whole files per task: keep archives gzip-compressed, as usual. An
uncompressed archive that Spark has split raises an error.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.session import broadcast_if_small

END = "\r\n\r\n"
# Fields of a record's header line by version of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORDS = (
    "record_id string, type string, url string, ip string, date string, content_type string, http_head binary, "
    "payload binary, payload_bytes bigint, payload_digest string, refers_to string, complete boolean"
)
_NAMES = [f.split()[0] for f in RECORDS.split(", ")]
_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
_SCHEMA = pa.schema([(f.split()[0], _TYPES[f.split()[1]]) for f in RECORDS.split(", ")])

# A head: the record's fields, where its body begins, and the body's declared length.
Head = tuple[dict, int, int]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(body: bytes) -> tuple[bytes | None, bytes]:
    """(HTTP head with its empty line, payload); no head if the body is no HTTP response."""
    if not body.startswith(b"HTTP/"):
        return None, body
    end = re.search(rb"\r?\n\r?\n", body)
    return (body[: end.end()], body[end.end() :]) if end else (body, b"")


class ArcHeads:
    """Heads of the records of one ARC file; its first record names the version."""

    def __init__(self) -> None:
        self.version = 1

    def __call__(self, data: bytearray, at: int) -> Head | None:
        end = data.find(b"\n", at)
        if end < 0:
            return None
        line = bytes(data[at:end]).rstrip(b"\r").decode("utf-8", "replace")
        first = line.startswith("filedesc://")
        names = ARC_FIELDS[1 if first else self.version]
        # Fields count from the right, since old addresses may hold spaces.
        values = line.rsplit(" ", len(names) - 1)
        if len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"not a header line of ARC version {self.version}: {line[:200]!r}")
        fields = dict(zip(names, values))
        if first:
            version_line = bytes(data[end + 1 : end + 3])
            if len(version_line) < 2:
                return None
            self.version = 2 if version_line[:1] == b"2" else 1
        return fields | {"type": "warcinfo" if first else "response"}, end + 1, int(fields["length"])


class WarcHeads:
    """Heads of the records of one WARC file."""

    NAMES = {
        "warc-record-id": "record_id", "warc-type": "type", "warc-target-uri": "url", "warc-ip-address": "ip", "warc-date": "date",
        "content-type": "content_type", "warc-refers-to": "refers_to", "warc-payload-digest": "payload_digest",
    }

    def __call__(self, data: bytearray, at: int) -> Head | None:
        end = data.find(END.encode(), at)
        if end < 0:
            return None
        first, *lines = bytes(data[at:end]).decode("utf-8", "replace").split("\r\n")
        if not first.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {first[:200]!r}")
        raw = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        fields = {name: raw[k] for k, name in self.NAMES.items() if k in raw}
        fields["payload_digest"] = fields.get("payload_digest", "").removeprefix("sha1:") or None
        return fields, end + len(END), int(raw["content-length"])


def _records(spark: SparkSession, path: str, heads: Callable[[], Callable], finish: Callable[[dict, bytes, int, int], dict]) -> DataFrame:
    """Rows of ``RECORDS`` from all archives under ``path``."""

    def whole(data: bytearray, head: Callable, last: bool) -> Iterator[tuple[dict, bytes, bool]]:
        at = 0
        while True:
            while at < len(data) and data[at] in b"\r\n":
                at += 1
            found = head(data, at) if at < len(data) else None
            if not found or (found[1] + found[2] > len(data) and not last):
                break
            fields, begin, length = found
            yield fields, bytes(data[begin : begin + length]), begin + length <= len(data)
            at = min(len(data), begin + length)
        del data[:at]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, data, head = None, 0, bytearray(), heads()

        def rows(last: bool) -> Iterator[dict]:
            nonlocal position
            for fields, body, complete in whole(data, head, last):
                yield finish(fields, body, current, position) | {"complete": complete}
                position += 1

        for batch in batches:
            files, blocks, lines = (c.to_pylist() for c in batch.columns)
            if any(blocks):
                raise ValueError("an uncompressed archive was split between tasks; compress archives with gzip")
            out = []
            for file, group in groupby(zip(files, lines), itemgetter(0)):
                if file != current:
                    out += rows(last=True)
                    current, position, head = file, 0, heads()
                    data.clear()
                data += b"".join(line + b"\n" for _, line in group)
                out += rows(last=False)
            yield from _batches(out)
        yield from _batches(list(rows(last=True)))

    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line")
    ).mapInArrow(read, RECORDS)


def _batches(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 500):
        yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in _NAMES} for r in rows[at : at + 500]], _SCHEMA)


def _iso(date: str) -> str:
    """A 14-digit date as in WARC; missing parts take their first value."""
    d = date + "19700101000000"[len(date) :] if date.isdigit() and len(date) < 14 else date
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z" if re.fullmatch("[0-9]{14}", d) else "1970-01-01T00:00:00Z"


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of ARC files (versions 1 and 2) with the identifiers, dates, types and
    payload digests that their WARC form has.

    A record's identifier depends on its file and place only, so it is the same in every
    run. The file's own description becomes a ``warcinfo`` record; a body that is no HTTP
    response becomes a ``resource``. A last record cut short has ``complete`` false.
    Without ``payloads`` that column stays null.
    """

    def finish(fields: dict, body: bytes, file: int, position: int) -> dict:
        http, payload = (None, body) if fields["type"] == "warcinfo" else split_http(body)
        if http is None and fields["type"] == "response":
            fields["type"] = "resource"
        return fields | {
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}/{position}').urn}>",
            "date": _iso(fields["date"]), "http_head": http, "payload": payload if payloads else None,
            "payload_bytes": len(payload), "payload_digest": _digest(payload),
        }

    return _records(spark, path, ArcHeads, finish)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files. A payload that does not match its declared digest raises
    ValueError. A revisit has no payload of its own: its size is null here."""

    def finish(fields: dict, body: bytes, file: int, position: int) -> dict:
        http, payload = split_http(body)
        if fields["type"] == "revisit":
            return fields | {"http_head": http}
        found = _digest(payload)
        if fields["payload_digest"] not in (None, found):
            raise ValueError(f"the payload of {fields.get('record_id')} does not match its digest")
        return fields | {"http_head": http, "payload": payload, "payload_bytes": len(payload), "payload_digest": found}

    return _records(spark, path, WarcHeads, finish)


def convert_arc(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Convert ARC files under ``source`` to WARC files in the new folder ``target``.

    Of responses with equal payloads, the first by ``order`` (an expression over the record
    columns; by default date, then address) is stored; the others become revisits that
    refer to it. Every record is kept.
    """
    order = F.struct("date", "url") if order is None else order
    first = (
        read_arc(spark, source, payloads=False)
        .where("type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min(F.struct(order.alias("order"), F.col("record_id").alias("id"))).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("digest"), F.col("first.id").alias("original"))
    )
    records = read_arc(spark, source)
    again = (F.col("type") == "response") & (F.col("record_id") != F.col("original"))
    joined = records.join(broadcast_if_small(first), F.col("payload_digest") == F.col("digest"), "left").withColumn(
        "again", F.coalesce(again, F.lit(False))
    )
    body = F.concat(
        F.coalesce("http_head", F.lit(b"")), F.when(F.col("again"), F.lit(b"")).otherwise(F.col("payload"))
    )
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise(F.col("type")),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))), line("WARC-IP-Address", F.col("ip")),
        line("Content-Type", F.when(F.col("http_head").isNotNull(), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("again"), F.concat(
            line("WARC-Refers-To", F.col("original")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Length", F.length("body").cast("string")), F.lit(END),
    )
    # Each record ends with the two empty lines that the text writer puts between values.
    (
        joined.withColumn("body", body)
        .select(F.concat(head.cast("binary"), "body").cast("string").alias("value"))
        .write.mode("errorifexists").option("lineSep", END).option("compression", "gzip").text(target)
    )
