"""Credentials in texts.

Three fixed formats are always reported: assignments to a password-like name, cloud access
keys, and long hexadecimal strings. A pair of character models adds further tokens that
read like random strings rather than like words or identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from brewvault.llm.markov import RandomnessModel, train
from brewvault.llm.text_map import with_text_results

BASE = ("assign", "access", "hex")
KINDS = (*BASE, "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# The least length stands in the pattern: a shorter run holds no longer one.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# What the models judge: long tokens of key characters that mix letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_-]{7,}")

# Texts expected in the labelled samples, and the score from which a token counts as random.
SAMPLE_TEXTS = 5_000
MIN_SCORE = 0.5

SPANS = ArrayType(StructType().add("start", "long").add("end", "long").add("kind", "string").add("text", "string"))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the fixed formats by start, then in the order of ``BASE``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(start, end, BASE[rank]) for start, rank, end in sorted(found)]


def all_spans(text: str, model: RandomnessModel) -> list[tuple[int, int, str]]:
    """Base spans, and the random tokens that overlap none of them."""
    base = base_spans(text)
    rest = redact(text, base, None)
    extra = [(m.start(), m.end(), "random") for m in CANDIDATE.finditer(rest) if model.score(m[0]) >= MIN_SCORE]
    return sorted(base + extra, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_sample(docs: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> tuple[list[str], list[str]]:
    """(random strings, ordinary identifiers) from a random sample of about ``texts`` texts.

    The values of confirmed credential formats are the random strings; identifiers outside
    every such span are the ordinary ones.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, labels = [], []
            for value in batch.column(0).to_pylist():
                spans = base_spans(value)
                secrets = {m[2] for m in ASSIGN.finditer(value) if len(m[2]) >= 12}
                secrets |= {value[s:e] for s, e, kind in spans if kind != "assign"}
                plain = set(IDENTIFIER.findall(redact(value, spans, None)))
                tokens += [*secrets, *plain]
                labels += [True] * len(secrets) + [False] * len(plain)
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(labels, pa.bool_())], ["token", "random"])

    # Each task draws its own share, so no texts move between machines.
    share = min(1.0, texts / max(1, docs.count()))
    chosen = docs.select(F.col(text).alias("t")).sample(share, seed=7).where("length(t) > 0")
    rows = chosen.mapInArrow(split, "token string, random boolean").distinct().orderBy(F.xxhash64("token")).limit(20 * texts).collect()
    return [r.token for r in rows if r.random], [r.token for r in rows if not r.random]


def find_secrets(docs: DataFrame, model: RandomnessModel, text: str = "text") -> DataFrame:
    """Add ``secrets`` (spans with code-point positions, end exclusive, and their text) and
    ``redacted`` (the text with every span replaced by ``[secret]``).

    A null or empty text has no spans and stays as it is.
    """

    def scan(batches: Iterator[list[str | None]]) -> Iterator[list[pa.Array]]:
        for texts in batches:
            spans, clean = [], []
            for value in texts:
                found = all_spans(value, model) if value else []
                spans.append([{"start": s, "end": e, "kind": k, "text": value[s:e]} for s, e, k in found])
                clean.append(redact(value, found) if found else value)
            kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("text", pa.string())])
            yield [pa.array(spans, pa.list_(kind)), pa.array(clean, pa.string())]

    return with_text_results(docs, text, [StructField("secrets", SPANS), StructField("redacted", StringType())], scan)


def redact(text: str, spans: list[tuple[int, int, str]], mark: str | None = "[secret]") -> str:
    """``text`` with each run of overlapping spans replaced by ``mark``, or by as many
    spaces as it has characters if ``mark`` is None."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out.append(text[at:start])
            if mark is not None:
                out.append(mark)
        if mark is None:
            out.append(" " * (end - max(start, at)))
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_model(docs: DataFrame, text: str = "text") -> RandomnessModel:
    """The character models trained on a labelled sample of ``docs``."""
    return train(*labelled_sample(docs, text))
