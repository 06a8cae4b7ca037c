"""Near-duplicate documents by b-bit MinHash.

Two documents are linked if the sets of their five-word shingles have a Jaccard similarity
of at least 75 %. Band keys over minimum hashes propose pairs, the packed low bits of the
minima give a similarity estimate by bit counts, and pairs that pass are confirmed on the
full sets.

Groups of copies never expand into all their pairs. Documents with equal shingle sets
become one node. Within a band bucket every node is first compared with one centre only;
the components found that way leave few buckets with more than one component. There, only
nodes of different components that share rare shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from brewvault.llm.components import connected_components
from brewvault.llm.shingles import mix, shingle_hashes, word_hashes
from brewvault.session import materialize

# Similarity in hundredths. With 50 bands of 5 minima, a pair at this similarity shares no
# band in about one case in a million.
SIMILARITY = 75
BANDS, ROWS = 50, 5
HASHES = BANDS * ROWS
# Each minimum keeps two bits, so unequal minima agree in a quarter of the cases.
CHANCE = 0.25
# Estimates scatter by 0.033 at the linking similarity; pairs this far below it go on.
ESTIMATE = 0.60
PLANES = 8  # two bits of up to 256 minima in 64-bit words

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set of 64-bit shingle hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, np.uint32(0xFFFFFFFF))
    step = 4096  # shingles at a time, so that long texts need no large matrix
    for at in range(0, len(x), step):
        part = x[at : at + step]
        for i in range(HASHES) if len(part) > 512 else ():
            low[i] = min(low[i], ((part ^ _MASKS[i]) * _FACTORS[i]).min())
        if len(part) <= 512:
            low = np.minimum(low, ((part ^ _MASKS[:, None]) * _FACTORS[:, None]).min(axis=1))
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    bands = low.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key + bands[:, i])
    return key.view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima: first all lower bits, then all upper ones."""
    bits = np.zeros((2, PLANES * 32), dtype=np.uint8)
    mixed = low ^ (low >> np.uint32(16))
    bits[0, :HASHES], bits[1, :HASHES] = mixed & 1, (mixed >> np.uint32(1)) & 1
    return np.packbits(bits).view(np.int64)


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures, corrected for chance agreement."""
    half = PLANES // 2
    differs = lambda i: F.col(a)[i].bitwiseXOR(F.col(b)[i])
    unequal = reduce(lambda x, y: x + y, [F.bit_count(differs(i).bitwiseOR(differs(i + half))) for i in range(half)])
    return (1 - unequal / HASHES - CHANCE) / (1 - CHANCE)


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (128-bit hash of the shingle set), ``bands`` and
    ``bits``. A text without words has an empty set and null for the last three."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands, bits = [], [], [], []
            for value in batch.column(1):
                found = np.unique(shingle_hashes(word_hashes(value.as_py())))
                low = minima(found) if len(found) else None
                sizes.append(len(found))
                sets.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(None if low is None else band_keys(low))
                bits.append(None if low is None else packed_bits(low))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, longs), pa.array(bits, longs)],
                ["doc_id", "n_shingles", "set_id", "bands", "bits"],
            )

    rows = docs.select(F.col(key).cast("bigint"), F.col(text))
    return rows.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, bits array<bigint>")


def _shingle_sets(nodes: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The full shingle sets of ``nodes`` (column ``node``), as packed 64-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(shingle_hashes(word_hashes(t.as_py()))).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    texts = docs.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")).join(nodes, "node", "left_semi")
    return materialize(texts.mapInArrow(sets, "node bigint, shingles binary"), "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the similarity."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= SIMILARITY * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a bigint, b bigint")
    )


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of ``nodes`` (``node``, ``label``) with different labels that can
    still be similar enough, judged by their rarest common shingle.

    With the shingles of every set in one order, rare ones first, all that two sets share
    lies at or behind their first common shingle. A pair is ruled out if too few shingles
    follow it in either set. Edited copies of one text share its frequent shingles, which
    come last, so they do not meet unless they share edits too. No similar pair is lost.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, label, packed in zip(*batch.columns):
                found = np.frombuffer(packed.as_buffer(), np.int64)
                for at in range(0, len(found), 1 << 16):
                    part = found[at : at + (1 << 16)]
                    same = [pa.array(np.full(len(part), v, np.int64)) for v in (node.as_py(), label.as_py(), len(found))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(part)], ["node", "label", "n", "shingle"])

    single = sets.dropDuplicates(["node", "shingles"])
    rows = nodes.join(single, "node").select("node", "label", "shingles").mapInArrow(unpack, "node bigint, label bigint, n bigint, shingle bigint")
    rows = materialize(rows, "open-shingles")
    held = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("held", "shingle")) - 1
    # A partner has at least SIMILARITY % of the set's size and shares as much of it.
    leading = rows.join(held, "shingle").withColumn("left", F.col("n") - place).where(f"held > 1 and left * 100 >= {SIMILARITY} * n")
    leading = materialize(leading.select("shingle", "node", "label", "n", "left"), "leading-shingles")
    side = lambda x: leading.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "left")])
    return (
        side("a").join(side("b"), "shingle").where("node_a < node_b and label_a <> label_b")
        .where(f"least(left_a, left_b) * {100 + SIMILARITY} >= {SIMILARITY} * (n_a + n_b)")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether the row stands for its component), one row per input row.

    Shingles take words with A to Z in lower case; a text of one to four words is one
    shingle. A null text, or one without words, is linked with nothing. Rows that share an
    id count as one document that has the links of each. A row with a null id takes part
    through equal sets only: it is kept if no row with an id has the same set.
    """
    signed = materialize(signatures(docs, key, text), "signatures")
    nodes = (
        signed.where("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .where("node is not null")
    )
    nodes = materialize(nodes, "distinct-sets")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(banded.join(sizes, "band"), "shared-bands")

    # The centre of a bucket is the node that meets most others over all its bands: of an
    # original and its edited copies, the original.
    weight = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    centre = shared.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", (-F.col("node")).alias("low"))).alias("top"))
    stars = (
        shared.join(centre, "band").select(F.col("node").alias("a"), (-F.col("top.low")).alias("b")).where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    bits = lambda name: nodes.select(F.col("node").alias(name), F.col("bits").alias(f"bits_{name}"))
    alike = lambda pairs: pairs.join(bits("a"), "a").join(bits("b"), "b").where(estimate("bits_a", "bits_b") >= ESTIMATE).select("a", "b")
    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    likely = materialize(alike(stars), "candidate-pairs")
    links = materialize(_confirmed(likely, _shingle_sets(ends(likely), docs, key, text)), "star-links")
    labels = connected_components(links)

    # What is left: nodes of different components in one bucket.
    labelled = shared.join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("label"))
    mixed = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    open_nodes = materialize(labelled.join(mixed, "band", "left_semi").select("node", "label").distinct(), "open-nodes")
    sets = _shingle_sets(open_nodes, docs, key, text)
    # Less the pairs that the first comparison has already judged.
    rest = alike(_sharing_rare_shingles(open_nodes, sets)).join(likely, ["a", "b"], "left_anti")
    labels = connected_components(links.unionByName(_confirmed(rest, sets)))

    component = nodes.select("set_id", "node").join(labels, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
