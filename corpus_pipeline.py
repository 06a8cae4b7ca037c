"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns documents with
the same columns; the last returns the packed pieces. ``run`` writes every stage's result
to the shared checkpoint folder and reads it back, so a lost machine costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.llm.decontaminate import without_test_items
from brewvault.llm.near_duplicates import near_duplicates
from brewvault.llm.quality_rules import learn_quality_rules, with_verdict
from brewvault.llm.queries import pack_documents
from brewvault.llm.secret_scan import find_secrets, secret_model
from brewvault.llm.text_stats import with_text_stats
from brewvault.session import materialize, temporary_tables
from brewvault.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Null and empty texts are rejected."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    with temporary_tables(spark):
        # Labels meet the statistics, not the texts.
        stats = materialize(with_text_stats(docs.select("doc_id", "text")).drop("text"), "text-statistics")
        rules = learn_quality_rules(stats, labels)
    # The row travels whole in one column, whatever its other columns are called.
    whole = docs.select(F.struct("*").alias("_bv_document"), "text")
    return with_verdict(with_text_stats(whole), rules).where("kept").select("_bv_document.*")


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents without an id, or with one that different texts share, are told apart by their
    texts and come after all others. Of rows that repeat both id and text, one stays.
    """
    own_id, text_hash = F.col("doc_id").cast("bigint"), F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.groupBy(own_id.alias("_bv_shared")).agg(F.min(text_hash).alias("low"), F.max(text_hash).alias("high"))
    shared = materialize(texts.where("_bv_shared is not null and low <> high").select("_bv_shared"), "shared-ids")
    by_text = F.lit(1 << 62) + F.shiftrightunsigned(text_hash, 2)
    keyed = docs.join(shared, own_id == F.col("_bv_shared"), "left").withColumn(
        "_bv_id", F.when(F.col("_bv_shared").isNull() & own_id.isNotNull(), own_id).otherwise(by_text)
    )
    with temporary_tables(spark):
        found = near_duplicates(keyed, key="_bv_id").groupBy(F.col("doc_id").alias("_bv_id"))
        fate = found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
        # Few ids go or repeat, so the texts are matched with these rather than with all others.
        fate = materialize(fate, "dropped-and-repeated-ids", keep=True)
    single = keyed.join(fate.select("_bv_id"), "_bv_id", "left_anti")
    repeated = keyed.join(fate.where("kept").select("_bv_id"), "_bv_id", "left_semi").dropDuplicates(["_bv_id", "text"])
    return single.unionByName(repeated).select([F.col(f"`{c}`") for c in docs.columns])


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    return without_test_items(docs, read_table(spark, sf_dir, "benchmark"))


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays. ``n_chars`` follows the text."""
    whole = docs.select(F.struct("*").alias("_bv_document"), "text")
    document = F.col("_bv_document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        changed = F.size("secrets") > 0
        length = F.when(changed, F.length("redacted")).otherwise(F.col("_bv_document.n_chars"))
        document = document.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return find_secrets(whole, secret_model(docs)).select(document.alias("_bv_document")).select("_bv_document.*")


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and place their pieces in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("benchmark_decontamination", benchmark_stage),
    ("secret_redaction", secret_stage),
    ("sequence_packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
