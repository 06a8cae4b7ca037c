"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewvault.llm.decontaminate import find_test_items
from brewvault.llm.filter_audit import audit_filters, check_texts
from brewvault.llm.near_duplicates import near_duplicates
from brewvault.llm.packing import pack, token_pieces
from brewvault.llm.pii import BASE as PII_BASE
from brewvault.llm.pii import find_personal_data
from brewvault.llm.quality_rules import learn_quality_rules, with_verdict
from brewvault.llm.repeated_passages import remove_repeated_passages
from brewvault.llm.secret_scan import BASE as SECRET_BASE
from brewvault.llm.secret_scan import find_secrets, secret_model
from brewvault.llm.shards import balanced_shards
from brewvault.llm.text_stats import COUNTS, with_text_stats
from brewvault.llm.token_archive import read_token_archive, write_token_archive
from brewvault.llm.token_alignment import align_tokens, piece_model_path
from brewvault.llm.tokens import read_tokenizer, tokenizer_path
from brewvault.llm.toxicity import is_toxic, train_toxicity, with_toxicity
from brewvault.session import materialize, scratch_path
from brewvault.sources.tables import read_table

SHARDS = 24


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def _span_columns(spans: str, base: tuple[str, ...]) -> list[Column]:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    fixed = F.filter(spans, lambda s: s["kind"].isin(*base))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [
        *map(count, base),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col(spans)).alias("spans"),
    ]


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(documents(spark, root)).select("doc_id", *_span_columns("pii", PII_BASE))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    docs = documents(spark, root)
    return find_secrets(docs, secret_model(docs)).select("doc_id", *_span_columns("secrets", SECRET_BASE))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    stats = materialize(with_text_stats(documents(spark, root)).drop("text"), "text-statistics")
    rules = learn_quality_rules(stats, read_table(spark, root, "labels"))
    return with_verdict(stats, rules).select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, written to an archive and read back."""
    path = scratch_path(spark, "token-archive")
    write_token_archive(documents(spark, root), read_tokenizer(tokenizer_path()), path)
    return read_token_archive(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in ``SHARDS`` contiguous shards of nearly equal size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = documents(spark, root).select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(sized, "size", [F.col("doc_id")], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every piece's place in training sequences, with a checksum of its token ids."""
    pieces = token_pieces(docs, read_tokenizer(tokenizer_path()))
    return pack(pieces.select(F.col("key").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(documents(spark, root))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_test_items(documents(spark, root), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses because an earlier one already has it."""
    return remove_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes in every language, under every order of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return audit_filters(check_texts(docs, read_table(spark, root, "labels")), "ABCDE")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of them."""
    docs = documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), is_toxic(F.col("toxicity")).alias("predicted")
    )


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document."""
    return align_tokens(documents(spark, root), read_tokenizer(tokenizer_path()), Path(piece_model_path()).read_bytes())
