"""Word, line and symbol statistics of texts, with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.operators.columns import with_columns_once

SPACE = r"\x20\x09-\x0D"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "distinct_share", "upper_share", "mark_share", "mean_word")


def _count_of(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that belong to a class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _covered(sorted_windows: Column, width: int) -> Column:
    """Words covered by the windows whose hash stands twice or more in a sorted list of
    (hash, position)."""
    s = sorted_windows

    def repeated(w: Column, j: Column) -> Column:
        same = lambda k: F.coalesce(F.get(s, k)["h"] == w["h"], F.lit(False))
        return F.when(same(j + 1) | F.when(j > 0, same(j - 1)).otherwise(False), w["i"])

    at = F.array_sort(F.array_compact(F.transform(s, repeated)))
    total = F.aggregate(
        at,
        F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(width), i - acc["last"])).alias("n")),
    )
    return total["n"]


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns ``COUNTS`` (long) and ``SHARES`` (double).

    Words are runs of characters other than space and the control characters 9 to 13.
    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` counts the words inside three-word windows that stand twice or more
    in the text, the first included. Windows are compared by 64-bit hash. A null text
    counts as empty, and an empty text has zeros throughout.
    """
    docs = docs.drop(*COUNTS, *SHARES)
    keep = docs.columns
    source = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(source, F.lit(" \t\n\x0b\x0c\r"))
    staged = with_columns_once(docs, {
        "_bv_words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{SPACE}]+")),
        "_bv_lines": F.filter(F.split(source, "\n", -1), lambda l: l.rlike(f"[^{SPACE}]")),
        "_bv_chars": F.length(source),
        "n_symbols": _count_of(source, "#*$%&|<>").cast("bigint"),
        "_bv_upper": _count_of(source, r"\p{Lu}"),
        "_bv_marks": _count_of(source, "!?"),
    })
    words = F.col("_bv_words")
    windows = F.when(
        F.size(words) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    staged = with_columns_once(staged, {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
        "_bv_distinct": F.size(F.array_distinct(words)),
        "n_dup_lines": (F.size("_bv_lines") - F.size(F.array_distinct("_bv_lines"))).cast("bigint"),
        "_bv_n_lines": F.size("_bv_lines"),
        "_bv_windows": windows,
    })
    # Most texts repeat no window; only the others are sorted.
    repeats = F.size(F.array_distinct("_bv_windows")) < F.size("_bv_windows")
    staged = with_columns_once(staged, {
        "_bv_sorted": F.when(repeats, F.sort_array(F.transform("_bv_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    })
    staged = with_columns_once(staged, {"n_repeat_words": F.coalesce(_covered(F.col("_bv_sorted"), 3), F.lit(0)).cast("bigint")})

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return staged.select(
        *[F.col(f"`{c}`") for c in keep],
        *COUNTS,
        share("n_symbols", "_bv_chars").alias("symbol_share"),
        share("n_dup_lines", "_bv_n_lines").alias("dup_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("_bv_distinct", "n_words").alias("distinct_share"),
        share("_bv_upper", "_bv_chars").alias("upper_share"),
        share("_bv_marks", "_bv_chars").alias("mark_share"),
        share("word_chars", "n_words").alias("mean_word"),
    )
