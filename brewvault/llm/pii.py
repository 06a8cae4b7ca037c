"""Personal data in texts, found with Spark SQL functions only.

Patterns propose spans. Checks confirm them: Luhn for card numbers, mod 97 for
international bank account numbers, ranges for addresses. For kinds without a checksum,
words next to the span raise or lower its score, and only spans at or above the threshold
count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.operators.columns import with_columns_once

# Characters on each side of a span that are searched for context words.
CONTEXT = 48
# Spans that are not base kinds count from this score.
THRESHOLD = 0.7
# Matches folded in one go; a longer list is folded in blocks of this length.
BLOCK = 256


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that a text can hold it at all."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str = ""


# Possessive quantifiers keep the time linear and the matcher's stack flat on long texts;
# none of the patterns needs to give characters back there.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 1.0),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 1.0),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", 1.0),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 1.0),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "", 0.8),
    Kind("local_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", "", 0.4,
         r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax)\b"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.4,
         r"(?i)\b(ssn|social security|tax id|taxpayer|national id)\b"),
)
BASE = ("email", "ip", "card", "phone")
# Words that make a number more likely an order, part or version number than personal data.
AGAINST = r"(?i)\b(order|invoice|part|serial|version|isbn|sku)\b"
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,text:string,score:double>"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _mod97(account: Column) -> Column:
    """Whether an account number leaves 1 by 97 after its first four characters move to
    the end and letters become 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(add(r, c))) == 1


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(
            F.split(found, r"\."),
            lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return F.when((F.length(found) < 12), False).otherwise(
            F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
        )
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        plain = F.replace(found, F.lit(" "), F.lit(""))
        return F.length(plain).between(15, 34) & _mod97(plain)
    return F.lit(True)


def _spans(text: Column, matches: Column, gaps: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans with code-point positions, from the matches of one kind and the
    lengths of the pieces of text between them."""
    none = F.array().cast(f"array<{SPAN}>")

    def fold(begin: Column) -> Column:
        pairs = F.arrays_zip(F.slice(gaps, begin, BLOCK).alias("gap"), F.slice(matches, begin, BLOCK).alias("hit"))

        def step(acc: Column, p: Column) -> Column:
            start = acc["at"] + p["gap"]
            end = start + F.length(p["hit"])
            span = F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                end.alias("end"), p["hit"].alias("text"), F.lit(kind.score).alias("score"),
            )
            # The piece of text behind the last match has no match beside it.
            keep = p["hit"].isNotNull() & _valid(kind.name, p["hit"])
            return F.struct(end.alias("at"), F.when(keep, F.array_append(acc["out"], span)).otherwise(acc["out"]).alias("out"))

        zero = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out"))
        return F.aggregate(pairs, zero, step)

    def shift(block: Column, by: Column) -> Column:
        return F.transform(
            block["out"],
            lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by),
        )

    blocks = F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK)), fold)
    # Start of each block: the folded lengths of all blocks before it.
    starts = F.aggregate(
        blocks,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<bigint>").alias("out")),
        lambda acc, b: F.struct((acc["at"] + b["at"]).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out")),
    )["out"]
    found = F.flatten(F.zip_with(blocks, starts, shift))
    if kind.context:
        def adjust(s: Column) -> Column:
            begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
            near = F.substring(text, (begin + 1).cast("int"), (s["end"] + CONTEXT - begin).cast("int"))
            score = s["score"] + F.when(near.rlike(kind.context), 0.5).otherwise(0.0) - F.when(near.rlike(AGAINST), 0.3).otherwise(0.0)
            return s.withField("score", score)

        found = F.filter(F.transform(found, adjust), lambda s: s["score"] >= THRESHOLD)
    return F.when(F.size(matches) > 0, found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: the confirmed spans of each text as an array of (start, rank, kind, end,
    text, score), by start, then in the order of ``KINDS``.

    Positions count code points from 0, and ``end`` is exclusive. Spans of one kind never
    overlap; spans of different kinds may. A null or empty text has an empty array.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    staged = with_columns_once(
        docs.drop("pii"),
        {
            f"_bv_hits{i}": F.when(source.contains(k.hint), F.regexp_extract_all(source, F.lit(k.pattern), F.lit(0)))
            .otherwise(F.array().cast("array<string>"))
            for i, k in enumerate(KINDS)
        },
    )
    gaps = {
        f"_bv_gaps{i}": F.when(
            F.size(f"_bv_hits{i}") > 0, F.transform(F.split(source, k.pattern, -1), lambda s: F.length(s))
        )
        for i, k in enumerate(KINDS)
    }
    staged = with_columns_once(staged, gaps)
    spans = F.concat(*[_spans(source, F.col(f"_bv_hits{i}"), F.col(f"_bv_gaps{i}"), i, k) for i, k in enumerate(KINDS)])
    return with_columns_once(staged, {"pii": F.array_sort(spans)}).drop(
        *[f"_bv_{what}{i}" for i in range(len(KINDS)) for what in ("hits", "gaps")]
    )
