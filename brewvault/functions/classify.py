"""Rule-based product classification.

The rules are rows of the ``category_terms`` configuration table: a term, the category
it assigns, the category's priority and a match mode. They are read once (the table is
fixed configuration) and compiled into one native ``CASE WHEN``
expression, so classification runs inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewvault.functions.text import WHITE_SPACE

# Characters that may not touch a whole-word match: letters and digits of any
# script, and the underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


@dataclass(frozen=True)
class Term:
    category: str
    priority: int
    match: str
    term: str
    term_id: int


def load_terms(terms: DataFrame, scheme: str) -> list[Term]:
    """Read the terms of one scheme, ordered by priority, category and id."""
    rows = (
        terms.filter(F.col("scheme") == scheme)
        .select("category", "priority", "match", "term", "term_id")
        .collect()
    )
    out = [Term(r.category, int(r.priority), r.match, r.term, int(r.term_id)) for r in rows]
    return sorted(out, key=lambda t: (t.priority, t.category, t.term_id))


def _quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def term_pattern(term: str, match: str) -> str:
    """Java regex for one term: a space stands for any run of white space."""
    body = f"{WHITE_SPACE}+".join(_quote(p) for p in term.split(" "))
    if match == "word":
        return f"(?<!{_WORD_CHAR}){body}(?!{_WORD_CHAR})"
    if match == "word_end":
        return f"{body}(?!{_WORD_CHAR})"
    if match == "part":
        return body
    raise ValueError(f"unknown match mode {match!r}")


def _grouped(terms: list[Term]) -> list[tuple[str, list[Term]]]:
    groups: dict[tuple[int, str], list[Term]] = {}
    for t in terms:
        groups.setdefault((t.priority, t.category), []).append(t)
    return [(cat, ts) for (_, cat), ts in sorted(groups.items())]


def regex_category(c: Column, terms: list[Term]) -> Column:
    """Transform-first classifier: the trimmed, lower-cased text is matched against
    each category's patterns in priority order; null when nothing matches.

    Trimming is implied: surrounding white space cannot take part in a match, and a
    word boundary treats it like the start or end of the text.
    """
    t = F.lower(c)
    expr = None
    for category, ts in _grouped(terms):
        pattern = "|".join(f"(?:{term_pattern(x.term, x.match)})" for x in ts)
        cond = t.rlike(pattern)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))


def _any(tests: list[Column]) -> Column:
    """Whether one of many tests holds, halved at each step so that the expression stays
    shallow."""
    half = len(tests) // 2
    return _any(tests[:half]) | _any(tests[half:]) if half else tests[0]


def keyword_category(c: Column, terms: list[Term]) -> Column:
    """Load-first classifier: literal substring match on the lower-cased, untrimmed
    text (null read as empty) in priority order; null when nothing matches."""
    t = F.lower(F.coalesce(c, F.lit("")))
    expr = None
    for category, ts in _grouped(terms):
        cond = _any([t.contains(x.term) for x in ts])
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    if expr is None:
        return F.lit(None).cast("string")
    return expr.otherwise(F.lit(None).cast("string"))
