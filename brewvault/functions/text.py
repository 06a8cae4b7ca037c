"""Text cleaning expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewvault.presets import NULL_TOKENS

# White space as Python's str.isspace() defines it: ASCII controls \t \n \v \f \r,
# the separators \x1c-\x1f, the space, NEL, no-break space, Ogham space mark,
# the en/em spaces U+2000-U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space.
WHITE_SPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def null_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text is exactly one of ``tokens`` (untrimmed, case as listed)."""
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def snake_case(name: str) -> str:
    """Normalise a column name: trim, lower-case, spaces and hyphens to '_',
    drop other punctuation, collapse runs of '_'. Camel case is not split."""
    s = name.strip().lower()
    s = re.sub(r"[ \-]", "_", s)
    s = "".join(ch for ch in s if ch == "_" or ch.isalnum())
    return re.sub(r"_+", "_", s)
