"""DuckDB expression fragments shared by the reference SQL of the jobs.

They restate the column rules of :mod:`brewvault.functions` in DuckDB's dialect so
each job's reference query can be written over the raw tables alone.
"""

from __future__ import annotations

# Python's str.isspace() set, as in brewvault.functions.text.WHITE_SPACE.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def null_tok(x: str) -> str:
    return (
        f"(CASE WHEN {x} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') "
        f"THEN NULL ELSE {x} END)"
    )


NUMBER = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def price_etl(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def price_elt(x: str) -> str:
    m = f"regexp_extract({x}, '^{WS}*({NUMBER})', 1)"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {m} = '' THEN 0.0 ELSE TRY_CAST({m} AS DOUBLE) END)"


def _ymd(t: str, pat: str) -> str:
    y = f"regexp_extract({t}, '{pat}', 3)"
    m = f"lpad(regexp_extract({t}, '{pat}', 1), 2, '0')"
    d = f"lpad(regexp_extract({t}, '{pat}', 2), 2, '0')"
    return f"CAST(try_strptime({y} || '-' || {m} || '-' || {d}, '%Y-%m-%d') AS DATE)"


MDY = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def mixed_date(x: str) -> str:
    t = strip(x)
    head = f"substr({t}, 1, 10)"
    return (
        f"(CASE WHEN strpos({t}, '/') > 0 THEN "
        f"(CASE WHEN regexp_matches({t}, '{MDY}(?s)( .*)?$') THEN {_ymd(t, MDY)} END) "
        f"WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)"
    )


def single_date(x: str, slash: bool) -> str:
    t = f"split_part({strip(x)}, ' ', 1)"
    if slash:
        return f"(CASE WHEN regexp_matches({t}, '{MDY}$') THEN {_ymd(t, MDY)} END)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def date_key(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))::BIGINT"


def keyword_case(x: str) -> str:
    """Keyword classifier over the terms table, as a correlated scalar subquery."""
    return (
        "(SELECT k.category FROM category_terms k WHERE k.scheme = 'keyword' "
        f"AND strpos(lower(coalesce({x}, '')), k.term) > 0 "
        "ORDER BY k.priority, k.category LIMIT 1)"
    )


def regex_case(x: str) -> str:
    """Regex classifier over the terms table, as a correlated scalar subquery."""
    t = f"lower({strip(x)})"
    body = f"replace(k.term, ' ', '{WS}+')"
    pat = (
        f"(CASE k.match WHEN 'word' THEN '(^|[^\\pL\\pN_])' || {body} || '([^\\pL\\pN_]|$)' "
        f"WHEN 'word_end' THEN {body} || '([^\\pL\\pN_]|$)' ELSE {body} END)"
    )
    return (
        "(SELECT k.category FROM category_terms k WHERE k.scheme = 'regex' "
        f"AND regexp_matches({t}, {pat}) ORDER BY k.priority, k.category LIMIT 1)"
    )


def round2(x: str, places: int = 2) -> str:
    return f"CAST(round({x}, {places}) AS DOUBLE)"


def dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(38,10))"


def avg_round(x: str, places: int = 2) -> str:
    """Exact mean of ``x`` rounded half away from zero, by integer arithmetic on the
    decimal sum (DuckDB divides decimals in floating point)."""
    s = f"CAST(sum({dec(x)}) * 10000000000 AS HUGEINT)"
    n = f"CAST(count({x}) AS HUGEINT)"
    d = f"({n} * 10000000000)"
    k = 10**places
    pos = f"(({s}) * {2 * k} + {d}) // (2 * {d})"
    neg = f"-((-({s}) * {2 * k} + {d}) // (2 * {d}))"
    return (
        f"(CASE WHEN count({x}) = 0 THEN NULL WHEN {s} >= 0 THEN CAST({pos} AS DOUBLE) / {k} "
        f"ELSE CAST({neg} AS DOUBLE) / {k} END)"
    )


def sum_round(x: str, places: int = 2) -> str:
    return round2(f"sum({dec(x)})", places)
