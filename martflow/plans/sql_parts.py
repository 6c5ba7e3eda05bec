"""Pieces of DuckDB SQL shared by the reference queries.

The reference SQL states what each job returns in a second engine; these
helpers spell the same cleaning rules (white-space strip, null tokens, date
masks) in DuckDB's dialect.
"""

from __future__ import annotations

from martflow.functions.text import NULL_TOKENS

# Python's white space, as an RE2 character class.
_WS = (r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def without_white_space(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}', '', 'g')"


def quoted_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


NULL_TOKEN_LIST = quoted_list(NULL_TOKENS)


def null_token(x: str) -> str:
    return f"CASE WHEN {x} IN ({NULL_TOKEN_LIST}) THEN NULL ELSE {x} END"


def sanitize(x: str) -> str:
    return strip(f"translate({x}, chr(13) || chr(10), '  ')")


def clean_text(x: str) -> str:
    return sanitize(null_token(x))


def is_blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def dmy(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END")


def iso(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END")


def dmy_or_iso(x: str) -> str:
    return f"coalesce({dmy(x)}, {iso(x)})"


def key_date(k: str) -> str:
    return (f"CASE WHEN {k} BETWEEN 10000101 AND 99991231 "
            f"THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END")


def date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


def lenient_double(x: str) -> str:
    s = strip(x)
    return (f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END, 0.0)")


def decimal_or_null(x: str, p: int, s_: int, comma: bool = False) -> str:
    s = strip(x)
    if comma:
        s = f"replace({s}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
            f"THEN TRY_CAST({s} AS DECIMAL({p},{s_})) END")


def double_or_null(x: str, comma: bool = False) -> str:
    s = strip(x)
    if comma:
        s = f"replace({s}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def int_or_null(x: str, kind: str = "INTEGER") -> str:
    s = strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?\\d+') THEN TRY_CAST({s} AS {kind}) END"


def business_key(*parts: str) -> str:
    return " || '_' || ".join(f"coalesce({p}, '')" for p in parts)


def ratio(n: str, d: str, scale: int = 1) -> str:
    """round(scale * n / d, 2) half away from zero, on integers; NULL when d = 0."""
    return (f"CASE WHEN {d} > 0 THEN CAST(sign({scale} * {n}) * "
            f"((abs({scale} * {n}) * 200 + {d}) // (2 * {d})) / 100.0 AS DOUBLE) END")


def round_half_even_2(x: str) -> str:
    return f"(round_even(({x}) * 100.0, 0) / 100.0 + 0.0)"
