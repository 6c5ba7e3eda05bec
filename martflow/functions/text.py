"""Text column expressions: null tokens, sanitizing, blanks and name keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value", as pandas' CSV reader treats them by default.
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters Python's str.strip() treats as white space.
WHITESPACE_CHARS: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Noise patterns deleted from facility names, in the order they are applied.
# A dot in "p.s." and "c.s." is a regex wildcard, kept so on purpose.
NAME_NOISE: list[str] = [
    "hospital", "nacional", "essalud", "puesto de salud", "centro de salud",
    "p.s.", "c.s.", "red de salud", "clinica", "instituto", "de", "del", "la",
    "el", "y",
]

# Accented letters folded before matching, and their plain forms.
ACCENTED = "áéíóúñ"
PLAIN = "aeioun"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Regex class of the same white space, for one-character edge tests.
_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITESPACE_CHARS) + "]"


def is_one_of(c: str | Column, values: list[str]) -> Column:
    """Exact membership of ``c`` in ``values`` (null when ``c`` is null)."""
    return col_(c).isin(values)


def strip(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; null stays null.

    Most cells have no white space at their ends, so the trim with a
    character set only runs when the first or last character is one.
    """
    c = col_(c)
    edge = F.substring(c, 1, 1).rlike(_WS_CLASS) | F.right(c, F.lit(1)).rlike(_WS_CLASS)
    return F.when(edge, F.btrim(c, F.lit(WHITESPACE_CHARS))).otherwise(c)


def null_tokens(c: str | Column, tokens: list[str] | None = None) -> Column:
    """A cell exactly equal to a null token becomes null."""
    c = col_(c)
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def sanitize(c: str | Column) -> Column:
    """Each CR and each LF becomes one space, then both ends are stripped."""
    c = col_(c)
    breaks = F.contains(c, F.lit("\r")) | F.contains(c, F.lit("\n"))
    spaced = F.replace(F.replace(c, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    return strip(F.when(breaks, spaced).otherwise(c))


def _sql_literal(value: str) -> str:
    """A Spark SQL string literal for ``value`` (every character escaped as \\uXXXX)."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in value) + "'"


_SQL_NULL_TOKENS = ", ".join(_sql_literal(t) for t in NULL_TOKENS)
_SQL_WS = _sql_literal(WHITESPACE_CHARS)
_SQL_WS_CLASS = _sql_literal(_WS_CLASS)


def clean_text_named(name: str) -> Column:
    """``sanitize(null_tokens(col(name)))`` as one SQL expression.

    Same result as composing the column functions, but built with a single
    call into the JVM, which matters for projections over dozens of columns.
    """
    c = "`" + name.replace("`", "``") + "`"
    spaced = (f"(CASE WHEN contains({c}, '\\r') OR contains({c}, '\\n') "
              f"THEN replace(replace({c}, '\\r', ' '), '\\n', ' ') ELSE {c} END)")
    stripped = (f"CASE WHEN substring({spaced}, 1, 1) RLIKE {_SQL_WS_CLASS} "
                f"OR right({spaced}, 1) RLIKE {_SQL_WS_CLASS} "
                f"THEN btrim({spaced}, {_SQL_WS}) ELSE {spaced} END")
    return F.expr(f"CASE WHEN {c} IN ({_SQL_NULL_TOKENS}) THEN NULL ELSE {stripped} END")


def is_blank(c: str | Column) -> Column:
    """True when null or empty after stripping white space."""
    c = col_(c)
    return c.isNull() | (strip(c) == F.lit(""))


def normalize_name(c: str | Column, noise: list[str] | None = None) -> Column:
    """Matching key of a facility name.

    null -> '', lower-case, fold the accented letters, delete each noise
    pattern at word boundaries one after another, drop everything except
    a-z, 0-9 and white space, then collapse white space to single spaces.
    """
    s = F.translate(F.lower(F.coalesce(col_(c), F.lit(""))), ACCENTED, PLAIN)
    for pattern in noise if noise is not None else NAME_NOISE:
        s = F.regexp_replace(s, r"(?U)\b" + pattern + r"\b", "")
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.btrim(s, F.lit(" "))


def name_tokens(norm: str | Column, min_len: int = 4) -> Column:
    """Words of a normalized name with at least ``min_len`` characters, in order."""
    return F.filter(F.split(col_(norm), " "), lambda t: F.length(t) >= min_len)


def key_part(c: str | Column) -> Column:
    """A business-key part: null becomes '' so positions are kept."""
    return F.coalesce(col_(c), F.lit(""))


def business_key(*parts: str | Column, sep: str = "_") -> Column:
    """Join key parts with ``sep``; a null part contributes ''."""
    return F.concat_ws(sep, *[key_part(p) for p in parts])
