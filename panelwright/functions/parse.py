"""Column-level parsing rules for vendor text cells.

Every function here maps a ``Column`` to a ``Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation and
runs on the executors.  Cells arrive as text exactly as the vendor wrote
them; these rules decide what is missing, what is a number and what is a
date.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing values: the default null tokens of the common
# CSV readers used on these extracts (matched exactly, without trimming).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A number is plain decimal or exponent text, or an infinity, with optional
# outer white space.  Hex floats, type suffixes (1d, 2F), digit separators
# (1_000, 1,000), percent signs and NaN are not numbers.
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity))\s*$"
)

# An integer cell: optional sign and digits only, with optional outer space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

# Date formats of the security and factor files, tried in this order.
MONTH_FIRST_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyyMMdd", "M/d/yyyy")

# Date formats of the fundamentals file: day first, then ISO and compact.
DAY_FIRST_FORMATS: tuple[str, ...] = ("dd/MM/yyyy", "d/M/yyyy", "yyyy-MM-dd", "yyyyMMdd")

# Cell shape each date format can read.  Testing the shape first keeps the
# date parser from failing (slowly) on cells written in another format.
DATE_SHAPES: dict[str, str] = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyyMMdd": r"^[0-9]{8}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}

_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Column names get their rule as one SQL snippet (a single call into the
# JVM instead of dozens of expression-builder calls); Columns are built
# with the expression API.  Both forms give the same expression.


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tokens_sql(name: str, tokens: Iterable[str]) -> str:
    listed = ", ".join(_sql_str(t) for t in tokens)
    return f"(CASE WHEN {_ident(name)} IN ({listed}) THEN NULL ELSE {_ident(name)} END)"


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Return the cell, or NULL when it equals one of ``tokens`` exactly."""
    if isinstance(c, str):
        return F.expr(_tokens_sql(c, tokens))
    return F.when(~c.isin(list(tokens)), c)


def coerce_numeric(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Text to double by the number rule; anything else becomes NULL.

    Infinity survives; NaN never appears in the output.
    """
    if isinstance(c, str):
        cell = _tokens_sql(c, tokens)
        return F.expr(f"CASE WHEN {cell} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({cell} AS DOUBLE) END")
    c = null_tokens(c, tokens)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_integer_id(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Numeric id text to long, truncating toward zero (``12345.0`` -> 12345).

    An id that does not fit a long, including infinity, becomes NULL.
    """
    return coerce_numeric(c, tokens).try_cast("long")


def is_integer_text(c: Column | str) -> Column:
    """True for sign-and-digits text that fits a long (NULL for a NULL cell)."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & F.trim(c).try_cast("long").isNotNull()


def parse_integer(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Integer text to long; any other cell becomes NULL."""
    if isinstance(c, str):
        cell = _tokens_sql(c, tokens)
        return F.expr(f"CASE WHEN {cell} RLIKE r'{INTEGER_PATTERN}' THEN try_cast(trim({cell}) AS BIGINT) END")
    c = null_tokens(c, tokens)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("long"))


def coerce_date(
    c: Column | str,
    formats: Sequence[str] = MONTH_FIRST_FORMATS,
    tokens: Iterable[str] = NULL_TOKENS,
) -> Column:
    """Text to date with the first format that reads it as a real date."""
    if isinstance(c, str):
        cell = _tokens_sql(c, tokens)
        tries = []
        for fmt in formats:
            parsed = f"try_to_date({cell}, {_sql_str(fmt)})"
            shape = DATE_SHAPES.get(fmt)
            tries.append(f"CASE WHEN {cell} RLIKE r'{shape}' THEN {parsed} END" if shape else parsed)
        return F.expr(f"coalesce({', '.join(tries)})")
    c = null_tokens(c, tokens)
    return F.coalesce(*[_try_format(c, fmt) for fmt in formats])


def coerce_date_dayfirst(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Text to date reading ``01/02/2020`` as 1 February (then ISO, then compact)."""
    return coerce_date(c, DAY_FIRST_FORMATS, tokens)


def _try_format(c: Column, fmt: str) -> Column:
    shape = DATE_SHAPES.get(fmt)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def date_format_label(
    c: Column | str,
    formats: Sequence[str] = MONTH_FIRST_FORMATS,
    tokens: Iterable[str] = NULL_TOKENS,
) -> Column:
    """Name of the first format reading the cell, 'missing' or 'unreadable'."""
    raw = _col(c)
    cleaned = null_tokens(raw, tokens)
    label = F.lit("unreadable")
    for fmt in reversed(formats):
        label = F.when(_try_format(cleaned, fmt).isNotNull(), F.lit(fmt)).otherwise(label)
    return F.when(cleaned.isNull(), F.lit("missing")).otherwise(label)


def strip_text(c: Column | str) -> Column:
    """Remove outer white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def clean_text_id(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Identifier text with null tokens removed and outer white space stripped.

    Leading zeros stay, since the cell is never read as a number.
    """
    if isinstance(c, str):
        return F.expr(f"regexp_replace({_tokens_sql(c, tokens)}, r'{_OUTER_SPACE}', '')")
    return strip_text(null_tokens(c, tokens))


def is_blank_id(c: Column | str) -> Column:
    """True for a NULL, empty or 'nan' (any case) identifier."""
    c = _col(c)
    return c.isNull() | (c == "") | (F.lower(c) == "nan")


def finite_or_null(c: Column | str) -> Column:
    """The value when finite; NULL for NULL, NaN and either infinity."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; infinities are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when the quotient is not finite (including 0 / 0)."""
    return finite_or_null(F.try_divide(_col(num), _col(den)))


def abs_price(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Number rule, then the sign dropped (a negative price is a bid/ask mean)."""
    return F.abs(coerce_numeric(c, tokens))


def utc_instant(c: Column | str, is_wall_clock: bool) -> Column:
    """A timestamp as an instant; a wall-clock (NTZ) value is read as UTC.

    The result does not depend on the session time zone.
    """
    c = _col(c)
    if not is_wall_clock:
        return c
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")
