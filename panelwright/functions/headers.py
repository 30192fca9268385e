"""Header binding: map vendor spellings of column names to canonical names.

A header's match key is the header stripped of outer white space,
lower-cased, with every underscore and space removed.  Binding only renames
columns; it runs on the driver against the schema and starts no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

# Canonical name -> accepted match keys, for the monthly security file.
SECURITY_ALIASES: dict[str, tuple[str, ...]] = {
    "stock_id": ("permno",),
    "date": ("mthcaldt", "date", "month", "caldt"),
    "stock_return": ("mthret", "ret", "return", "monthlyreturn"),
    "mkt_return": ("sprtrn",),
    "ticker": ("ticker", "tickersymbol"),
    "TradingSymbol": ("tradingsymbol",),
    "CUSIP": ("cusip",),
    "hdr_CUSIP": ("hdrcusip",),
    "firm_id": ("permco",),
    "SICCD": ("siccd",),
    "NAICS": ("naics",),
    "price": ("mthprc", "prc", "price"),
}

# Canonical name -> accepted match keys, for the fundamentals file.
FUNDAMENTALS_ALIASES: dict[str, tuple[str, ...]] = {
    "cusip": ("cusip",),
    "date": ("datadate", "date", "reportdate"),
    "ticker": ("tic", "ticker"),
    "company_name": ("conm", "companyname"),
    "gvkey": ("gvkey",),
}

# Canonical name -> accepted match keys, for the long factor-return file.
FACTOR_ALIASES: dict[str, tuple[str, ...]] = {
    "date": ("date", "month", "mthcaldt"),
    "factor_name": ("name", "factor", "factorname"),
    "return": ("ret", "return", "factorreturn"),
    "n_stocks": ("nstocks", "numberofstocks"),
}

SECURITY_REQUIRED = ("stock_id", "date", "stock_return")
FUNDAMENTALS_REQUIRED = ("cusip", "date")
FACTOR_REQUIRED = ("date", "factor_name", "return")


def match_key(header: str) -> str:
    """Stripped, lower-cased header without underscores or spaces."""
    return header.strip().lower().replace("_", "").replace(" ", "")


def bound_names(
    headers: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    unmatched: str = "strip",
) -> list[str]:
    """Canonical name for each header.

    ``unmatched`` decides the name of a header no alias claims: ``"strip"``
    keeps its stripped spelling, ``"key"`` uses its match key and
    ``"as_is"`` leaves it untouched.  Two headers
    binding to one name (compared case-insensitively) raise ``ValueError``.
    """
    lookup = {key: canonical for canonical, keys in aliases.items() for key in keys}
    names = []
    for header in headers:
        key = match_key(header)
        if key in lookup:
            names.append(lookup[key])
        elif unmatched == "key":
            names.append(key)
        elif unmatched == "strip":
            names.append(header.strip())
        elif unmatched == "as_is":
            names.append(header)
        else:
            raise ValueError(f"unknown unmatched policy {unmatched!r}")
    seen: dict[str, str] = {}
    for header, name in zip(headers, names):
        folded = name.lower()
        if folded in seen:
            raise ValueError(
                f"Headers {seen[folded]!r} and {header!r} both bind to column {name!r}"
            )
        seen[folded] = header
    return names


def strip_headers(df: DataFrame) -> DataFrame:
    """Remove outer white space from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def normalize_headers(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Replace every column name (but ``keep``) with its match key."""
    keep = set(keep)
    return df.toDF(*[c if c in keep else match_key(c) for c in df.columns])


def rename_by_alias(df: DataFrame, aliases: Mapping[str, Sequence[str]], keep: Iterable[str] = ()) -> DataFrame:
    """Rename columns whose match key an alias claims; others keep their names."""
    return bind_headers(df, aliases, "as_is", keep)


def bind_headers(
    df: DataFrame,
    aliases: Mapping[str, Sequence[str]],
    unmatched: str = "strip",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Rename ``df``'s columns to canonical names; ``keep`` columns are left as they are."""
    keep = set(keep)
    headers = [c for c in df.columns if c not in keep]
    names = iter(bound_names(headers, aliases, unmatched))
    return df.toDF(*[c if c in keep else next(names) for c in df.columns])


def require_columns(df: DataFrame | Sequence[str], required: Sequence[str], source: str = "input") -> None:
    """Raise ``ValueError`` naming the source, its missing and its present columns."""
    columns = list(df.columns if isinstance(df, DataFrame) else df)
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}; it has {', '.join(columns)}")
