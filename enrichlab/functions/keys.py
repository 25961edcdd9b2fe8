"""Tax-id normalization.

A business is named by a 14-digit tax id that arrives in many spellings:
padded, bare, punctuated, with spaces, as a number or as junk.  Every join in
the library uses one canonical key: the ASCII digits of the spelling,
left-padded with zeros to 14 when 1 to 14 digits remain, otherwise NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Remove every character that is not an ASCII digit (NULL stays NULL)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def pad_key(digits: Column | str, width: int = KEY_WIDTH) -> Column:
    """Left-pad a digit string to `width`; NULL when empty or longer than `width`."""
    d = _col(digits)
    # One membership test instead of BETWEEN: BETWEEN expands into two
    # comparisons, each re-evaluating the regular expression underneath.
    return F.when(F.length(d).isin(*range(1, width + 1)), F.lpad(d, width, "0"))


def tax_key(c: Column | str, width: int = KEY_WIDTH) -> Column:
    """Canonical key of a tax-id spelling held as text."""
    return pad_key(digits_only(c), width)


def numeric_tax_key(c: Column | str, width: int = KEY_WIDTH) -> Column:
    """Canonical key of a tax id stored as a number (leading zeros lost)."""
    return tax_key(_col(c).cast("string"), width)


def with_tax_key(df, column: str = "tax_id", out: str = "tax_key"):
    """Add the canonical key of `column`, whatever its type, unless the rows have one."""
    if out in df.columns:
        return df
    dtype = dict(df.dtypes)[column]
    expr = tax_key(column) if dtype == "string" else numeric_tax_key(column)
    return df.withColumn(out, expr)
