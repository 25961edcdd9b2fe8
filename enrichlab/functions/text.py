"""Text formatting used by the profile and the request intake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Sim"
NO = "Não"
ADDRESS_SEPARATOR = " - "
LIST_SEPARATOR = " | "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_flag(c: Column | str, yes: str = YES, no: str = NO) -> Column:
    """Exactly 'Y' gives `yes`; anything else, NULL included, gives `no`."""
    return F.when(_col(c) == F.lit("Y"), F.lit(yes)).otherwise(F.lit(no))


def yes_no(condition: Column, yes: str = YES, no: str = NO) -> Column:
    return F.when(condition, F.lit(yes)).otherwise(F.lit(no))


def full_address(street: Column | str, number: Column | str) -> Column:
    """Street and number joined by ' - ', NULL parts skipped; both NULL give ''."""
    return F.concat_ws(ADDRESS_SEPARATOR, _col(street), _col(number))


def format_list(items: Column | str) -> Column:
    """Array elements in stored order joined by ' | ', NULL elements skipped.

    A NULL or empty array gives an empty string.
    """
    return F.coalesce(F.array_join(_col(items), LIST_SEPARATOR), F.lit(""))


def request_id_from_name(file_name: Column | str) -> Column:
    """Text before the first underscore of a file name, or the whole name."""
    return F.substring_index(_col(file_name), "_", 1)


def trim_space(c: Column | str) -> Column:
    """Trim leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_selection(selection: Column | str) -> Column:
    """Turn a bracketed list of quoted labels into an array of labels.

    Brackets are removed, the text is split on commas, each piece is trimmed of
    white space and then of surrounding double quotes, and empty pieces are
    dropped; order and repeats are kept.  '[]' gives an empty array and NULL
    stays NULL.  Labels are data and never become code.
    """
    stripped = F.translate(_col(selection), "[]", "")
    pieces = F.split(stripped, ",")
    cleaned = F.transform(
        pieces, lambda p: F.regexp_replace(trim_space(p), r'^"+|"+$', "")
    )
    return F.filter(cleaned, lambda p: F.length(p) > 0)


def emails_in(contacts: Column | str) -> Column:
    """Addresses written between '<' and '>', trimmed and lower-cased."""
    found = F.regexp_extract_all(_col(contacts), F.lit(r"<([^>]*)>"), 1)
    cleaned = F.transform(found, lambda e: F.lower(trim_space(e)))
    return F.filter(cleaned, lambda e: F.length(e) > 0)
