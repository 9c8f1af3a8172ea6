"""Column expressions for cleaning keys and text (all JVM-side, codegen-able)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A normalised ISBN-10: nine digits, then a digit or the check letter X.
ISBN10_PATTERN = r"^[0-9]{9}[0-9X]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_isbn(c) -> Column:
    """Trim white space, drop one leading apostrophe, drop hyphens, upper-case.

    ``' 0-001-00270-x'`` and ``"'000100270X"`` both become ``000100270X``.
    """
    trimmed = strip_ws(c)
    no_quote = F.regexp_replace(trimmed, r"^'", "")
    return F.upper(F.regexp_replace(no_quote, "-", ""))


def is_isbn10(c) -> Column:
    """True when an already-normalised ISBN has the ISBN-10 shape."""
    return F.coalesce(_col(c).rlike(ISBN10_PATTERN), F.lit(False))


def split_first(c, sep: str = "\t") -> tuple[Column, Column]:
    """Split at the first ``sep``: (head, rest); rest is NULL without a separator."""
    parts = F.split(_col(c), sep, 2)
    has_sep = F.size(parts) == 2
    return parts.getItem(0), F.when(has_sep, parts.getItem(1))


def parse_long(c) -> Column:
    """Trimmed decimal integer text as bigint; NULL when it is not one."""
    txt = strip_ws(c)
    return F.when(txt.rlike(r"^[+-]?[0-9]+$"), txt.try_cast("bigint"))


def split_tokens(c, sep: str = ";") -> Column:
    """Split at every ``sep``, lower-case the pieces and drop empty ones."""
    pieces = F.split(_col(c), sep_regex(sep))
    return F.filter(F.transform(pieces, lambda p: F.lower(p)), lambda p: F.length(p) > 0)


def sep_regex(sep: str) -> str:
    """A regular expression matching the literal separator."""
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


# One Han character, or a run of other letters and digits.
NAME_TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def name_tokens(c) -> Column:
    """Tokens of a shop name: each Han character alone, other word runs whole, lower-cased.

    A dictionary-free segmentation: Chinese names become single characters,
    Latin brand names and branch numbers stay words.
    """
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(NAME_TOKEN_PATTERN), 0)
    return F.transform(found, lambda t: F.lower(t))
