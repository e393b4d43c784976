"""Text column expressions: case rules, phone layouts, accent- and case-blind keys.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation used wherever names, states and categories compare "ignoring case
# and accents". Spaces still count.
CASE_ACCENT_BLIND = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """The value under the case- and accent-blind collation (for equality and grouping)."""
    return F.collate(_col(c), CASE_ACCENT_BLIND)


def blind_equals(c: Column | str, value: Column | str) -> Column:
    """``c`` equals ``value`` ignoring case and accents; null never matches."""
    other = value if isinstance(value, Column) else F.lit(value)
    return fold(c) == fold(other)


def space_title(c: Column | str) -> Column:
    """Upper-cases the first character of each space-separated word, lower-cases the rest.

    'o'bRIEN' gives "O'brien", 'mary-ann' gives 'Mary-ann'; spaces are kept.
    """
    return F.initcap(_col(c))


def word_title(c: Column | str) -> Column:
    """Title case by runs of letters: each maximal letter run starts upper-case.

    "o'bRIEN" gives "O'Brien", '5th ave, 2b' gives '5Th Ave, 2B'. The string is
    split into alternating letter and non-letter runs; ``initcap`` leaves runs
    without letters unchanged.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def customer_phone(c: Column | str) -> Column:
    """Characters 1-3, a hyphen, characters 4-7; longer input is cut, null stays null."""
    p = _col(c)
    return F.concat(F.substring(p, 1, 3), F.lit("-"), F.substring(p, 4, 4))


def branch_phone(c: Column | str) -> Column:
    """'(' 1-3 ')' 4-6 '-' 7-10 of the raw phone, no space; null stays null."""
    p = _col(c)
    return F.concat(F.lit("("), F.substring(p, 1, 3), F.lit(")"), F.substring(p, 4, 3),
                    F.lit("-"), F.substring(p, 7, 4))


def phone_digits(c: Column | str) -> Column:
    """The phone with every non-digit (any script) removed."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")


def seven_digit_phone(c: Column | str) -> Column:
    """'ddd-dddd' when exactly seven ASCII digits remain after stripping, else null."""
    digits = phone_digits(c)
    return F.when(digits.rlike(r"\A[0-9]{7}\z"),
                  F.concat(F.substring(digits, 1, 3), F.lit("-"), F.substring(digits, 4, 4)))


def standard_phone(c: Column | str) -> Column:
    """Rewrites a phone to 'ddd-dddd' when it has seven digits; otherwise leaves it as is."""
    return F.coalesce(seven_digit_phone(c), _col(c))


def full_name(first: Column | str, last: Column | str) -> Column:
    """'First Last'; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def last4(c: Column | str) -> Column:
    """Last four characters of a text value (fewer if shorter)."""
    return F.substring(_col(c), -4, 4)
