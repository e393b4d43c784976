"""Money arithmetic.

Transaction values arrive as doubles. Totals are computed exactly: each value is
rounded half-up to cents from its shortest decimal form (what a decimal cast
does). Sums add ordinary values as whole cents in a ``long``, which stays in
primitive (hash-aggregatable, code-generated) arithmetic, and the rare values of a
billion or more as decimals beside them. Values too large for that are added as doubles, so
that every finite value counts.
Only a final total is turned back into a double amount, by one division by 100.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values from here on are summed as decimals; below, a long holds the cents of 90 million rows at the least.
_LARGE = 1e9
_CENTS = "decimal(38,0)"
# From here on cents no longer matter to a double, and decimals of many such values would overflow.
_HUGE = 1e25


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(value: Column | str) -> Column:
    """The value as a whole number of cents, rounded half-up from its shortest decimal form; null if not finite."""
    return (_col(value).try_cast("decimal(38,2)") * F.lit(100)).cast(_CENTS)


def cent_sum(value: Column | str) -> Column:
    """Exact sum of the non-null values in cents; null if all are null."""
    small = F.abs(_col(value)) < _LARGE
    ordinary = F.sum(F.when(small, (_col(value).try_cast("decimal(12,2)") * F.lit(100)).cast("long"))).cast(_CENTS)
    large = F.sum(F.when(~small, cents(value)))
    return F.coalesce(ordinary + large, ordinary, large).cast(_CENTS)


def amount(cent_total: Column | str) -> Column:
    """A total in cents as a double amount."""
    return _col(cent_total) / F.lit(100.0)


def partial_sums(value: Column | str) -> list[Column]:
    """Two sums that ``summed`` adds up over further groups: ``_cents``, exact, and ``_huge``, of values from _HUGE on."""
    size = F.abs(_col(value))
    return [cent_sum(F.when(size < _HUGE, _col(value))).alias("_cents"),
            F.sum(F.when((size >= _HUGE) & (size < float("inf")), _col(value))).alias("_huge")]


def _together(cent_total: Column, huge: Column) -> Column:
    return F.coalesce(amount(cent_total) + huge, amount(cent_total), huge)


def summed(add: Callable[[str], Column] = F.sum) -> Column:
    """The amount of ``partial_sums``, each added up by ``add``; null if no value is present."""
    return _together(add("_cents"), add("_huge"))


def money_sum(value: Column | str) -> Column:
    """Sum of all finite values as double, exact at cent precision below _HUGE; null if there are none."""
    return _together(*partial_sums(value))


def money_sum_or_zero(value: Column | str) -> Column:
    """As ``money_sum`` but 0 when no value is present."""
    return F.coalesce(money_sum(value), F.lit(0.0))


def dollars(value: Column | str) -> Column:
    """Whole-dollar label such as '$1,234' (rounded half to even); null stays null."""
    return F.concat(F.lit("$"), F.format_number(_col(value), 0))
