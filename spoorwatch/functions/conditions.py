"""Single-event predicates for use as stage conditions and filters."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD_REGEX = r"\A\d{1,3}(?:\.\d{1,3}){3}\z"
_OCTET_REGEX = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# RFC 1918 private ranges. Octets may have leading zeros.
_PRIVATE_IP_REGEX = rf"\A(?:0?10\.{_OCTET_REGEX}|172\.0?(?:1[6-9]|2\d|3[01])|192\.168)\.{_OCTET_REGEX}\.{_OCTET_REGEX}\z"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def above(amount: Column, threshold: Column | float) -> Column:
    """Check whether `amount > threshold`, excluding NaN, which Spark orders above all numbers."""
    return (amount > threshold) & ~F.isnan(amount)


def is_positive_finite(amount: Column) -> Column:
    """Check whether an amount is greater than zero and neither infinite nor NaN."""
    return (amount > 0) & (amount < float("inf"))


def is_even(value: Column) -> Column:
    """Check whether an integer is even, including zero and negative even numbers."""
    return value % 2 == 0


def is_private_address(ip: Column) -> Column:
    """Check whether the entire string is an IPv4 address in 10/8, 172.16/12 or 192.168/16."""
    return ip.rlike(_PRIVATE_IP_REGEX)


def extract_subnet(ip: Column) -> Column:
    """Return the first three digit groups of a dotted-quad string, or null for other formats."""
    return F.when(ip.rlike(_DOTTED_QUAD_REGEX), F.substring_index(ip, ".", 3))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], terms: list[Column]
) -> Column:
    """Combine the terms into a balanced expression tree.

    A linear chain of a thousand terms would overflow the optimizer's stack.
    """
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return combine(
        _tree_reduce(combine, terms[:middle]), _tree_reduce(combine, terms[middle:])
    )
