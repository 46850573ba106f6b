"""Format rows as lines of text."""

from __future__ import annotations

import sys
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bundled with Spark. Unlike Java 17, it always prints a double's shortest representation.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"


def render_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with the given value, or else the column of that name.

    Values are neither trimmed nor escaped, and nulls render as `null`. The template is parsed once
    on the driver, so the only per-row cost is a concatenation.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name in values:
            parts.append(F.nvl(values[name].cast("string"), F.lit("null")))
        elif name is not None:
            parts.append(F.expr(f"nvl(string({name}), 'null')"))
    return F.concat(*parts)


def money(amount: Column) -> Column:
    """Format an amount with two decimal places and no thousands separators.

    The shortest decimal representation is rounded half away from zero, so 2.675 becomes 2.68.
    """
    # Fast path: most amounts are whole cents, which format several times faster as integers.
    cents = F.rint(amount * 100)
    is_whole_cents = amount.between(0.01, 1e12) & (cents / 100 == amount)
    decimals = F.lpad((cents.cast("long") % 100).cast("string"), 2, "0")
    is_large = F.abs(amount).between(1e16, sys.float_info.max)
    return (
        F.when(is_whole_cents, F.concat(amount.cast("long"), F.lit("."), decimals))
        .when(is_large, F.concat(_format_without_exponent(amount), F.lit(".00")))
        .when(amount.isNotNull(), F.format_string("%.2f", amount))
    )


def prefix_with_tag(tag: str, line: Column) -> Column:
    """Format a line as `TAG> line` to distinguish outputs that share a console or file."""
    return F.concat(F.lit(f"{tag}> "), line)


def _format_without_exponent(amount: Column) -> Column:
    """Format a large double as its shortest round-trip digits, right-padded with zeros."""
    shortest_repr = F.java_method(
        F.lit(_DOUBLE_FORMATTER_CLASS), F.lit("toString"), amount
    )
    exponent = F.substring_index(shortest_repr, "E", -1).cast("int")
    width = exponent + F.when(amount < 0, 2).otherwise(1)
    return F.rpad(F.regexp_replace(shortest_repr, r"\.|E.*", ""), width, F.lit("0"))
