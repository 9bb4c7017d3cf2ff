"""Number parsing and printing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.text import java_trim

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strict_int(c: Column | str, default: int = 0) -> Column:
    """Read typed text as a whole number: after trimming surrounding white
    space, an optional sign and ASCII digits within 32-bit range. Anything
    else (NULL, empty, ``x``, ``4.5``, full-width digits, overflow) gives
    ``default``."""
    t = java_trim(F.col(c) if isinstance(c, str) else c)
    parsed = F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))
    return F.coalesce(parsed, F.lit(default))


def java_double_string(c: Column | str) -> Column:
    """Print a double the way the JVM does: ``0.46051701859880917``,
    ``1.0E-4``, ``1.23456789E7``, ``3.0`` and ``-Infinity``.

    Spark's string cast uses that style, and downstream loaders parse it.
    """
    return (F.col(c) if isinstance(c, str) else c).cast("double").cast("string")


def exact_sum(c: Column) -> Column:
    """Sum doubles to 18 decimal places, as decimals: the result does not
    depend on the order in which rows arrive, so equal rows get equal sums."""
    return F.sum(c.cast("decimal(28,18)")).cast("double")
