"""Numeric expressions and aggregates for sensor values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point aggregation order affects a mean or standard deviation at around the 15th significant digit.
_SIGNIFICANT_DIGITS = 12


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def magnitude(vector: Column) -> Column:
    """Return the Euclidean norm of an ``x``/``y``/``z`` struct, or null unless all three components are finite."""
    x, y, z = vector["x"], vector["y"], vector["z"]
    return F.when(
        is_finite(x) & is_finite(y) & is_finite(z), F.sqrt(x * x + y * y + z * z)
    )


def stable_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, rounded so that it is safe to compare with a threshold.

    The low-order bits of ``stddev_samp`` depend on the merge order of rows and partial aggregates, which would make
    the comparison nondeterministic for a group exactly on the threshold. The result is rounded to 12 significant
    digits, regardless of group size or input precision.
    """
    return _round_significant(F.stddev_samp(value))


def stable_mean(value: Column) -> Column:
    """Compute the mean, rounded to remove order-dependent floating-point error."""
    return _round_significant(F.avg(value))


def format_double(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, e.g. ``-55.0``, ``1.5E-4`` or ``2.0E7``.

    A cast is enough for plain notation. In scientific notation, Java before version 19 may print extra digits, so each
    precision is tried in increasing order. A rounded-up candidate is tried before full precision because the
    round-trip interval of a power of two extends further above the value than below it.
    """
    text = value.cast("string")
    abs_value = F.abs(value)
    rounded = F.transform(
        F.sequence(F.lit(1), F.lit(15)),
        lambda n: F.printf(F.format_string("%%.%dE", n), abs_value),
    )
    full_precision = F.format_string("%.16E", abs_value)
    mantissa = F.substring_index(full_precision, "E", 1)
    exponent = F.substring_index(full_precision, "E", -1)
    rounded_up = F.concat_ws("E", F.ceil(mantissa.cast("decimal(17,16)"), 15), exponent)
    candidates = F.concat(rounded, F.array(rounded_up, full_precision))
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == abs_value), 0
    )
    signed = F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1"),
    )
    return F.when(text.contains("E"), signed).otherwise(text)


def _round_significant(value: Column) -> Column:
    exponent = F.floor(
        F.log10(F.least(F.greatest(F.abs(value), F.lit(1e-290)), F.lit(1e308)))
    )
    scale = F.pow(10.0, _SIGNIFICANT_DIGITS - 1 - exponent)
    return F.rint(value * scale) / scale
