"""Numeric helpers: null-safe growth, exact rounding, map colours and heights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def growth_rate(now: Column | str, before: Column | str) -> Column:
    """(now - before) / before on doubles; null on a null or zero base."""
    n = _col(now).cast("double")
    b = _col(before).cast("double")
    return F.when(b != 0, (n - b) / b)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Rounds a double to `places` decimals as its exact binary value dictates.

    This is Python's round() and '%.2f': ties go to even only when the double
    holds the tie exactly, e.g. 2.675 (stored as 2.67499...) gives 2.67.
    Spark's round and bround work on the shortest decimal text instead. Only the
    fraction is scaled and compared with the midpoint, exactly: the
    product's rounding error is recovered with a Veltkamp split. Doubles of 2^53 or more are whole.
    """
    v = _col(c).cast("double")
    scale = float(10 ** places)
    size = F.abs(v)
    whole = F.floor(size).cast("double")
    fraction = size - whole
    p = fraction * F.lit(scale)
    split = fraction * F.lit(134217729.0)
    hi = split - (split - fraction)
    lo = fraction - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    k = F.floor(p).cast("double")
    mid = k + F.lit(0.5)
    even_up = F.pmod(k, F.lit(2.0)) == F.lit(1.0)
    up = (p > mid) | ((p == mid) & ((err > 0) | ((err == 0) & even_up)))
    k = F.when(up, k + 1.0).otherwise(k)
    units = whole * F.lit(scale) + k  # exact below 2^53, so that one division rounds it correctly
    rounded = F.when(units < F.lit(2.0 ** 53), units / F.lit(scale)).otherwise(whole + k / F.lit(scale))
    return F.when(F.isnan(v) | (size >= F.lit(2.0 ** 53)), v).when(v < 0, F.lit(0.0) - rounded).otherwise(rounded)


def fixed2(c: Column | str, grouped: bool = False) -> Column:
    """Text of a double with two decimals, optionally with ',' between thousands."""
    fmt = "%,.2f" if grouped else "%.2f"
    return F.format_string(fmt, round_half_even(c, 2))


def thousands(c: Column | str) -> Column:
    """Text of a whole number with ',' between thousands."""
    return F.format_string("%,d", _col(c).cast("long"))


def color_ramp(t: Column) -> Column:
    """RGB triple [40 + 215t, 220 - 180t, 200 - 160t], truncated and clamped to 0..255."""
    def channel(x: Column) -> Column:
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(255.0)).cast("int")
    return F.array(channel(40.0 + 215.0 * t), channel(220.0 - 180.0 * t), channel(200.0 - 160.0 * t))


def elevation(x: Column, max_x: Column, cap: float) -> Column:
    """Extrusion height x / (max_x / cap + 1)."""
    return x / (max_x / F.lit(float(cap)) + F.lit(1.0))
