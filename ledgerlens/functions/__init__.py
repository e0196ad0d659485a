"""Column-level helpers (all native Spark expressions, no Python UDFs)."""

from ledgerlens.functions.numeric import (
    color_ramp,
    elevation,
    fixed2,
    growth_rate,
    nan_to_null,
    round_half_even,
    thousands,
)
from ledgerlens.functions.text import clean_name, first_present, region_name, strip_blanks, title_case

__all__ = [
    "clean_name",
    "color_ramp",
    "elevation",
    "first_present",
    "fixed2",
    "growth_rate",
    "nan_to_null",
    "region_name",
    "round_half_even",
    "strip_blanks",
    "thousands",
    "title_case",
]
