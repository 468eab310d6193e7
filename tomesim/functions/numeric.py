"""Numeric conventions: how distances are rounded before they are ranked."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances are ranked and reported rounded to this many decimals.  Summation
# order changes the last bits of a distance, and duplicate documents make
# exact ties common, so ranking on the raw value would not be reproducible.
DISTANCE_DIGITS = 6


def round_distance(col: Column, digits: int = DISTANCE_DIGITS) -> Column:
    """Round half away from zero on the scaled value, as ``round(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    scaled = col * F.lit(scale)
    base = F.floor(scaled)
    return (base + F.when(scaled - base >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))) / F.lit(scale)


def round_distance_np(values: np.ndarray, digits: int = DISTANCE_DIGITS) -> np.ndarray:
    """The same rounding as :func:`round_distance`, for NumPy arrays inside tasks."""
    scale = float(10**digits)
    scaled = values * scale
    base = np.floor(scaled)
    return (base + (scaled - base >= 0.5)) / scale


def rounded_units_np(values: np.ndarray, digits: int = DISTANCE_DIGITS) -> np.ndarray:
    """Rounded distances as integer multiples of ``10^-digits`` (for exact ordering)."""
    scale = float(10**digits)
    scaled = values * scale
    base = np.floor(scaled)
    return (base + (scaled - base >= 0.5)).astype(np.int64)
