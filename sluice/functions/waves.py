"""Cyclic encodings of a position along a series."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def cycle_phase(n: Column, steps: int = 10) -> Column:
    """``(n mod steps) / steps`` for a 0-based position ``n``."""
    return (F.pmod(n, F.lit(steps)) / F.lit(steps)).cast("double")


def sine_wave(phase: Column) -> Column:
    """``sin(2 pi phase)``."""
    return F.sin(phase * F.lit(2 * math.pi))


def square_wave(phase: Column, cut: float = 0.4) -> Column:
    """1.0 when ``phase > cut`` else 0.0, so the cut itself gives 0.0."""
    return F.when(phase > F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))
