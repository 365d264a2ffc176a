"""Column expressions (JVM-side, codegen-friendly) used across jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schema import KEY

# Standard gravity as used for unit conversion of the accelerometer (m/s² per g).
GRAVITY = 9.8


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that aggregates skip it like any missing value."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    x = col_(c)
    return x.isNull() | F.isnan(x)


def magnitude(x: str | Column, y: str | Column, z: str | Column) -> Column:
    """Euclidean norm of three axes; NULL when any axis is NULL."""
    a, b, c = col_(x), col_(y), col_(z)
    return F.sqrt(a * a + b * b + c * c)


def to_g(c: str | Column, g: float = GRAVITY) -> Column:
    """m/s² to multiples of standard gravity."""
    return col_(c) / F.lit(g)


def to_degrees(c: str | Column) -> Column:
    """Radians (per second) to degrees (per second): value * 180 / pi."""
    return col_(c) * F.lit(180.0 / math.pi)


def sample_order(channels: list[str], time: str = "second") -> list[Column]:
    """Sort order of a trip's samples: time, then the given channels, NULLs last."""
    return [F.col(time).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in channels]


def seeded_hash(seed: int, purpose: str, key: str | Column = KEY) -> Column:
    """A reproducible pseudo-random order for keys: independent of partitioning and
    row order, different per seed and per purpose."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), col_(key))
