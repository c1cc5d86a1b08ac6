"""Unit conversions used by the processing chain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_GRAVITY = 9.80665  # m/s^2
KMH_PER_MS = 3.6
NANOS_PER_SECOND = 1_000_000_000


def kmh_to_ms(c: Column) -> Column:
    return c / KMH_PER_MS


def ms2_to_g(c: Column) -> Column:
    return c / STANDARD_GRAVITY


def decel_g(c: Column) -> Column:
    """Deceleration from longitudinal G: braking (negative G) becomes positive."""
    return -c


def to_nanos(seconds: Column) -> Column:
    """Seconds to whole nanoseconds, rounded (exact on millisecond times)."""
    return F.round(seconds * float(NANOS_PER_SECOND)).cast("long")


def to_seconds(nanos: Column) -> Column:
    return nanos / float(NANOS_PER_SECOND)
