"""Geodesic distance on the WGS-84 ellipsoid as a native Spark expression.

Steps between neighbouring GPS fixes are metres long, so the common case uses
the ellipsoid's local radii of curvature at the mean latitude, which agrees
with an exact geodesic to well under a millimetre up to a kilometre.  Longer
steps (a zero-filled fix that jumps to 0/0, for instance) use Vincenty's
inverse formula, iterated a fixed number of times inside ``aggregate`` so the
expression tree stays small.  Vincenty's method may not converge for nearly
antipodal points; such steps do not occur between successive samples.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Steps shorter than this use the local-radius formula.
SHORT_STEP_M = 1000.0
VINCENTY_ITERATIONS = 20


def _wrap(dl: Column) -> Column:
    """Longitude difference in radians wrapped to [-pi, pi]."""
    return F.atan2(F.sin(dl), F.cos(dl))


def _local_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    phi = (p1 + p2) / 2
    q = 1 - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    meridian = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(q, 1.5)
    normal = F.lit(WGS84_A) / F.sqrt(q)
    dphi = p2 - p1
    dlam = _wrap(F.radians(lon2) - F.radians(lon1))
    return F.hypot(meridian * dphi, normal * F.cos(phi) * dlam)


def _vincenty_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Vincenty's inverse formula (1975), iterated inside ``aggregate``.

    The accumulator carries every intermediate term, and each step of the fold
    updates one phase of them from the previous fields only, so no term is
    copied into the expression tree more than a few times.
    """
    f = WGS84_F
    big_l = _wrap(F.radians(lon2) - F.radians(lon1))
    u1 = F.atan((1 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan((1 - f) * F.tan(F.radians(lat2)))
    fields = ["lam", "sl", "cl", "sin_s", "cos_s", "sigma", "sin_a", "cos2a", "cos2sm"]
    start = F.struct(
        big_l.alias("lam"), *[F.lit(0.0).alias(n) for n in fields[1:]]
    )
    phases = 6

    def step(acc: Column, i: Column) -> Column:
        phase = i % phases
        g = {n: acc[n] for n in fields}
        su1, cu1, su2, cu2 = F.sin(u1), F.cos(u1), F.sin(u2), F.cos(u2)
        c = f / 16 * g["cos2a"] * (4 + f * (4 - 3 * g["cos2a"]))
        new = {
            "sl": (0, F.sin(g["lam"])),
            "cl": (0, F.cos(g["lam"])),
            "sin_s": (1, F.sqrt(F.pow(cu2 * g["sl"], 2) + F.pow(cu1 * su2 - su1 * cu2 * g["cl"], 2))),
            "cos_s": (1, su1 * su2 + cu1 * cu2 * g["cl"]),
            "sigma": (2, F.atan2(g["sin_s"], g["cos_s"])),
            "sin_a": (2, F.coalesce(F.try_divide(cu1 * cu2 * g["sl"], g["sin_s"]), F.lit(0.0))),
            "cos2a": (3, 1 - g["sin_a"] * g["sin_a"]),
            "cos2sm": (4, F.when(g["cos2a"] == 0, F.lit(0.0)).otherwise(
                g["cos_s"] - 2 * su1 * su2 / g["cos2a"])),
            "lam": (5, big_l + (1 - c) * f * g["sin_a"] * (
                g["sigma"] + c * g["sin_s"] * (g["cos2sm"] + c * g["cos_s"] * (-1 + 2 * g["cos2sm"] * g["cos2sm"]))
            )),
        }
        return F.struct(*[
            F.when(phase == new[n][0], new[n][1]).otherwise(g[n]).alias(n) for n in fields
        ])

    def finish(acc: Column) -> Column:
        sin_s, cos_s, sigma, cos2a, cos2sm = (acc[n] for n in ("sin_s", "cos_s", "sigma", "cos2a", "cos2sm"))
        u_sq = cos2a * ((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
        a_coef = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        b_coef = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = b_coef * sin_s * (
            cos2sm + b_coef / 4 * (
                cos_s * (-1 + 2 * cos2sm * cos2sm)
                - b_coef / 6 * cos2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos2sm * cos2sm)
            )
        )
        return F.lit(WGS84_B) * a_coef * (sigma - d_sigma)

    steps = F.sequence(F.lit(0), F.lit(VINCENTY_ITERATIONS * phases - 1))
    return F.aggregate(steps, start, step, finish)


@lru_cache(maxsize=32)
def geodesic_between(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """:func:`geodesic_m` between named columns, built once per process.

    The expression has a few hundred nodes; building it from Python costs
    as many calls into the JVM, so jobs that use it repeatedly share one.
    """
    return geodesic_m(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two WGS-84 points (degrees); null if any input is null."""
    local = _local_metres(lat1, lon1, lat2, lon2)
    return F.when(local < SHORT_STEP_M, local).otherwise(
        _vincenty_metres(lat1, lon1, lat2, lon2)
    )


def valid_latitude(lat: Column) -> Column:
    return F.abs(lat) <= 90


def has_fix(lat: Column, lon: Column) -> Column:
    """A usable GPS fix: both coordinates present, not 0/0, latitude in range."""
    return (
        lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)) & valid_latitude(lat)
    )

