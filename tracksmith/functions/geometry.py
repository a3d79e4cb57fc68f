"""Geometric column expressions for hits and hit pairs.

All of these are built-in Spark expressions, so they run inside whole-stage
generated code rather than in Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PI = math.pi
TWO_PI = 2.0 * math.pi


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def radius(x: str | Column, y: str | Column) -> Column:
    """Transverse distance from the beam line, sqrt(x^2 + y^2)."""
    x, y = col(x), col(y)
    return F.sqrt(x * x + y * y)


def azimuth(x: str | Column, y: str | Column) -> Column:
    """Azimuthal angle atan2(y, x) in [-pi, pi]."""
    return F.atan2(col(y), col(x))


def pseudorapidity(r: str | Column, z: str | Column) -> Column:
    """-ln(tan(theta / 2)) with theta = atan2(r, z); +infinity on the beam line for z >= 0."""
    r, z = col(r), col(z)
    theta = F.atan2(r, z)
    return F.when((r == 0) & (z >= 0), F.lit(float("inf"))).otherwise(-F.log(F.tan(theta / 2.0)))


def origin_distance_sq(r: str | Column, z: str | Column) -> Column:
    """Squared distance from the origin, r^2 + z^2: the inner-to-outer sort key of a track."""
    r, z = col(r), col(z)
    return r * r + z * z


def wrap_angle(d: str | Column) -> Column:
    """Angle difference wrapped to [-pi, pi)."""
    return F.pmod(col(d) + F.lit(PI), F.lit(TWO_PI)) - F.lit(PI)


def sigmoid(x: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def hit_geometry(x: str = "x", y: str = "y", z: str = "z") -> dict[str, Column]:
    """r, phi, eta and r2 of a hit from its position columns."""
    r = radius(x, y)
    return {
        "r": r,
        "phi": azimuth(x, y),
        "eta": pseudorapidity(r, col(z)),
        "r2": origin_distance_sq(r, col(z)),
    }


def doublet_features(i: str, j: str) -> dict[str, Column]:
    """Edge features of the hit pair (i, j), from columns prefixed ``i`` and ``j``.

    dr, dz, deta are outer (j) minus inner (i); dphi is wrapped to [-pi, pi);
    phi_slope = dphi / dr and z0 = z_i - r_i * dz / dr are NULL when dr = 0;
    dydx and dzdr are the slopes of the segment, NULL when undefined.
    """
    def c(side: str, name: str) -> Column:
        return F.col(f"{side}{name}")

    dr = c(j, "r") - c(i, "r")
    dz = c(j, "z") - c(i, "z")
    dphi = wrap_angle(c(j, "phi") - c(i, "phi"))
    return {
        "dr": dr,
        "dz": dz,
        "deta": c(j, "eta") - c(i, "eta"),
        "dphi": dphi,
        "phi_slope": F.try_divide(dphi, dr),
        "z0": c(i, "z") - c(i, "r") * F.try_divide(dz, dr),
        "dydx": F.try_divide(c(j, "y") - c(i, "y"), c(j, "x") - c(i, "x")),
        "dzdr": F.try_divide(dz, dr),
    }
