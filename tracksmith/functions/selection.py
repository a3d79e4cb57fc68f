"""Row selections declared as data.

A selection maps a column to an inclusive range ``(lo, hi)`` (either end may
be None), to a constant, or to ``{"not_in": [...]}``.  The conjunction becomes
one boolean Column; a NULL value never passes.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target particles of the efficiency measures: pt of at least 1 GeV (MeV
# units), at least three hits, primary, and not an electron or positron.
TARGET_SELECTION: dict[str, Any] = {
    "pt": (1000, None),
    "nhits": (3, None),
    "primary": True,
    "pdgId": {"not_in": [11, -11]},
}

# Particles whose truth a module map is learned from: as the targets, without
# the primary requirement.
MAP_LEARNING_SELECTION: dict[str, Any] = {
    "pt": (1000, None),
    "nhits": (3, None),
    "pdgId": {"not_in": [11, -11]},
}


def selection_mask(spec: dict[str, Any]) -> Column:
    """Boolean Column that is true exactly where every condition of ``spec`` holds."""
    mask = F.lit(True)
    for name, cond in spec.items():
        c = F.col(name)
        if isinstance(cond, tuple):
            lo, hi = cond
            part = c.isNotNull()
            if lo is not None:
                part = part & (c >= lo)
            if hi is not None:
                part = part & (c <= hi)
        elif isinstance(cond, dict) and "not_in" in cond:
            part = c.isNotNull() & ~c.isin(*cond["not_in"])
        else:
            part = c.isNotNull() & (c == F.lit(cond))
        mask = mask & F.coalesce(part, F.lit(False))
    return mask
