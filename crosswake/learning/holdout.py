"""Deterministic split into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> Column:
    """Return whether a row is in the holdout set. These rows are excluded from training but still get predictions."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0
