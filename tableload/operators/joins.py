"""Joins with a side that is usually small but has no fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side sent to every task, measured as text.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df``, marked for broadcast if its rows take at most ``max_bytes`` as text.

    The size is measured by an aggregate over ``df``.  A larger side is left to
    the planner, which then shuffles both sides.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
