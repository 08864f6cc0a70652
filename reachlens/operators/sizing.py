"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.session import materialize

# Largest side, in rows, that is shipped to every executor; past it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``row_limit`` rows.

    The side is written to the shared checkpoint folder and counted first, so
    the decision rests on its real size; a larger side is returned unmarked and
    the join shuffles.
    """
    small = materialize(small, "small-side")
    if small.count() <= row_limit:
        return F.broadcast(small)
    return small
