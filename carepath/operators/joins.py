"""Join helpers that keep broadcast decisions behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import checkpointed

# Reference tables (code maps, drug directories, per-code statistics) stay far below this.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         materialize: bool = True) -> DataFrame:
    """Hint a broadcast only after counting the rows of ``df``.

    With ``materialize`` the frame is first written once to the checkpoint
    folder, so the count and the join read the same small result instead of
    computing it twice (and the join's lineage stays short). Above the bound
    the frame is returned unhinted and the planner shuffles both sides.
    """
    small = checkpointed(df) if materialize else df
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
