"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by ``broadcast_if_small``.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else for a shuffled join.

    The count runs as its own small job; only narrow tables (file lists, per-partition offsets,
    one-row totals) are passed here. A larger table is marked too, because Spark would still broadcast
    it, whatever its rows, if it took it for small: its estimate goes by the size of the compressed
    files and doesn't see how many rows an ``explode`` adds.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint("merge")


def keys_not_in(candidates: DataFrame, existing_keys: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` is absent from ``existing_keys``.

    When the candidates are few, the large existing side is only scanned: a broadcast semi join
    finds which candidate keys already exist, and those few are removed with a broadcast anti
    join, so the stored table is never shuffled. Otherwise a shuffled anti join is used, unless the
    existing keys are few.
    """
    candidate_keys = candidates.select(key).distinct()
    if candidate_keys.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        clashing = existing_keys.select(key).join(F.broadcast(candidate_keys), key, "left_semi").distinct()
        return candidates.join(F.broadcast(clashing), key, "left_anti")
    return candidates.join(broadcast_if_small(existing_keys.select(key), max_broadcast_rows), key, "left_anti")
