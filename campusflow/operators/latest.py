"""Keep the latest record per key.

"Latest" is the largest order key (for intake lines: ``(src_path, line_no)``,
for export files: ``(batch_path, position)``), never arrival time.  The
reduction is an aggregate (``max_by``) rather than a ranking window: partial
aggregation collapses each key within every input partition before the shuffle,
so a hot key (a placeholder id, or every id-less record collapsing onto -1)
costs one row per partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   keep_order: bool = False) -> DataFrame:
    """One row per ``key`` holding the whole row with the largest ``order``.

    ``order`` columns must identify rows uniquely within a key, so the winner is
    deterministic.  The order columns are returned only when ``keep_order``.
    """
    key = list(key)
    order = list(order)
    payload = [c for c in df.columns if c not in key and (keep_order or c not in order)]
    order_key = F.struct(*[F.col(c) for c in order])
    value = F.struct(*[F.col(c) for c in payload])
    agg = df.groupBy(*key).agg(F.max_by(value, order_key).alias("_latest"))
    return agg.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in payload])
