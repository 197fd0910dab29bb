"""Per-key selection that stays correct and balanced under key skew.

Picking the latest or first copy of a key is written as an aggregate
(`max_by`/`min_by`), not as a window with row_number: aggregates combine
partially on the map side, so a key that holds a third of all rows is reduced
in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def pick_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    latest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) `order` tuple.

    All columns of the chosen row are kept. `order` must be unique within a key
    for the choice to be deterministic. With `count_as`, the number of rows of
    the key is added under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*payload), _order_struct(order)).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col("_row." + c).alias(c) for c in payload]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side proven to hold at most `max_rows` rows.

    The check reads at most `max_rows + 1` rows. Beyond the bound the frame is
    returned unhinted and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
