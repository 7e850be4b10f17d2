"""Joins between large tables with skewed join keys."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that the rows of a hot key are split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if the join's shuffles are not
    shared. It skips the split when an upstream or downstream aggregation on the same key shares
    one, as in most reports here. Joining on an expression equal to the key prevents the sharing.
    A side that Spark measures to be small is still broadcast.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can have
    its right side split too, so reduce ``right`` to one row per key for the others. Two of these
    joins on the same key need an aggregation between them, or they will still share a shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot split the hot keys of a {how} join")
    right_keys = {
        key: f"_right_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    conditions = [
        greatest(key, key) == greatest(right_key, right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class AsOfDirection(Enum):
    """Search direction of an as-of join, relative to the anchor time."""

    BEFORE = "before"
    ON_OR_BEFORE = "on_or_before"
    ON_OR_AFTER = "on_or_after"

    def among(self, time: Column, anchor: Column) -> Column:
        """Return an aggregate expression for the ``time`` nearest ``anchor`` in this direction."""
        if self is AsOfDirection.ON_OR_AFTER:
            return F.min(when(time >= anchor, time))
        return F.max(
            when(
                time < anchor if self is AsOfDirection.BEFORE else time <= anchor, time
            )
        )


def as_of_join(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_time_col: str,
    anchor_time_col: str,
    directions: Sequence[AsOfDirection],
) -> DataFrame:
    """Return the events nearest to each key's anchor time, including ties.

    ``anchors`` has one row per key. An event is returned once for each of ``directions`` in which
    it is nearest, recorded in the column ``side``. The nearest times are aggregated and joined
    back, because a ranking window would sort all events of a key in one task.
    """
    joined = skew_join(
        events.select(key, event_time_col), anchors.select(key, anchor_time_col), key
    )
    nearest_exprs = [
        struct(
            lit(direction.value).alias("side"),
            direction.among(col(event_time_col), col(anchor_time_col)).alias(
                event_time_col
            ),
        )
        for direction in directions
    ]
    nearest_times = joined.groupBy(key).agg(array(*nearest_exprs).alias("nearest"))
    return skew_join(
        events, nearest_times.select(key, inline("nearest")), [key, event_time_col]
    )
