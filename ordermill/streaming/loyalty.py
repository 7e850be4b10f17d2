"""Streaming job that computes loyalty points from restaurant purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import MONEY_TOTAL_TYPE
from ordermill.loyalty.points import STANDARD_SCHEME, PointsScheme, points_balances
from ordermill.sources.bucketing import ByHash
from ordermill.streaming.job import StreamingJob, foreach_batch, get_job_table


def points_balances_job(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    folder: str,
    scheme: PointsScheme = STANDARD_SCHEME,
    n_buckets: int = 16,
) -> StreamingJob:
    """Maintain each member's item count, points and last visit from the ``purchases`` stream.

    Each batch is aggregated independently and appended as balance deltas, so other members' rows
    are not rewritten. The deltas are merged on read and during occasional compaction. A stateful
    aggregation would disable adaptive query execution, and the join to ``members`` would then send
    all purchases for a skewed customer id to a single task.
    """

    def compute_deltas(df: DataFrame) -> DataFrame:
        return points_balances(df, menu, members, scheme)

    balances_table = get_job_table(
        compute_deltas(purchases), folder, "result", ByHash("customer_id", n_buckets)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        balances_table.append(compute_deltas(batch), batch_id, _aggregate_balances)

    return StreamingJob(
        foreach_batch(purchases, process_batch),
        folder,
        lambda: _aggregate_balances(balances_table.read()),
    )


def _aggregate_balances(balances: DataFrame) -> DataFrame:
    return balances.groupBy("customer_id").agg(
        F.sum("n_items").alias("n_items"),
        F.sum("points").cast(MONEY_TOTAL_TYPE).alias("points"),
        F.max("last_visit").alias("last_visit"),
    )
