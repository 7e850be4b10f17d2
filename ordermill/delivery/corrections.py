"""Late-arriving corrections to the courier log. Each update fully replaces its order's record."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json, xxhash64

from ordermill.delivery.cleaning import clean_deliveries, is_delivered
from ordermill.operators.hot_keys import split_hot_keys, with_range_blocks
from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import get_latest_per_key
from ordermill.operators.windows import add_window_columns
from ordermill.sources.bucketing import IDS_PER_RANGE, ByIdRange
from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.storage import materialize, release
from ordermill.sources.versioned import VersionedTable

# Sort key that orders updates by event time, regardless of arrival order.
UPDATE_ORDER = ("updated_at", "update_id")


def clean_updates(updates: DataFrame) -> DataFrame:
    """Parse updates with the same rules as the courier log."""
    return clean_deliveries(updates, *UPDATE_ORDER)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest row per order. Rows that were never updated rank as oldest."""
    return get_latest_per_key(updates, "order_id", UPDATE_ORDER)


def filter_newer_updates(updates: DataFrame, table: VersionedTable) -> DataFrame:
    """Materialize each order's latest update, unless ``table`` already has it or a newer one."""
    sort_key = struct(*UPDATE_ORDER)
    applied = table.read_around(updates).filter(isnotnull("update_id"))
    joined = get_latest_updates(updates).join(
        applied.select("order_id", sort_key.alias("applied")), "order_id", "left"
    )
    newer_updates = joined.filter(isnull("applied") | (sort_key > col("applied")))
    return materialize(newer_updates.drop("applied"))


class CourierLog:
    """The raw courier log, persisted as a table with the latest state of each order."""

    def __init__(
        self, spark: SparkSession, table_dir: str, ids_per_range: int = IDS_PER_RANGE
    ):
        bucketing = ByIdRange("order_id", ids_per_range)
        self._table = VersionedTable(
            spark, table_dir, SCHEMAS["runner_order_updates"], bucketing
        )

    def load(self, runner_orders: DataFrame) -> None:
        """Upsert new or changed orders from the uncorrected log.

        The input may be limited to recent orders, but must include all rows for each. Existing
        corrections are not overwritten.
        """
        incoming = runner_orders.withColumns(dict.fromkeys(UPDATE_ORDER, lit(None)))
        if not self._table.exists():
            self._table.append(incoming)
            return
        # Hash each row as JSON to distinguish nulls in different columns.
        row_hash = xxhash64(to_json(struct(*runner_orders.columns)))
        checksum = F.sum(row_hash.cast("decimal(28,0)"))
        stored = self._table.read_around(incoming).groupBy("order_id")
        old_checksums = stored.agg(
            checksum.alias("stored"), F.max("update_id").alias("update_id")
        )
        new_checksums = incoming.groupBy("order_id").agg(checksum.alias("given"))
        needs_upsert = isnull("update_id") & ~col("given").eqNullSafe(col("stored"))
        changed_ids = (
            new_checksums.join(old_checksums, "order_id", "left")
            .filter(needs_upsert)
            .select("order_id")
        )
        changed_rows = skew_join(runner_orders, changed_ids, "order_id", "left_semi")
        self._replace_orders(materialize(changed_rows))

    def merge(self, updates: DataFrame) -> None:
        """Replace each updated order's rows with its latest stored or incoming update.

        The merge is idempotent and independent of batching and arrival order. No-op updates
        trigger no writes.
        """
        self._replace_orders(filter_newer_updates(updates, self._table))

    def read(self) -> DataFrame:
        """Return the stored rows; ``updated_at`` is null for orders that were never updated."""
        return self._table.read().drop("update_id")

    def _replace_orders(self, changes: DataFrame) -> None:
        if not changes.isEmpty():
            missing_cols = {
                name: lit(None) for name in UPDATE_ORDER if name not in changes.columns
            }
            self._table.upsert(changes.withColumns(missing_cols), ["order_id"])
        release(changes)


def delivery_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each corrected order's courier and cancellation state."""
    state = struct("runner_id", (~is_delivered()).alias("cancelled")).alias("state")
    states = clean_updates(updates).select("order_id", *UPDATE_ORDER, state)
    return scan_updates(states, _build_version_history)


def scan_updates(
    states: DataFrame, scan_fn: Callable[[DataFrame, Column | None], DataFrame]
) -> DataFrame:
    """Apply ``scan_fn(states, block)`` to detect changes between each order's successive updates.

    Only hot keys (orders with very many updates) are split into blocks for ``add_window_columns``.
    """
    [non_hot], hot = split_hot_keys([states], "order_id")
    # A duplicate update sorts next to the original and is a no-op, so non-hot keys skip distinct().
    non_hot_result = scan_fn(non_hot, None)
    if not hot:
        return non_hot_result
    hot_blocks = with_range_blocks(hot[0].distinct(), ["order_id", *UPDATE_ORDER])
    return non_hot_result.unionByName(scan_fn(hot_blocks, col("block")).drop("block"))


def _build_version_history(states: DataFrame, block: Column | None) -> DataFrame:
    state = col("state")
    updated_at = col("updated_at")
    with_previous = add_window_columns(
        states, ["order_id"], UPDATE_ORDER, block, previous={"before": state}
    )
    versions = add_window_columns(
        with_previous.filter(~state.eqNullSafe(col("before"))),
        ["order_id"],
        UPDATE_ORDER,
        block,
        totals={"version": lit(1)},
        following={"valid_to": updated_at},
    )
    return versions.select(
        "order_id",
        col("version").cast("int"),
        "state.*",
        updated_at.alias("valid_from"),
        "valid_to",
    )
