"""DuckDB reference queries for the source data audits."""

from ordermill.plans.inputs_sql import (
    HANDOVERS,
    PLACED_ORDERS,
    RAW_AND_TYPED_HANDOVERS,
    UPDATES,
    parse_id_list,
)

QUARANTINE_BAD_VALUES = f"""
WITH handovers AS {RAW_AND_TYPED_HANDOVERS},
lists AS (
    SELECT 'exclusions' AS name, order_id, exclusions AS text FROM customer_orders
    UNION ALL
    SELECT 'extras', order_id, extras FROM customer_orders
), unreadable (source_table, column_name, order_id, raw_value) AS (
    SELECT 'runner_orders', 'pickup_time', order_id, pickup_time FROM handovers WHERE pickup IS NULL
    UNION ALL
    SELECT 'runner_orders', 'distance', order_id, distance FROM handovers WHERE km IS NULL
    UNION ALL
    SELECT 'runner_orders', 'duration', order_id, duration FROM handovers
    WHERE short_minutes IS NULL
    UNION ALL
    SELECT 'customer_orders', name, order_id, text FROM lists
    WHERE len({parse_id_list("text")}) < len(string_split(text, ', '))
)
SELECT * FROM unreadable WHERE raw_value NOT IN ('', 'null')
"""

RAW_FORMAT_PROFILE = rf"""
SELECT column_name,
    CASE WHEN length(text) <= 24 AND regexp_matches(text, '[0-9]')
          AND len(regexp_extract_all(text, '\pL+')) <= 1
         THEN regexp_replace(text, '[0-9]', '9', 'g') ELSE '<free text>' END AS shape,
    count(*) AS n_values, count(typed) AS n_readable,
    count(*) FILTER (typed = originally) AS n_readable_originally
FROM (
    SELECT unnest(['pickup_time', 'distance', 'duration']) AS column_name,
        unnest([pickup_time, distance, duration]) AS text,
        unnest([pickup::VARCHAR, km::VARCHAR, minutes::VARCHAR]) AS typed,
        unnest([pickup::VARCHAR, km::VARCHAR, short_minutes::VARCHAR]) AS originally
    FROM {RAW_AND_TYPED_HANDOVERS}
) WHERE text NOT IN ('', 'null') GROUP BY ALL
"""


def _rule(name: str, relation: str, failure_condition: str) -> str:
    return f"""
    SELECT '{name}' AS rule, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
    FROM (SELECT {failure_condition} AS failed FROM {relation} checked)
    """


def _missing_key_condition(key: str, table: str) -> str:
    return f"NOT EXISTS (FROM {table} other WHERE other.{key} = checked.{key})"


_IS_DUPLICATE_ORDER = "count(order_id) OVER (PARTITION BY order_id) > 1"
_HANDOVERS_WITH_ORDER_TIME = (
    f"(FROM {HANDOVERS} LEFT JOIN {PLACED_ORDERS} USING (order_id))"
)

SOURCE_INTEGRITY_AUDIT = "UNION ALL".join(
    [
        _rule(
            "unknown_product", "purchases", _missing_key_condition("product_id", "menu")
        ),
        _rule(
            "unknown_pizza",
            "customer_orders",
            _missing_key_condition("pizza_id", "pizza_names"),
        ),
        _rule(
            "no_handover",
            "customer_orders",
            _missing_key_condition("order_id", "runner_orders"),
        ),
        _rule(
            "no_items",
            "runner_orders",
            _missing_key_condition("order_id", "customer_orders"),
        ),
        _rule(
            "unknown_runner",
            "runner_orders",
            _missing_key_condition("runner_id", "runners"),
        ),
        _rule("repeated_handover", "runner_orders", _IS_DUPLICATE_ORDER),
        _rule("pickup_before_order", _HANDOVERS_WITH_ORDER_TIME, "pickup < placed"),
        _rule(
            "unknown_order",
            "ratings",
            _missing_key_condition("order_id", "runner_orders"),
        ),
        _rule("repeated_rating", "ratings", _IS_DUPLICATE_ORDER),
        _rule("rating_out_of_range", "ratings", "rating NOT BETWEEN 1 AND 5"),
    ]
)

DELIVERY_VERSION_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {UPDATES}
    WINDOW history AS (PARTITION BY order_id ORDER BY updated_at, update_id)
    QUALIFY delivered IS DISTINCT FROM lag(delivered) OVER history
        OR runner_id IS DISTINCT FROM lag(runner_id) OVER history
)
SELECT order_id, (row_number() OVER history)::INTEGER AS version, runner_id,
    NOT delivered AS cancelled, updated_at AS valid_from, lead(updated_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY order_id ORDER BY updated_at, update_id)
"""
