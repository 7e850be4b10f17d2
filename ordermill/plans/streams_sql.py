"""DuckDB SQL for the final results of the streaming jobs."""

from ordermill.plans.inputs_sql import (
    HANDOVERS,
    IS_LATEST_UPDATE,
    ITEM_HANDOVERS,
    ITEMS,
    MEMBER_SALES,
    UPDATES,
    parse_id_list,
)

STREAM_CLEAN_ORDER_ITEMS = f"""
SELECT order_id, customer_id, pizza_id, pizza_name, exclusions, extras, order_time
FROM {ITEMS} LEFT JOIN pizza_names USING (pizza_id)
"""

STREAM_HOURLY_VOLUME = """
SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS n_items,
    count(DISTINCT order_id) AS n_orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY ALL
"""

STREAM_EXTRAS_DEMAND = f"""
WITH requests AS (
    SELECT order_time, unnest({parse_id_list("extras")}) AS topping_id
    FROM customer_orders WHERE order_time IS NOT NULL
), windowed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, order_time) - to_hours(unnest([0, 6, 12, 18]))
        AS window_start, topping_id
    FROM requests JOIN pizza_toppings USING (topping_id)
)
SELECT *, count(*) AS n_requests FROM windowed GROUP BY ALL
"""

STREAM_LOYALTY_POINTS = f"""
SELECT customer_id, count(*) AS n_items, coalesce(sum(earned), 0)::DECIMAL(22,2) AS points,
    max(order_date) AS last_visit
FROM {MEMBER_SALES} GROUP BY ALL
"""

STREAM_ORDER_PICKUPS = f"""
SELECT DISTINCT order_id, order_time, runner_id, pickup AS pickup_time,
    date_sub('second', order_time, pickup) AS wait_seconds
FROM {ITEM_HANDOVERS} WHERE pickup BETWEEN order_time AND order_time + INTERVAL 2 HOURS
"""

STREAM_DELIVERY_STATE = f"""
SELECT order_id, runner_id, pickup AS pickup_time, km AS distance_km, minutes AS duration_min,
    NOT delivered AS cancelled, updated_at, count(*) OVER (PARTITION BY order_id) AS n_updates
FROM {UPDATES} QUALIFY {IS_LATEST_UPDATE}
"""

STREAM_RUNNER_SHIFTS = f"""
WITH pickups AS (
    SELECT runner_id, pickup,
        pickup > lag(pickup) OVER (PARTITION BY runner_id ORDER BY pickup) + INTERVAL 90 MINUTES
            AS after_break
    FROM {HANDOVERS} WHERE runner_id IS NOT NULL AND pickup IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY runner_id ORDER BY pickup) AS shift
    FROM pickups
)
SELECT runner_id, min(pickup) AS shift_start, max(pickup) AS shift_end, count(*) AS n_pickups
FROM numbered GROUP BY runner_id, shift
"""
