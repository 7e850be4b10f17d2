"""DuckDB SQL for the contents of the persisted tables."""

from ordermill.plans.inputs_sql import (
    HANDOVERS,
    IS_LATEST_UPDATE,
    ITEM_HANDOVERS,
    ITEMS,
    PAID_TRIPS,
    PIZZAS,
    RAW_AND_TYPED_HANDOVERS,
    UPDATES,
    rounded_ratio,
)

CLEAN_DELIVERIES = f"""
SELECT order_id, runner_id, pickup AS pickup_time, km AS distance_km,
    short_minutes AS duration_min, minutes AS duration_min_corrected,
    if(delivered, NULL, note) AS cancellation
FROM {HANDOVERS}
"""

CLEAN_ORDER_ITEMS = f"SELECT * FROM {ITEMS}"

REPLACE_RATINGS = "SELECT order_id, rating FROM ratings"


def _delivery_report(wait_expr: str, duration_col: str) -> str:
    return f"""
    SELECT order_id, customer_id, runner_id, rating, pickup AS pickup_time,
        try_cast({wait_expr} AS INTEGER) AS time_btwn_order_pickup_min, {duration_col} AS duration_min,
        {rounded_ratio("km", duration_col)} AS avg_speed_km_per_min, count(pizza_id) AS num_pizzas
    FROM {ITEM_HANDOVERS} JOIN ratings USING (order_id) GROUP BY ALL
    """


DELIVERY_REPORT = _delivery_report(
    "date_sub('minute', order_time, pickup) % 60", "short_minutes"
)

DELIVERY_REPORT_CORRECTED = _delivery_report(
    "date_sub('minute', order_time, pickup)", "minutes"
)

ADD_PRODUCTS = """
SELECT pizza_id, pizza_name, toppings
FROM (FROM pizza_names UNION ALL SELECT 3, 'Supreme')
JOIN (FROM pizza_recipes UNION ALL SELECT 3, '1, 2, 3, 4, 5, 6, 7, 8, 9, 10') USING (pizza_id)
"""

ORDER_FACTS = f"""
WITH orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
        count(*) AS n_items
    FROM customer_orders GROUP BY ALL
), trips AS (
    SELECT order_id, min(pickup) AS left_at, max(km) AS distance_km, max(minutes) AS duration_min
    FROM {HANDOVERS} WHERE delivered GROUP BY ALL
), rated AS (
    SELECT order_id, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM ratings GROUP BY ALL
)
SELECT orders.*,
    CASE WHEN order_id IN (SELECT order_id FROM trips) THEN 'delivered'
         WHEN order_id IN (SELECT order_id FROM runner_orders) THEN 'cancelled'
         ELSE 'unassigned' END AS status,
    date_sub('second', order_time, left_at) AS wait_seconds, distance_km, duration_min, avg_rating
FROM orders LEFT JOIN trips USING (order_id) LEFT JOIN rated USING (order_id)
"""

MERGE_DELIVERY_UPDATES = f"""
SELECT *, NULL::TIMESTAMP AS updated_at
FROM runner_orders ANTI JOIN runner_order_updates USING (order_id)
UNION ALL
SELECT * EXCLUDE (update_id) FROM runner_order_updates QUALIFY {IS_LATEST_UPDATE}
"""

DAILY_EARNINGS_REFRESH = f"""
WITH corrected AS (
    SELECT order_id, delivered, km FROM {HANDOVERS} ANTI JOIN runner_order_updates USING (order_id)
    UNION ALL
    SELECT order_id, delivered, km FROM {UPDATES} QUALIFY {IS_LATEST_UPDATE}
), paid AS (
    SELECT order_id, 0.30 * coalesce(max(km), 0) AS pay FROM corrected WHERE delivered GROUP BY ALL
), orders AS (
    SELECT order_id, min(order_time)::DATE AS order_date, sum(coalesce(price, 0))::BIGINT AS value
    FROM customer_orders LEFT JOIN {PIZZAS} USING (pizza_id) GROUP BY ALL
)
SELECT order_date, count(*) AS n_orders, sum(value)::DECIMAL(22,2) AS revenue,
    sum(pay)::DECIMAL(24,3) AS courier_pay, sum(value - pay)::DECIMAL(24,3) AS net_earnings
FROM orders JOIN paid USING (order_id) GROUP BY ALL
"""


def _earnings_before(load_number: int, cutoff: str) -> str:
    return f"""
    WITH early_handovers AS (
        SELECT order_id, runner_id, pickup_time, distance, duration, note AS cancellation
        FROM {RAW_AND_TYPED_HANDOVERS} WHERE pickup < '{cutoff}'
    ), early_items AS (FROM customer_orders WHERE order_time < '{cutoff}'),
    early_updates AS (FROM runner_order_updates WHERE updated_at < '{cutoff}')
    SELECT {load_number} AS load_number, * FROM (
        WITH customer_orders AS (FROM early_items), runner_orders AS (FROM early_handovers),
            runner_order_updates AS (FROM early_updates)
        FROM ({DAILY_EARNINGS_REFRESH})
    )
    """


DAILY_EARNINGS_APPEND = f"""
({_earnings_before(1, "2021-05-01")})
UNION ALL ({_earnings_before(2, "2021-06-01")})
UNION ALL SELECT 3, * FROM ({DAILY_EARNINGS_REFRESH})
"""

RUNNER_PAY_ADJUSTMENTS = f"""
WITH debts AS (
    SELECT order_id, update_id, updated_at, runner_id, if(delivered, coalesce(km, 0), 0) AS paid_km
    FROM {UPDATES}
    UNION ALL SELECT order_id, NULL, NULL, runner_id, coalesce(km, 0) FROM {PAID_TRIPS}
), postings AS (
    FROM debts
    UNION ALL
    SELECT order_id, update_id, updated_at, lag(runner_id) OVER steps, -lag(paid_km) OVER steps
    FROM debts WINDOW steps AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
)
SELECT update_id, runner_id, order_id, updated_at,
    (0.30 * sum(paid_km))::DECIMAL(24,3) AS adjustment
FROM postings WHERE update_id IS NOT NULL GROUP BY ALL HAVING sum(paid_km) <> 0
"""
