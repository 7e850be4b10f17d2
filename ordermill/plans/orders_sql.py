"""DuckDB SQL for the order volume and revenue reports."""

from ordermill.plans.inputs_sql import DELIVERED_ITEMS, HANDOVERS, PIZZAS, PLACED_ORDERS

_DELIVERED_PIZZAS = f"(SELECT * FROM {DELIVERED_ITEMS} JOIN {PIZZAS} USING (pizza_id))"

ORDER_TOTALS = """
SELECT count(pizza_id) AS n_items, count(DISTINCT order_id) AS n_orders FROM customer_orders
"""

DELIVERED_BY_PRODUCT = f"""
SELECT pizza_name, count(*) AS n_items FROM {_DELIVERED_PIZZAS} GROUP BY ALL
"""

CUSTOMER_PRODUCT_MIX = f"""
SELECT customer_id, pizza_name, count(*) AS n_items FROM {_DELIVERED_PIZZAS} GROUP BY ALL
"""

LARGEST_DELIVERY = f"""
SELECT order_id, count(*) AS num_pizzas_ordered FROM {DELIVERED_ITEMS}
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
"""

MODIFICATION_BREAKDOWN = f"""
SELECT customer_id,
    if(coalesce(exclusions, extras) IS NULL, 'unmodified', 'modified') AS modification_status,
    count(*) AS n_items
FROM {DELIVERED_ITEMS} GROUP BY ALL
"""

FULLY_MODIFIED_ITEMS = f"""
SELECT 'exclusions and extras' AS modification_status, count(exclusions || extras) AS n_items
FROM {DELIVERED_ITEMS} HAVING n_items > 0
"""

VOLUME_BY_HOUR = """
SELECT hour(order_time)::INTEGER AS hour, count(*) AS n_items FROM customer_orders GROUP BY ALL
"""

VOLUME_BY_WEEKDAY = """
SELECT dayofweek(order_time)::INTEGER AS dow, count(*) AS n_items FROM customer_orders GROUP BY ALL
"""

GROSS_REVENUE = f"SELECT sum(price)::DECIMAL(22,2) AS revenue FROM {_DELIVERED_PIZZAS}"

REVENUE_WITH_EXTRAS = f"""
WITH charged AS (
    SELECT price, string_split(extras, ', ') AS listed,
        count(extras) OVER (PARTITION BY pizza_name) > 0 AS name_has_extras
    FROM {_DELIVERED_PIZZAS}
)
SELECT (sum(price + coalesce(length(array_to_string(listed, '')), 0))
        FILTER (name_has_extras))::DECIMAL(22,2) AS revenue,
    sum(price + coalesce(len(listed), 0))::DECIMAL(22,2) AS revenue_corrected
FROM charged
"""

NET_EARNINGS = f"""
SELECT sum(value - 0.30 * km)::DECIMAL(24,3) AS net_earnings
FROM (SELECT order_id, km, sum(price)::BIGINT AS value FROM {_DELIVERED_PIZZAS} GROUP BY ALL)
"""

REVENUE_ROLLUP = f"""
SELECT ['month_pizza', 'month', 'pizza', 'total'][1 + grouping(order_month, pizza_name)] AS level,
    order_month, pizza_name, count(*) AS n_items, count(DISTINCT customer_id) AS n_customers,
    sum(price)::DECIMAL(22,2) AS revenue
FROM (SELECT *, date_trunc('month', order_time)::DATE AS order_month FROM {_DELIVERED_PIZZAS})
GROUP BY CUBE (order_month, pizza_name) HAVING n_items > 0
"""

REVENUE_LOST_TO_CANCELLATIONS = f"""
WITH cancelled AS (
    SELECT order_id,
        min(nullif(regexp_extract(note, '([^[:space:]]+) Cancellation$', 1), '')) AS cause
    FROM {HANDOVERS} GROUP BY ALL HAVING count_if(delivered) = 0
)
SELECT date_trunc('month', placed)::DATE AS order_month, cause,
    count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
    sum(coalesce(price, 0))::DECIMAL(22,2) AS lost_revenue
FROM customer_orders JOIN cancelled USING (order_id) JOIN {PLACED_ORDERS} USING (order_id)
LEFT JOIN {PIZZAS} USING (pizza_id) GROUP BY ALL
"""
