"""DuckDB reference queries for the reports on couriers, trips and waiting times."""

from ordermill.plans.inputs_sql import (
    DELIVERED_ITEMS,
    DISTINCT_HANDOVERS,
    HANDOVERS,
    ITEM_HANDOVERS,
    PAID_TRIPS,
    PLACED_ORDERS,
    rounded_ratio,
)

DELIVERIES_BY_RUNNER = f"""
SELECT runner_id, count(*) AS n_orders FROM {HANDOVERS} WHERE delivered GROUP BY ALL
"""

RUNNER_SIGNUPS_BY_WEEK = """
SELECT printf('%02d', (dayofyear(registration_date) + 6) // 7) AS week, count(*) AS n_runners
FROM runners GROUP BY ALL
"""

RUNNER_DELIVERY_RATE = f"""
SELECT runner_id, {rounded_ratio("n - made", "n", "DECIMAL(3,2)")} AS delivered_percent,
    {rounded_ratio("100 * made", "n", "DECIMAL(5,2)")} AS delivered_percent_corrected
FROM (SELECT runner_id, count(*) AS n, count_if(delivered) AS made FROM {HANDOVERS} GROUP BY ALL)
"""

RUNNER_SCORECARD = f"""
WITH trips AS {DISTINCT_HANDOVERS},
rated AS (
    SELECT runner_id, avg(rating) AS avg_rating
    FROM (SELECT DISTINCT runner_id, order_id FROM trips WHERE delivered)
    JOIN ratings USING (order_id) WHERE rating BETWEEN 1 AND 5 GROUP BY ALL
)
SELECT runner_id, count(order_id) AS n_trips, count(*) FILTER (delivered) AS n_delivered,
    (sum(km) FILTER (delivered))::DECIMAL(20,2) AS total_km,
    median(minutes::DOUBLE) FILTER (delivered) AS median_minutes, avg_rating,
    ((min(pickup) FILTER (delivered))::DATE - registration_date)::INTEGER AS days_to_first_pickup
FROM runners LEFT JOIN trips USING (runner_id) LEFT JOIN rated USING (runner_id)
GROUP BY runner_id, registration_date, avg_rating
"""

RUNNER_WEEKLY_PAY = f"""
SELECT runner_id, date_trunc('week', pickup)::DATE AS week_start, count(*) AS n_trips,
    count(*) - count(km) AS n_unmeasured,
    coalesce(sum(km), 0)::DECIMAL(20,2) AS total_km, (0.30 * total_km)::DECIMAL(24,3) AS pay
FROM {PAID_TRIPS} GROUP BY runner_id, week_start
"""

RUNNER_SURVIVAL_CURVE = f"""
WITH worked AS (
    SELECT DISTINCT runner_id, pickup::DATE AS day FROM {HANDOVERS} WHERE pickup < '2021-07-01'
), lapses AS (
    SELECT own.runner_id, min(own.day) + 28 AS lapse FROM worked own ANTI JOIN worked later
    ON later.runner_id = own.runner_id AND later.day BETWEEN own.day + 1 AND own.day + 28
    GROUP BY ALL
), exits AS (
    SELECT date_trunc('quarter', registration_date)::DATE AS cohort,
        (least(lapse, DATE '2021-06-30') - started)::INTEGER AS tenure_days,
        count(*) FILTER (lapse <= '2021-06-30') AS n_lapsed,
        count(*) FILTER (lapse > '2021-06-30') AS n_censored
    FROM runners JOIN lapses USING (runner_id)
    JOIN (SELECT runner_id, min(day) AS started FROM worked GROUP BY ALL) USING (runner_id)
    GROUP BY ALL
)
SELECT cohort, tenure_days, n_at_risk::BIGINT AS n_at_risk, n_lapsed, n_censored,
    product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY cohort ORDER BY tenure_days) AS survival
FROM (
    SELECT *, sum(n_lapsed + n_censored) OVER longer AS n_at_risk
    FROM exits WINDOW longer AS (PARTITION BY cohort ORDER BY tenure_days DESC)
)
"""

DISTANCE_BY_CUSTOMER = f"""
SELECT customer_id, {rounded_ratio("sum(km * pairs)", "sum(pairs)")} AS avg_distance_km,
    {rounded_ratio("sum(km)", "count(*)")} AS avg_distance_km_corrected
FROM (SELECT customer_id, order_id, km, count(*) AS pairs FROM {ITEM_HANDOVERS} GROUP BY ALL)
WHERE km IS NOT NULL GROUP BY customer_id
"""

DURATION_SPREAD = f"""
SELECT max(short_minutes) - min(short_minutes) AS difference,
    max(minutes) - min(minutes) AS difference_corrected
FROM {HANDOVERS}
"""

RUNNER_SPEED = f"""
SELECT runner_id,
    round(avg(km / nullif(short_minutes, 0))::DECIMAL(30,12), 2)::DECIMAL(10,2) AS avg_speed,
    round(avg(km / nullif(minutes, 0))::DECIMAL(30,12), 2)::DECIMAL(10,2) AS avg_speed_corrected
FROM {HANDOVERS} GROUP BY ALL
"""

SPEED_OUTLIERS = f"""
WITH trips AS (
    SELECT DISTINCT order_id, runner_id, km AS distance_km, minutes AS duration_min,
        {rounded_ratio("km", "minutes")} AS speed
    FROM {HANDOVERS} WHERE delivered AND runner_id IS NOT NULL AND km > 0 AND minutes > 0
), norms AS (
    SELECT runner_id, list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_speed
    FROM trips GROUP BY ALL
)
SELECT * FROM trips JOIN norms USING (runner_id)
WHERE speed > 3 * median_speed OR 3 * speed < median_speed
"""

RUNNER_TRIP_OVERLAP = f"""
WITH trips AS (
    SELECT DISTINCT order_id, runner_id, epoch(pickup)::BIGINT AS began,
        began + 60 * minutes::BIGINT AS ended
    FROM {HANDOVERS}
    WHERE delivered AND runner_id IS NOT NULL AND pickup IS NOT NULL AND minutes > 0
), compared AS (
    SELECT a.*, count(*) > 1 AS shared, count(*) FILTER (b.began <= a.began) AS at_start
    FROM trips a JOIN trips b
        ON a.runner_id = b.runner_id AND a.began < b.ended AND b.began < a.ended
    GROUP BY ALL
), covered AS (
    SELECT *, max(ended) OVER (
        PARTITION BY runner_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM compared
)
SELECT runner_id, count(*) AS n_trips, count(*) FILTER (shared) AS n_overlapping,
    max(at_start) AS max_concurrent,
    sum(greatest(ended - greatest(began, busy_until), 0))::BIGINT AS busy_seconds
FROM covered GROUP BY ALL
"""

_ITEM_WAITS = f"""(
    SELECT order_id, runner_id, date_sub('minute', order_time, pickup) AS elapsed
    FROM {ITEM_HANDOVERS} WHERE pickup IS NOT NULL
)"""

PICKUP_MINUTES_BY_RUNNER = f"""
WITH waits AS (SELECT DISTINCT * FROM {_ITEM_WAITS}),
fields AS (SELECT DISTINCT order_id, runner_id, elapsed % 60 AS field FROM waits)
SELECT a.runner_id, avg_minutes, avg_minutes_corrected
FROM (SELECT runner_id, avg(field) AS avg_minutes FROM fields GROUP BY ALL) a
JOIN (SELECT runner_id, avg(elapsed) AS avg_minutes_corrected FROM waits GROUP BY ALL) b
    ON a.runner_id IS NOT DISTINCT FROM b.runner_id
"""

PREP_TIME_BY_ORDER_SIZE = f"""
SELECT num_pizzas, avg(field) AS avg_minutes, avg(whole) AS avg_minutes_corrected
FROM (
    SELECT count(*) AS num_pizzas, avg(elapsed % 60) AS field, avg(elapsed) AS whole
    FROM {_ITEM_WAITS} GROUP BY order_id
) GROUP BY ALL
"""

KITCHEN_BACKLOG = f"""
WITH waits AS (
    SELECT order_id, placed, min(pickup) AS collected
    FROM {PLACED_ORDERS} JOIN {HANDOVERS} USING (order_id) GROUP BY ALL HAVING collected > placed
), queues AS (
    SELECT a.order_id, a.placed, count(*) AS waiting
    FROM waits a JOIN waits b ON b.placed <= a.placed AND a.placed < b.collected GROUP BY ALL
)
SELECT date_trunc('hour', placed) AS hour_start, count(*) AS n_placed, max(waiting) AS peak_waiting
FROM queues GROUP BY ALL
"""

RATING_BY_WAIT = f"""
WITH journeys AS (
    SELECT order_id, placed, min(pickup + to_minutes(minutes)) AS arrived
    FROM {PLACED_ORDERS} JOIN {HANDOVERS} USING (order_id) WHERE delivered GROUP BY ALL
)
SELECT date_sub('minute', placed, arrived) // 10 * 10 AS band_min,
    count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
    count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
    count(*) FILTER (rating = 5) AS stars_5, avg(rating) AS avg_rating
FROM journeys JOIN ratings USING (order_id)
WHERE arrived >= placed AND rating BETWEEN 1 AND 5 GROUP BY ALL
"""

REORDER_RATE_BY_RATING = """
WITH orders AS (
    SELECT order_id, min(customer_id) AS customer, min(order_time)::DATE AS day
    FROM customer_orders GROUP BY ALL HAVING customer IS NOT NULL
), days AS (
    SELECT day, day - lag(day) OVER (ORDER BY day) AS gap FROM (SELECT DISTINCT day FROM orders)
), outcomes AS (
    SELECT (SELECT min(rating) FROM ratings WHERE order_id = o.order_id AND rating BETWEEN 1 AND 5)
            AS stars,
        EXISTS (FROM orders WHERE customer = o.customer AND day - o.day BETWEEN 1 AND 30) AS again
    FROM orders o WHERE day + 30 <= (SELECT max(day) FROM days WHERE gap <= 7)
)
SELECT stars, count(*) AS n_orders, avg(again::INTEGER) AS reorder_rate FROM outcomes GROUP BY ALL
"""

DELIVERY_TERRITORIES = f"""
WITH RECURSIVE links AS (
    SELECT customer_id, runner_id, count(DISTINCT order_id) AS shared
    FROM {DELIVERED_ITEMS} WHERE customer_id IS NOT NULL AND runner_id IS NOT NULL
    GROUP BY customer_id, runner_id
    QUALIFY shared >= 3 AND 5 * shared >= sum(shared) OVER (PARTITION BY customer_id)
), reach (runner_id, origin) AS (
    SELECT runner_id, runner_id FROM links
    UNION
    SELECT b.runner_id, origin
    FROM reach JOIN links a USING (runner_id) JOIN links b USING (customer_id)
)
SELECT 'runner' AS kind, runner_id AS party_id, min(origin) AS territory_id FROM reach GROUP BY ALL
UNION ALL
SELECT 'customer', customer_id, min(origin) FROM links JOIN reach USING (runner_id) GROUP BY ALL
"""
