"""DuckDB SQL for the loyalty reports."""

from ordermill.plans.inputs_sql import MEMBER_SALES, SALES

CUSTOMER_SPEND = f"""
SELECT customer_id, sum(price)::DECIMAL(22,2) AS total_amt_spent FROM {SALES} GROUP BY ALL
"""

CUSTOMER_VISIT_DAYS = """
SELECT customer_id, count(DISTINCT order_date) AS visit_days FROM purchases GROUP BY ALL
"""

FIRST_PURCHASE = f"""
SELECT DISTINCT customer_id, product_name FROM {SALES}
QUALIFY order_date IS NOT DISTINCT FROM min(order_date) OVER (PARTITION BY customer_id)
"""

PRODUCT_POPULARITY = f"""
SELECT *, row_number() OVER (ORDER BY times_purchased DESC, product_name NULLS LAST) = 1 AS is_top
FROM (SELECT product_name, count(*) AS times_purchased FROM {SALES} GROUP BY ALL)
"""

FAVOURITE_PRODUCTS = f"""
SELECT *, 1 AS rank
FROM (SELECT customer_id, product_name, count(*) AS times_purchased FROM {SALES} GROUP BY ALL)
QUALIFY times_purchased = max(times_purchased) OVER (PARTITION BY customer_id)
"""

FIRST_PURCHASE_AS_MEMBER = f"""
SELECT customer_id, product_name FROM {MEMBER_SALES} WHERE day >= 0
QUALIFY day = min(day) OVER (PARTITION BY customer_id)
"""

LAST_PURCHASE_BEFORE_JOINING = f"""
SELECT reading, customer_id, product_name
FROM {MEMBER_SALES}
JOIN (VALUES ('on_or_before', 0), ('before', -1)) readings (reading, last_day) ON day <= last_day
QUALIFY day = max(day) OVER (PARTITION BY reading, customer_id)
"""

PRE_MEMBERSHIP_TOTALS = f"""
SELECT customer_id, count(*) AS total_items, sum(price)::DECIMAL(22,2) AS total_spent
FROM {MEMBER_SALES} WHERE day < 0 GROUP BY ALL
"""

LOYALTY_POINTS = f"""
SELECT customer_id, sum(price * if(product_name = 'sushi', 20, 10))::DECIMAL(22,2) AS points
FROM {SALES} WHERE product_name IS NOT NULL GROUP BY ALL
"""

WELCOME_WEEK_POINTS = f"""
WITH early AS (SELECT * FROM {MEMBER_SALES} WHERE order_date < DATE '2021-02-01'),
merged AS (
    SELECT DISTINCT customer_id, order_date, price, earned FROM early
    WHERE doubled OR NOT (join_date IS NULL OR product_name IS NULL OR day = 7)
)
SELECT customer_id,
    (SELECT sum(earned) FROM merged WHERE customer_id = early.customer_id)::DECIMAL(22,2) AS points,
    sum(earned)::DECIMAL(22,2) AS points_corrected
FROM early GROUP BY customer_id
"""

PURCHASE_LEDGER = f"""
SELECT customer_id, order_date, product_name, price,
    if(join_date IS NOT NULL, 'Y', 'N') AS member,
    if(order_date >= join_date, 'Y', 'N') AS member_corrected
FROM {SALES} LEFT JOIN members USING (customer_id)
"""

RANKED_PURCHASE_LEDGER = f"""
SELECT customer_id, order_date, product_name, price, if(joined, 'Y', 'N') AS member,
    if(joined, rank() OVER all_sales, NULL) AS ranking,
    if(joined, rank() OVER alike_sales, NULL) AS ranking_corrected
FROM (
    SELECT *, order_date >= join_date AS joined FROM {SALES} LEFT JOIN members USING (customer_id)
)
WINDOW all_sales AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST),
    alike_sales AS (PARTITION BY customer_id, joined ORDER BY order_date)
"""

CUSTOMER_LOYALTY_PROFILE = f"""
WITH buyers AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT order_date) AS days,
        min(order_date) AS first_visit, max(order_date) AS last_visit, sum(price) AS spent
    FROM purchases LEFT JOIN menu USING (product_id) WHERE customer_id IS NOT NULL GROUP BY ALL
), favourites AS (
    SELECT customer_id, first(product_name ORDER BY n DESC, product_name) AS favourite_product
    FROM (SELECT customer_id, product_name, count(*) AS n FROM {SALES} GROUP BY ALL)
    WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT customer_id, join_date, coalesce(n, 0) AS n_items, coalesce(days, 0) AS visit_days,
    first_visit, last_visit, coalesce(spent, 0)::DECIMAL(22,2) AS total_spent, favourite_product
FROM buyers LEFT JOIN favourites USING (customer_id) FULL JOIN members USING (customer_id)
"""

_COHORTS = """(
    SELECT date_trunc('month', join_date)::DATE AS join_month, count(*) AS size
    FROM members WHERE join_date IS NOT NULL GROUP BY ALL
)"""

MEMBERSHIP_LIFT = f"""
SELECT join_month, size AS n_members,
    count(DISTINCT (customer_id, day)) FILTER (day BETWEEN -28 AND -1) AS visits_before,
    count(DISTINCT (customer_id, day)) FILTER (day BETWEEN 0 AND 27) AS visits_after,
    coalesce(sum(price) FILTER (day BETWEEN -28 AND -1), 0)::DECIMAL(22,2) AS spend_before,
    coalesce(sum(price) FILTER (day BETWEEN 0 AND 27), 0)::DECIMAL(22,2) AS spend_after
FROM {_COHORTS} LEFT JOIN {MEMBER_SALES} ON join_month = date_trunc('month', join_date)
GROUP BY ALL
"""

MEMBER_COHORT_RETENTION = f"""
SELECT join_month, date_diff('month', join_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS n_active, size AS cohort_size, n_active / size AS retention
FROM purchases JOIN members USING (customer_id)
JOIN {_COHORTS} ON join_month = date_trunc('month', join_date)
WHERE order_date >= join_date GROUP BY join_month, months_since, size
"""

MONTHLY_POINTS_STATEMENT = f"""
WITH sales AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM {MEMBER_SALES}),
months AS (
    SELECT customer_id,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS statement_month
    FROM sales GROUP BY customer_id
)
SELECT customer_id, statement_month,
    coalesce(sum(earned) FILTER (month = statement_month), 0)::DECIMAL(22,2) AS points_earned,
    coalesce(sum(earned) FILTER (month <= statement_month), 0)::DECIMAL(22,2) AS balance
FROM months JOIN sales USING (customer_id) GROUP BY ALL
"""

VISIT_STREAKS = """
WITH visits AS (
    SELECT *,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY customer_id ORDER BY order_date) AS run
    FROM visits
), runs AS (
    SELECT customer_id, run, count(*) AS days, min(order_date) AS began, max(gap) AS gap
    FROM numbered GROUP BY ALL
)
SELECT customer_id, count(*) AS n_streaks, max(days)::INTEGER AS longest_streak,
    first(began ORDER BY days DESC, began) AS streak_start, max(gap)::INTEGER AS longest_gap
FROM runs GROUP BY ALL
"""

RFM_SCORES = f"""
WITH customers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_date) AS visit_days,
        coalesce(sum(price), 0)::DECIMAL(22,2) AS total_spent
    FROM {SALES} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
"""

PRODUCT_PAIRS = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding
    FROM (SELECT DISTINCT customer_id, order_date, product_id FROM {SALES})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_baskets,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM contents)
        / (a.holding * b.holding) AS lift
FROM contents a JOIN contents b USING (customer_id, order_date)
WHERE a.product_id < b.product_id GROUP BY a.product_id, b.product_id, a.holding, b.holding
"""
