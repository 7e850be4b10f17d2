"""DuckDB SQL fragments for the cleaned inputs, shared by the reference queries."""


def integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL to parse an integer with optional surrounding spaces, yielding null if invalid."""
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_integer} THEN try_cast({expr} AS {sql_type}) END"


def parse_id_list(expr: str) -> str:
    """Build SQL to extract the valid integers from a comma-separated list, preserving order."""
    elements = f"list_transform(string_split({expr}, ', '), lambda e: {integer('e')})"
    return f"coalesce(list_filter({elements}, lambda i: i IS NOT NULL), [])"


def rounded_ratio(
    numerator: str, denominator: str, sql_type: str = "DECIMAL(10,2)"
) -> str:
    """Build SQL to divide a decimal (scale <= 2) by an integer, rounded exactly to two places."""
    n = f"(({numerator}) * 100)::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = (
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    )
    return f"(({hundredths})::DECIMAL(20,0) * 0.01)::{sql_type}"


def _parse_handover_log(table: str, extra_columns: str = "") -> str:
    return f"""(
        SELECT order_id, runner_id,
            CASE WHEN regexp_full_match(pickup_time, '[0-9-]{{10}} [0-9:]{{8}}')
                  AND year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = pickup_time
                 THEN parsed END AS pickup,
            try_cast(trim(replace(distance, 'km', '')) AS DECIMAL(10,2)) AS km,
            {integer("duration[1:2]", "INTEGER")} AS short_minutes,
            try_cast(regexp_extract(duration, '^[0-9]+') AS INTEGER) AS minutes,
            NOT coalesce(ends_with(cancellation, 'Cancellation'), false) AS delivered,
            cancellation AS note {extra_columns}
        FROM (SELECT *, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS parsed FROM {table})
    )"""


HANDOVERS = _parse_handover_log("runner_orders")
RAW_AND_TYPED_HANDOVERS = _parse_handover_log(
    "runner_orders", ", pickup_time, distance, duration"
)
DISTINCT_HANDOVERS = _parse_handover_log("(SELECT DISTINCT * FROM runner_orders)")
UPDATES = _parse_handover_log(
    "(SELECT DISTINCT * FROM runner_order_updates)", ", updated_at, update_id"
)
IS_LATEST_UPDATE = "row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1"
PAID_TRIPS = f"""(
    SELECT * FROM {HANDOVERS} WHERE delivered
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY km DESC, pickup, runner_id) = 1
)"""

ITEMS = """(
    SELECT * REPLACE (
        CASE WHEN exclusions NOT IN ('', 'null') THEN exclusions END AS exclusions,
        CASE WHEN extras NOT IN ('', 'null') THEN extras END AS extras)
    FROM customer_orders
)"""
ITEM_HANDOVERS = f"(SELECT * FROM {ITEMS} JOIN {HANDOVERS} USING (order_id))"
DELIVERED_ITEMS = f"(SELECT * FROM {ITEM_HANDOVERS} WHERE delivered)"
PLACED_ORDERS = (
    "(SELECT order_id, min(order_time) AS placed FROM customer_orders GROUP BY ALL)"
)
PIZZAS = """(
    SELECT * FROM pizza_names
    LEFT JOIN (VALUES ('Meatlovers', 12), ('Vegetarian', 10)) prices (pizza_name, price)
    USING (pizza_name)
)"""

SALES = "(SELECT * FROM purchases JOIN menu USING (product_id))"
MEMBER_SALES = f"""(
    SELECT *, order_date - join_date AS day,
        coalesce(product_name = 'sushi' OR day BETWEEN 0 AND 6, false) AS doubled,
        price * if(doubled, 20, 10) AS earned
    FROM {SALES} JOIN members USING (customer_id)
    WHERE order_date IS NOT NULL
)"""
