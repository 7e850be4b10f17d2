"""DuckDB reference queries for the reports on recipes, toppings and order items."""

from ordermill.plans.inputs_sql import HANDOVERS, ITEMS, parse_id_list

_PARSED_ITEMS = f"""parsed AS MATERIALIZED (
    SELECT row_number() OVER () AS item, order_id, pizza_id, order_time::DATE AS order_date,
        {parse_id_list("exclusions")} AS excluded, {parse_id_list("extras")} AS added,
        {parse_id_list("toppings")} AS recipe
    FROM customer_orders LEFT JOIN pizza_recipes USING (pizza_id)
)"""

_PORTIONS = """portions AS (
    SELECT * FROM (
        SELECT *, unnest(list_filter(recipe, lambda t: t NOT IN excluded) || added) AS topping_id
        FROM parsed
    ) JOIN pizza_toppings USING (topping_id)
)"""


def _most_requested_topping_sql(column: str) -> str:
    return f"""
    SELECT topping_name, count(*) AS n_requests
    FROM (SELECT unnest({parse_id_list(column)}) AS topping_id FROM customer_orders)
    JOIN pizza_toppings USING (topping_id)
    GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1
    """


def _label_section(prefix: str, column: str) -> str:
    return f"""(
        SELECT item, '{prefix}' || string_agg(topping_name, ', ' ORDER BY place) AS text
        FROM (SELECT item, unnest({column}) AS topping_id, generate_subscripts({column}, 1) AS place
              FROM parsed)
        JOIN pizza_toppings USING (topping_id) GROUP BY item
    )"""


RECIPE_INGREDIENTS = f"""
SELECT pizza_name,
    coalesce(string_agg(topping_name, ', ' ORDER BY pizza_id, place), '') AS ingredients
FROM (
    SELECT pizza_id, unnest(ids) AS topping_id, generate_subscripts(ids, 1) AS place
    FROM (SELECT pizza_id, {parse_id_list("toppings")} AS ids FROM pizza_recipes)
) JOIN pizza_names USING (pizza_id) JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
"""

TOP_EXTRA = _most_requested_topping_sql("extras")

TOP_EXCLUSION = _most_requested_topping_sql("exclusions")

TOPPING_REQUEST_RATES = f"""
WITH {_PARSED_ITEMS},
sized AS (SELECT *, count(*) OVER (PARTITION BY pizza_id) AS ordered FROM parsed),
requests AS (
    SELECT *, 'extra' AS kind, unnest(added) AS topping_id FROM sized
    UNION ALL
    SELECT *, 'exclusion', unnest(excluded) FROM sized
)
SELECT pizza_id, topping_id, kind, count(DISTINCT item) AS n_items,
    n_items / min(ordered) AS share, bool_or(topping_id IN recipe) AS in_recipe
FROM requests JOIN pizza_toppings USING (topping_id)
WHERE pizza_id IS NOT NULL GROUP BY pizza_id, topping_id, kind
"""

INGREDIENT_USAGE = f"""
WITH {_PARSED_ITEMS}, {_PORTIONS}
SELECT order_date, topping_id, topping_name, count(*) AS n_portions FROM portions
WHERE order_id IN (SELECT order_id FROM {HANDOVERS} WHERE delivered) GROUP BY ALL
"""

FREQUENT_EXTRA_SETS = f"""
WITH RECURSIVE {_PARSED_ITEMS},
contents AS MATERIALIZED (
    SELECT DISTINCT item, topping_id FROM (SELECT item, unnest(added) AS topping_id FROM parsed)
    JOIN pizza_toppings USING (topping_id)
), sets (ids, holders) AS (
    SELECT []::BIGINT[], list(DISTINCT item) FROM contents
    UNION ALL
    SELECT list_append(ids, topping_id), list(item)
    FROM (SELECT ids, unnest(holders) AS item FROM sets) JOIN contents USING (item)
    WHERE len(ids) = 0 OR topping_id > ids[-1] GROUP BY ids, topping_id
    HAVING count(*) >= 10 AND 100 * count(*) >= (SELECT count(DISTINCT item) FROM contents)
)
SELECT array_to_string(ids, ', ') AS topping_ids, len(ids)::INTEGER AS set_size,
    len(holders) AS n_baskets
FROM sets WHERE len(ids) > 0
"""

ORDER_ITEM_MODIFIERS = f"""
SELECT order_id, row_number() OVER within_order::INTEGER AS pizza_number_in_order,
    string_split(item.exclusions, ', ') AS exclusions, string_split(item.extras, ', ') AS extras
FROM {ITEMS} item
WINDOW within_order AS (
    PARTITION BY order_id
    ORDER BY pizza_id NULLS LAST, item.exclusions NULLS LAST, item.extras NULLS LAST
)
"""

ORDER_ITEM_LABELS = f"""
WITH {_PARSED_ITEMS}
SELECT order_id, list_aggregate([pizza_name, less.text, more.text], 'string_agg', '') AS order_item
FROM parsed JOIN pizza_names USING (pizza_id)
LEFT JOIN {_label_section(" - Exclude ", "excluded")} less USING (item)
LEFT JOIN {_label_section(" - Extra ", "added")} more USING (item)
"""

KITCHEN_INGREDIENT_LISTS = f"""
WITH {_PARSED_ITEMS}, {_PORTIONS},
lists AS (
    SELECT item,
        string_agg(if(n > 1, n || 'x ', '') || topping_name, ', ' ORDER BY topping_name) AS text
    FROM (SELECT item, topping_name, count(*) AS n FROM portions GROUP BY ALL) GROUP BY item
)
SELECT order_id, pizza_id, coalesce(text, '') AS ingredients
FROM parsed LEFT JOIN lists USING (item)
"""
