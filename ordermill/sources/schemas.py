"""Declared schemas of the source tables, by table name."""

_HANDOVER_SCHEMA = (
    "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
    "cancellation string"
)

SCHEMAS = {
    # Restaurant and loyalty scheme tables.
    "purchases": "customer_id string, order_date date, product_id bigint",
    "menu": "product_id bigint, product_name string, price decimal(12,2)",
    "members": "customer_id string, join_date date",
    # Delivery service tables.
    "customer_orders": (
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
        "order_time timestamp_ntz"
    ),
    "runner_orders": _HANDOVER_SCHEMA,
    "runner_order_updates": f"update_id bigint, {_HANDOVER_SCHEMA}, updated_at timestamp_ntz",
    "runners": "runner_id bigint, registration_date date",
    "pizza_names": "pizza_id bigint, pizza_name string",
    "pizza_recipes": "pizza_id bigint, toppings string",
    "pizza_toppings": "topping_id bigint, topping_name string",
    "ratings": "order_id bigint, rating int",
}
