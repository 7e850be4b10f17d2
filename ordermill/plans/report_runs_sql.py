"""DuckDB SQL for the output row counts of the loyalty and delivery pipelines."""

from ordermill.plans import (
    couriers_sql,
    kitchen_sql,
    loyalty_sql,
    orders_sql,
    stored_sql,
)


def _row_counts(**reports: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})"
        for name, sql in reports.items()
    )


LOYALTY_REPORT_RUN = _row_counts(
    customer_spend=loyalty_sql.CUSTOMER_SPEND,
    customer_visit_days=loyalty_sql.CUSTOMER_VISIT_DAYS,
    first_purchase=loyalty_sql.FIRST_PURCHASE,
    product_popularity=loyalty_sql.PRODUCT_POPULARITY,
    favourite_products=loyalty_sql.FAVOURITE_PRODUCTS,
    first_purchase_as_member=loyalty_sql.FIRST_PURCHASE_AS_MEMBER,
    last_purchase_before_joining=loyalty_sql.LAST_PURCHASE_BEFORE_JOINING,
    pre_membership_totals=loyalty_sql.PRE_MEMBERSHIP_TOTALS,
    loyalty_points=loyalty_sql.LOYALTY_POINTS,
    welcome_week_points=loyalty_sql.WELCOME_WEEK_POINTS,
    purchase_ledger=loyalty_sql.PURCHASE_LEDGER,
    ranked_purchase_ledger=loyalty_sql.RANKED_PURCHASE_LEDGER,
)

DELIVERY_REPORT_RUN = _row_counts(
    clean_deliveries=stored_sql.CLEAN_DELIVERIES,
    clean_order_items=stored_sql.CLEAN_ORDER_ITEMS,
    order_totals=orders_sql.ORDER_TOTALS,
    deliveries_by_runner=couriers_sql.DELIVERIES_BY_RUNNER,
    delivered_by_product=orders_sql.DELIVERED_BY_PRODUCT,
    customer_product_mix=orders_sql.CUSTOMER_PRODUCT_MIX,
    largest_delivery=orders_sql.LARGEST_DELIVERY,
    modification_breakdown=orders_sql.MODIFICATION_BREAKDOWN,
    fully_modified_items=orders_sql.FULLY_MODIFIED_ITEMS,
    volume_by_hour=orders_sql.VOLUME_BY_HOUR,
    volume_by_weekday=orders_sql.VOLUME_BY_WEEKDAY,
    runner_signups_by_week=couriers_sql.RUNNER_SIGNUPS_BY_WEEK,
    pickup_minutes_by_runner=couriers_sql.PICKUP_MINUTES_BY_RUNNER,
    prep_time_by_order_size=couriers_sql.PREP_TIME_BY_ORDER_SIZE,
    distance_by_customer=couriers_sql.DISTANCE_BY_CUSTOMER,
    duration_spread=couriers_sql.DURATION_SPREAD,
    runner_speed=couriers_sql.RUNNER_SPEED,
    runner_delivery_rate=couriers_sql.RUNNER_DELIVERY_RATE,
    recipe_ingredients=kitchen_sql.RECIPE_INGREDIENTS,
    top_extra=kitchen_sql.TOP_EXTRA,
    top_exclusion=kitchen_sql.TOP_EXCLUSION,
    order_item_modifiers=kitchen_sql.ORDER_ITEM_MODIFIERS,
    gross_revenue=orders_sql.GROSS_REVENUE,
    revenue_with_extras=orders_sql.REVENUE_WITH_EXTRAS,
    replace_ratings=stored_sql.REPLACE_RATINGS,
    delivery_report=stored_sql.DELIVERY_REPORT,
    net_earnings=orders_sql.NET_EARNINGS,
    add_products=stored_sql.ADD_PRODUCTS,
)
