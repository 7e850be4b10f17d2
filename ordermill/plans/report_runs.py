"""End-to-end loyalty and delivery pipelines that publish their reports as tables in ``output_dir``.

Runs are idempotent: each report is recomputed from the sources and replaced atomically, so a rerun
or a restart after an interruption at any point produces the same tables as a single clean run.
"""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ordermill.delivery import (
    catalogue,
    couriers,
    orders,
    ratings,
    revenue,
    tickets,
    toppings,
    trips,
    waits,
)
from ordermill.delivery.per_order import delivered_items
from ordermill.loyalty import membership, points, spending
from ordermill.plans import stored
from ordermill.plans.inputs import load
from ordermill.plans.loyalty import WELCOME_CUTOFF
from ordermill.sources.folders import resolve_output_folder
from ordermill.sources.storage import materialize, release, replace_table

# Run reports concurrently so that one report's straggler tasks do not leave the cluster idle.
CONCURRENT_REPORTS = 6


def loyalty_report_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the twelve loyalty reports and return the row count of each output table."""
    purchases, menu, members = tables = load(
        spark, source_dir, "purchases", "menu", "members"
    )
    reports = {
        "customer_spend": spending.customer_spend(purchases, menu),
        "customer_visit_days": spending.customer_visit_days(purchases),
        "first_purchase": spending.first_purchase(purchases, menu),
        "product_popularity": spending.product_popularity(purchases, menu),
        "favourite_products": spending.favourite_products(purchases, menu),
        "first_purchase_as_member": membership.first_purchase_as_member(*tables),
        "last_purchase_before_joining": membership.last_purchase_before_joining(
            *tables
        ),
        "pre_membership_totals": membership.pre_membership_totals(*tables),
        "loyalty_points": points.loyalty_points(purchases, menu),
        "welcome_week_points": points.welcome_week_points(*tables, WELCOME_CUTOFF),
        "purchase_ledger": membership.purchase_ledger(*tables),
        "ranked_purchase_ledger": membership.ranked_purchase_ledger(*tables),
    }
    return _row_counts(
        _publish(spark, reports, resolve_output_folder(spark, output_dir))
    )


def delivery_report_run(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the logs, load the ratings, publish the delivery reports and extend the catalogue.

    Reports read the cleaned logs from storage, so the raw text is parsed only once. Reports on
    delivered items share one materialized join. Returns the row count of each output table.
    """
    folder = resolve_output_folder(spark, output_dir)
    # Load all seven tables up front so that a missing column fails the run before any write.
    items, deliveries, runners, _ = load(
        spark, source_dir, "items", "deliveries", "runners", "ratings"
    )
    pizza_tables = load(
        spark, source_dir, "pizza_names", "pizza_recipes", "pizza_toppings"
    )

    outputs = _publish(
        spark, {"clean_order_items": items, "clean_deliveries": deliveries}, folder
    )
    logs = outputs["clean_order_items"], outputs["clean_deliveries"]
    outputs["replace_ratings"] = stored.replace_ratings(spark, source_dir, folder)
    delivered = materialize(delivered_items(*logs).drop("order_id", "order_time"))
    reports = _delivery_reports(
        *logs, delivered, outputs["replace_ratings"], runners, *pizza_tables
    )
    outputs |= _publish(spark, reports, folder)
    release(delivered)
    updated_catalogue = stored.add_products(spark, source_dir, folder)
    outputs["add_products"] = replace_table(updated_catalogue, folder, "add_products")
    return _row_counts(outputs)


def _delivery_reports(
    items: DataFrame,
    deliveries: DataFrame,
    delivered: DataFrame,
    stored_ratings: DataFrame,
    runners: DataFrame,
    names: DataFrame,
    recipes: DataFrame,
    topping_names: DataFrame,
) -> dict[str, DataFrame]:
    return {
        "order_totals": orders.order_totals(items),
        "deliveries_by_runner": couriers.deliveries_by_runner(deliveries),
        "delivered_by_product": orders.delivered_by_product(delivered, names),
        "customer_product_mix": orders.customer_product_mix(delivered, names),
        "largest_delivery": orders.largest_delivery(items, deliveries),
        "modification_breakdown": orders.modification_breakdown(delivered),
        "fully_modified_items": orders.fully_modified_items(delivered),
        "volume_by_hour": orders.volume_by_hour(items),
        "volume_by_weekday": orders.volume_by_weekday(items),
        "runner_signups_by_week": couriers.runner_signups_by_week(runners),
        "pickup_minutes_by_runner": waits.pickup_minutes_by_runner(items, deliveries),
        "prep_time_by_order_size": waits.prep_time_by_order_size(items, deliveries),
        "distance_by_customer": trips.distance_by_customer(items, deliveries),
        "duration_spread": trips.duration_spread(deliveries),
        "runner_speed": trips.runner_speed(deliveries),
        "runner_delivery_rate": couriers.runner_delivery_rate(deliveries),
        "recipe_ingredients": catalogue.recipe_ingredients(
            recipes, names, topping_names
        ),
        "top_extra": toppings.top_extra(items, topping_names),
        "top_exclusion": toppings.top_exclusion(items, topping_names),
        "order_item_modifiers": tickets.order_item_modifiers(items),
        "gross_revenue": revenue.gross_revenue(delivered, names),
        "revenue_with_extras": revenue.revenue_with_extras(delivered, names),
        "delivery_report": ratings.delivery_report(items, deliveries, stored_ratings),
        "net_earnings": revenue.net_earnings(items, deliveries, names),
    }


def _publish(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently and return the output tables, keyed by report name."""

    @inheritable_thread_target(spark)
    def write_report(name: str) -> DataFrame:
        return replace_table(reports[name], folder, name)

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        return dict(zip(reports, pool.map(write_report, reports)))


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    counts = [
        table.select(lit(name).alias("report"), count("*").alias("n_rows"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
