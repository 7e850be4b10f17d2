"""Reports on the restaurant and its loyalty scheme."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.loyalty import customers, membership, points, products, spending
from ordermill.plans.inputs import load

# The welcome campaign is settled at the end of January.
WELCOME_CUTOFF = date(2021, 2, 1)


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute total spend per customer."""
    return spending.customer_spend(*load(spark, source_dir, "purchases", "menu"))


def customer_visit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct visit days per customer."""
    return spending.customer_visit_days(*load(spark, source_dir, "purchases"))


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products that each customer bought on their first purchase date."""
    return spending.first_purchase(*load(spark, source_dir, "purchases", "menu"))


def product_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchases per product and identify the best seller."""
    return spending.product_popularity(*load(spark, source_dir, "purchases", "menu"))


def favourite_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's most frequently purchased products."""
    return spending.favourite_products(*load(spark, source_dir, "purchases", "menu"))


def first_purchase_as_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's first purchase after joining."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return membership.first_purchase_as_member(*tables)


def last_purchase_before_joining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each member's last purchase before joining."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return membership.last_purchase_before_joining(*tables)


def pre_membership_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each member's item count and spend before joining."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return membership.pre_membership_totals(*tables)


def loyalty_points(
    spark: SparkSession, source_dir: str, customer_ids: Collection[str] | None = None
) -> DataFrame:
    """Compute points earned per customer, optionally filtered to ``customer_ids``."""
    return points.loyalty_points(
        *load(spark, source_dir, "purchases", "menu"), customer_ids
    )


def welcome_week_points(
    spark: SparkSession, source_dir: str, cutoff: date = WELCOME_CUTOFF
) -> DataFrame:
    """Compute members' points up to ``cutoff``, with double points in their first week."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return points.welcome_week_points(*tables, cutoff)


def purchase_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich every purchase with its product, price and membership flags."""
    return membership.purchase_ledger(
        *load(spark, source_dir, "purchases", "menu", "members")
    )


def ranked_purchase_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all purchases, with member purchases ranked by date."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return membership.ranked_purchase_ledger(*tables)


def customer_loyalty_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each customer's membership, visits, spend and favourite product."""
    tables = load(spark, source_dir, "purchases", "menu", "members")
    return customers.customer_loyalty_profile(*tables)


def membership_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare members' visits and spend in the four weeks before and after joining."""
    return membership.membership_lift(
        *load(spark, source_dir, "purchases", "menu", "members")
    )


def member_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute purchase retention for each monthly cohort of new members."""
    return membership.member_cohort_retention(
        *load(spark, source_dir, "purchases", "members")
    )


def monthly_points_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each member's monthly points and running balance."""
    return points.monthly_points_statement(
        *load(spark, source_dir, "purchases", "menu", "members")
    )


def visit_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each customer's longest daily visit streak and longest gap between visits."""
    return customers.visit_streaks(*load(spark, source_dir, "purchases"))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(*load(spark, source_dir, "purchases", "menu"))


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of products purchased in the same visit."""
    return products.product_pairs(*load(spark, source_dir, "purchases", "menu"))


def next_visit_product_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products based on customers' product transitions between consecutive visits."""
    return products.next_visit_product_rank(
        *load(spark, source_dir, "purchases", "menu")
    )


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each product's distinct customer count, per month and overall."""
    return products.approx_product_reach(*load(spark, source_dir, "purchases"))
