"""Customer ratings and their relationship to wait times and couriers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lit,
    to_date,
    unix_date,
)

from ordermill.delivery.cleaning import VALID_RATINGS
from ordermill.delivery.per_order import (
    summarise_handovers,
    summarise_items,
    summarise_ratings,
)
from ordermill.delivery.trips import rounded_speed
from ordermill.functions.numbers import weighted_mean
from ordermill.functions.times import elapsed, minute_component, whole_minutes_between
from ordermill.operators.effects import fit_crossed_effects
from ordermill.operators.hot_keys import Join, apply_with_skew_handling
from ordermill.operators.periods import get_observed_date_range
from ordermill.sources.storage import materialize

_REPORT_COLUMNS = [
    "order_id",
    "customer_id",
    "runner_id",
    "rating",
    "pickup_time",
    "time_btwn_order_pickup_min",
    "duration_min",
    "avg_speed_km_per_min",
    "num_pizzas",
]


def delivery_report(
    items: DataFrame, deliveries: DataFrame, ratings: DataFrame, corrected: bool = False
) -> DataFrame:
    """Report each rated order's customer, courier, rating, timing, speed and size.

    An order has one row per combination of its ratings, handovers and items that is distinct in
    the reported columns; duplicates multiply ``num_pizzas``. By default, the wait time drops whole
    hours and the duration is parsed from two characters, matching the original report. Set
    ``corrected`` to use the full values.
    """
    duration_col = "duration_min_corrected" if corrected else "duration_min"
    total_minutes = whole_minutes_between(col("start"), col("end"))
    wait_minutes = (
        total_minutes if corrected else minute_component(total_minutes)
    ).try_cast("int")

    def build_report(
        join: Join, items: DataFrame, deliveries: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        item_counts = items.groupBy("order_id", "customer_id", "order_time").agg(
            F.count("pizza_id").alias("n_pizzas")
        )
        trips = deliveries.groupBy(
            "order_id", "runner_id", "pickup_time", "distance_km", duration_col
        )
        # Compute columns that depend on only one side before the join fans out.
        trip_cols = {
            "end": elapsed(col("pickup_time")),
            "speed": rounded_speed(duration_col),
        }
        item_counts = item_counts.withColumn("start", elapsed(col("order_time")))
        order_trips = (
            join(item_counts, trips.count().withColumns(trip_cols))
            .groupBy(
                "order_id",
                "customer_id",
                "runner_id",
                "pickup_time",
                wait_minutes.alias("time_btwn_order_pickup_min"),
                col(duration_col).alias("duration_min"),
                col("speed").alias("avg_speed_km_per_min"),
            )
            .agg(F.sum(col("n_pizzas") * col("count")).alias("n_pizzas"))
        )
        rated_trips = join(order_trips, ratings.groupBy("order_id", "rating").count())
        return rated_trips.withColumn("num_pizzas", col("n_pizzas") * col("count"))

    report = apply_with_skew_handling(
        [items, deliveries, ratings], "order_id", build_report, paired=True
    )
    return report.select(_REPORT_COLUMNS)


def rating_by_wait(
    items: DataFrame, deliveries: DataFrame, ratings: DataFrame, band_minutes: int = 10
) -> DataFrame:
    """Count valid ratings by star value and order-to-delivery time, binned by ``band_minutes``."""
    star_counts = {
        f"stars_{stars}": count_if(col("rating") == stars) for stars in VALID_RATINGS
    }
    order_ratings = summarise_ratings(
        ratings, *(count.alias(name) for name, count in star_counts.items())
    )
    wait_minutes = whole_minutes_between(col("order_time"), col("arrival"))
    return (
        summarise_items(items)
        .join(summarise_handovers(deliveries), "order_id")
        .filter(col("arrival") >= col("order_time"))
        .join(order_ratings, "order_id")
        .groupBy((wait_minutes - wait_minutes % band_minutes).alias("band_min"))
        .agg(
            *(F.sum(name).alias(name) for name in star_counts),
            (F.sum("total_stars") / F.sum("n_ratings")).alias("avg_rating"),
        )
    )


def reorder_rate_by_rating(
    items: DataFrame,
    ratings: DataFrame,
    window_days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the customer reorder rate, grouped by each order's lowest valid rating.

    ``stars`` is null for unrated orders. A reorder is an order placed 1 to ``window_days`` days
    later. Orders whose window extends past ``last_day`` (by default the end of the observed
    period) are excluded. The window function runs over daily counts, not individual orders.
    """
    day = col("day")
    orders = summarise_items(items).dropna(subset=["customer_id", "order_time"])
    daily_counts = materialize(
        orders.join(
            summarise_ratings(ratings, F.min("rating").alias("stars")),
            "order_id",
            "left",
        )
        .groupBy("customer_id", unix_date(to_date("order_time")).alias("day"), "stars")
        .count()
    )
    last_day = (
        last_day or get_observed_date_range(daily_counts, date_from_unix_date(day))[1]
    )
    reorder_window = (
        Window.partitionBy("customer_id").orderBy(day).rangeBetween(1, window_days)
    )
    return (
        daily_counts.withColumn("reordered", F.count("*").over(reorder_window) > 0)
        .filter(day + window_days <= unix_date(lit(last_day).cast("date")))
        .groupBy("stars")
        .agg(
            F.sum("count").alias("n_orders"),
            weighted_mean(col("reordered"), col("count")).alias("reorder_rate"),
        )
    )


def adjusted_runner_ratings(
    items: DataFrame, deliveries: DataFrame, ratings: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Compute courier ratings adjusted for customer rating bias.

    A rating is modelled as the global mean plus a courier effect plus a customer effect.
    ``penalty`` shrinks the effects toward zero with a weight equivalent to that many ratings.
    """
    n_ratings = col("n_ratings")
    total_stars = col("total_stars")
    pair_totals = materialize(
        summarise_items(items)
        .join(summarise_handovers(deliveries), "order_id")
        .join(summarise_ratings(ratings), "order_id")
        .dropna(subset=["runner_id", "customer_id"])
        .groupBy("runner_id", "customer_id")
        .agg(
            F.sum(n_ratings).alias("n_ratings"), F.sum(total_stars).alias("total_stars")
        )
    )
    mean_rating = F.sum(total_stars) / F.sum(n_ratings)
    global_mean = lit(pair_totals.agg(mean_rating).first()[0]).cast("double")
    residuals = pair_totals.select(
        "runner_id", "customer_id", n_ratings, total_stars - n_ratings * global_mean
    )
    effects = fit_crossed_effects(
        residuals.toDF("subject", "rater", "n", "total"), penalty
    )
    adjusted_ratings = effects.select(
        col("subject").alias("runner_id"),
        (global_mean + col("effect")).alias("adjusted_rating"),
    )
    return (
        pair_totals.groupBy("runner_id")
        .agg(F.sum(n_ratings).alias("n_ratings"), mean_rating.alias("avg_rating"))
        .join(adjusted_ratings, "runner_id")
    )
