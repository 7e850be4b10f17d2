"""Test model accuracy on holdout data and check for data leakage from after the cutoff."""

import logging
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordermill.functions.times import start_of_day
from ordermill.models import recommendations
from ordermill.models.arrival import delivery_eta_model
from ordermill.models.demand import hourly_demand_forecast
from ordermill.models.evaluation import evaluate_risk_scores
from ordermill.models.lapse import customer_lapse_model
from ordermill.models.linear import fit_logistic_regression
from ordermill.models.membership_effect import membership_effect_model
from ordermill.models.order_risk import cancellation_risk_model, low_rating_model
from ordermill.models.recommendations import product_recommendations
from ordermill.models.segments import customer_taste_segments
from ordermill.models.trip_duration import trip_duration_model
from ordermill.plans import inputs, models
from ordermill.plans.inputs_sql import HANDOVERS, PLACED_ORDERS, SALES
from ordermill.plans.models import FORECAST_CUTOFF, MODEL_CUTOFF
from ordermill.sources.storage import read_stored_table
from tests.comparison import assert_rows_equal, fetch_sql_rows

# SQL for the holdout rows each model must predict, with their ground-truth labels.
HOLDOUT_QUERIES = {
    "trip_duration_model": f"""
        SELECT order_id, minutes FROM {HANDOVERS} WHERE delivered
        QUALIFY count(*) OVER (PARTITION BY order_id) = 1
            AND km > 0 AND minutes > 0 AND pickup >= '2021-05-01'""",
    "cancellation_risk_model": f"""
        SELECT order_id, NOT bool_or(delivered) FROM {PLACED_ORDERS}
        JOIN {HANDOVERS} USING (order_id) WHERE placed >= '2021-05-01' GROUP BY ALL""",
    "low_rating_model": f"""
        SELECT order_id, min(rating) <= 2 FROM {PLACED_ORDERS}
        JOIN runner_orders USING (order_id) JOIN ratings USING (order_id)
        WHERE placed >= '2021-05-01' AND rating BETWEEN 1 AND 5 GROUP BY ALL""",
    "customer_lapse_model": """
        SELECT customer_id, NOT bool_or(order_date BETWEEN '2021-05-01' AND '2021-06-29')
        FROM purchases WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING min(order_date) < '2021-05-01'""",
    "hourly_demand_forecast": """
        SELECT hour, count(order_id)
        FROM range(TIMESTAMP '2021-06-01', TIMESTAMP '2021-06-29', INTERVAL 1 HOUR) hours (hour)
        LEFT JOIN customer_orders ON date_trunc('hour', order_time) = hour GROUP BY ALL""",
}


@pytest.fixture
def load(spark, typical_dir):
    return lambda *names: inputs.load(spark, typical_dir, *names)


def assert_same_predictions(*backtests):
    first, second = (
        {row[0]: row[-1] for row in backtest.predictions.collect()}
        for backtest in backtests
    )
    assert first == pytest.approx(second, abs=1e-6)


def overwrite_holdout_values(backtest, df, column, value):
    """Return ``df`` with ``column`` set to ``value`` for every holdout order."""
    holdout_orders = backtest.predictions.select(
        "order_id", lit(True).alias("held_out")
    )
    updated_col = when(col("held_out"), value).otherwise(col(column))
    return df.join(holdout_orders, "order_id", "left").withColumn(column, updated_col)


def test_auc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (False, 0.6)]
    metrics = evaluate_risk_scores(
        spark.createDataFrame(rows, "bad boolean, risk double"), "bad"
    )
    assert metrics.first() == pytest.approx((5, 4.5 / 6, 0.48, 0.4))


def test_auc_distinguishes_nearly_equal_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.random(2_000) < 0.3
    scores = 0.5 + (rng.integers(0, 500, 2_000) + 100 * labels) * 1e-12
    df = spark.createDataFrame(
        zip(labels.tolist(), scores.tolist()), "bad boolean, risk double"
    )
    expected_auc = (
        1 + np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean()
    ) / 2
    assert evaluate_risk_scores(df, "bad").first().area_under_roc == pytest.approx(
        expected_auc
    )


@pytest.mark.parametrize("name", HOLDOUT_QUERIES)
def test_model_predicts_every_holdout_row(spark, typical_dir, name):
    predictions = getattr(models, name)(spark, typical_dir).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        fetch_sql_rows(typical_dir, HOLDOUT_QUERIES[name]),
    )
    assert all(0 <= row[2] < 10_000 for row in predictions)


def test_logistic_regression_predicts_low_risk_without_positive_labels(spark):
    df = spark.range(98)
    assert (
        df.select(fit_logistic_regression(df, lit(False), [col("id")])).first()[0]
        == 0.01
    )


def test_trip_duration(load):
    [deliveries] = load("deliveries")
    backtest = trip_duration_model(deliveries, MODEL_CUTOFF)
    metrics = backtest.quality.first()
    assert metrics.model_error <= 0.8 * metrics.baseline_error
    assert backtest.predictions.agg(F.min("predicted_minutes")).first()[0] > 0

    delayed_deliveries = overwrite_holdout_values(
        backtest, deliveries, "duration_min_corrected", 500
    )
    assert_same_predictions(
        backtest, trip_duration_model(delayed_deliveries, MODEL_CUTOFF)
    )


def test_delivery_eta_beats_constant_baseline_without_leakage(load, typical_dir):
    examples_sql = f"""
        SELECT order_id, epoch(min(pickup + to_minutes(minutes)) - placed) / 60 AS to_door,
            placed < '2021-05-01'
        FROM {PLACED_ORDERS} JOIN {HANDOVERS} USING (order_id) WHERE delivered
        GROUP BY order_id, placed HAVING to_door >= 0"""
    orders = fetch_sql_rows(typical_dir, examples_sql)
    items, deliveries = load("items", "deliveries")
    backtest = delivery_eta_model(items, deliveries, MODEL_CUTOFF)
    predictions = backtest.predictions.collect()
    assert_rows_equal(
        [row[:2] for row in predictions], [row[:2] for row in orders if not row[2]]
    )

    actual, predicted, promised = np.array([row[1:] for row in predictions]).T
    median, p90 = np.quantile([row[1] for row in orders if row[2]], [0.5, 0.9])
    cost, baseline_cost = (
        np.maximum(9 * (actual - p), p - actual).mean() for p in (promised, p90)
    )
    assert (0 < predicted).all() and (predicted <= promised).all()
    assert np.abs(predicted - actual).mean() <= 0.85 * np.abs(median - actual).mean()
    assert 0.85 <= (actual <= promised).mean() <= 0.95 and cost <= 0.92 * baseline_cost
    assert backtest.quality.first().promise_cost == pytest.approx(cost)

    inflated_duration = col("duration_min_corrected") + 500
    delayed_deliveries = overwrite_holdout_values(
        backtest, deliveries, "duration_min_corrected", inflated_duration
    )
    assert_same_predictions(
        backtest, delivery_eta_model(items, delayed_deliveries, MODEL_CUTOFF)
    )


def test_cancellation_risk(load):
    items, deliveries = load("items", "deliveries")
    backtest = cancellation_risk_model(items, deliveries, MODEL_CUTOFF)
    metrics = backtest.quality.first()
    assert metrics.area_under_roc >= 0.58
    assert metrics.mean_risk == pytest.approx(metrics.true_share, abs=0.02)

    cancelled_deliveries = overwrite_holdout_values(
        backtest, deliveries, "cancellation", "Cancellation"
    )
    assert_same_predictions(
        backtest, cancellation_risk_model(items, cancelled_deliveries, MODEL_CUTOFF)
    )


def test_low_rating_risk(load):
    items, deliveries, ratings = load("items", "deliveries", "ratings")
    backtest = low_rating_model(items, deliveries, ratings, MODEL_CUTOFF)
    metrics = backtest.quality.first()
    assert metrics.area_under_roc >= 0.8
    assert metrics.mean_risk == pytest.approx(metrics.true_share, abs=0.03)

    low_ratings = overwrite_holdout_values(backtest, ratings, "rating", 1)
    assert_same_predictions(
        backtest, low_rating_model(items, deliveries, low_ratings, MODEL_CUTOFF)
    )


def test_lapse_risk(load):
    purchases, menu, members = load("purchases", "menu", "members")
    backtest = customer_lapse_model(purchases, menu, members, MODEL_CUTOFF)
    assert backtest.quality.first().area_under_roc >= 0.8

    train_purchases = purchases.where(col("order_date") < MODEL_CUTOFF)
    train_members = members.where(col("join_date") < MODEL_CUTOFF)
    assert_same_predictions(
        backtest,
        customer_lapse_model(train_purchases, menu, train_members, MODEL_CUTOFF),
    )


def test_demand_forecast(load):
    [items] = load("items")
    backtest = hourly_demand_forecast(items, FORECAST_CUTOFF)
    metrics = backtest.quality.first()
    assert metrics.model_error <= 0.7 * metrics.baseline_error
    hours = sorted(row.hour_start for row in backtest.predictions.collect())
    assert hours == [datetime(2021, 6, 1) + timedelta(hours=n) for n in range(672)]

    train_items = items.where(col("order_time") < start_of_day(FORECAST_CUTOFF))
    assert_same_predictions(
        backtest, hourly_demand_forecast(train_items, FORECAST_CUTOFF)
    )


def test_demand_forecast_extrapolates_linear_trend(table):
    noon = datetime(2021, 6, 1, 12)
    rows = [
        (1, None, None, None, None, noon + timedelta(weeks=week))
        for week in range(-12, 1)
        for _ in range(20 + week)
    ]
    forecast = hourly_demand_forecast(
        table("customer_orders", rows), noon.date(), weeks=1
    )
    [nonzero_prediction] = forecast.predictions.where("predicted_items > 0").collect()
    assert nonzero_prediction == (noon, 20, pytest.approx(20))


def test_demand_forecast_uses_history_of_any_age_and_length(table):
    def forecast_total(items_by_week):
        noon = datetime(2021, 6, 1, 12)
        order_times = [
            noon + timedelta(weeks=week) for week in Counter(items_by_week).elements()
        ]
        items = table(
            "customer_orders",
            [(1, None, None, None, None, time) for time in order_times],
        )
        predictions = hourly_demand_forecast(items, noon.date(), weeks=1).predictions
        return predictions.agg(F.sum("predicted_items")).first()[0]

    constant_demand = dict.fromkeys(range(-120, 0), 10)
    assert forecast_total(constant_demand) == pytest.approx(10)
    assert forecast_total({**constant_demand, -100: 200}) != pytest.approx(10, abs=0.05)
    assert forecast_total(dict.fromkeys(range(-120, -53), 10)) > 0
    assert forecast_total({-2: 10, -1: 30}) == pytest.approx(20, abs=0.5)


def test_holdout_metrics_are_logged_and_stored(spark, awkward_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "ordermill"):
        models.hourly_demand_forecast(spark, awkward_dir, str(tmp_path))
    assert "model_error" in caplog.text
    metrics = read_stored_table(spark, str(tmp_path), "hourly_demand_forecast_quality")
    assert metrics.first().n_examples == 672


def test_recommendations_beat_popularity_baseline(load):
    purchases, menu = load("purchases", "menu")
    backtest = product_recommendations(purchases, menu, MODEL_CUTOFF)
    metrics = backtest.quality.first()
    assert metrics.model_hits > metrics.baseline_hits

    is_holdout = col("order_date") >= MODEL_CUTOFF
    hits = backtest.predictions.join(
        purchases.where(is_holdout), ["customer_id", "product_id"]
    )
    assert hits.select("customer_id").distinct().count() == metrics.model_hits
    train_only_backtest = product_recommendations(
        purchases.where(~is_holdout), menu, MODEL_CUTOFF
    )
    assert sorted(train_only_backtest.predictions.collect()) == sorted(
        backtest.predictions.collect()
    )


def test_long_tail_product_is_recommended_by_cooccurrence(table):
    # Products 0 and 1 are the least popular of 2,500, but they co-occur strongly.
    day = MODEL_CUTOFF - timedelta(days=1)
    purchases = [
        (f"{product}/{n}", day, product)
        for product in range(2, 2_500)
        for n in range(11)
    ]
    purchases += [(f"fan {n}", day, product) for n in range(9) for product in (0, 1)]
    purchases += [(f"pair {product // 2}", day, product) for product in range(2, 2_500)]
    menu = table("menu", [(product, None, None) for product in range(2_500)])
    purchases_df = table("purchases", [*purchases, ("newcomer", day, 0)])
    predictions = product_recommendations(purchases_df, menu, MODEL_CUTOFF).predictions
    assert (
        predictions.where("customer_id = 'newcomer' AND rank = 1").first().product_id
        == 1
    )


def test_per_block_candidate_pruning_keeps_top_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_TERMS_PER_BLOCK", 500)
    rng = random.Random(3)
    positions = range(1, 61)
    scale = recommendations._WEIGHT_UNITS
    # Few distinct values make ties common, and the last five products have no outgoing weights.
    buyer_counts = {position: 30 - position // 4 for position in positions}
    pairs = [(a, b) for a in positions[:-5] for b in rng.sample(positions, 30)]
    weights = {pair: rng.randint(1, 2) * scale for pair in pairs}
    histories = {
        f"c{n}": rng.sample(positions, rng.choice([1, 1, 4, 9, 58, 60]))
        for n in range(150)
    }

    expected = []
    for customer, purchased in histories.items():
        weight_sums = {
            b: sum(weights.get((a, b), 0) for a in purchased)
            for b in positions
            if b not in purchased
        }
        scored = sorted(
            (
                -np.log1p(buyer_counts[b])
                - 2 * (total / scale / np.sqrt(len(purchased))),
                b,
            )
            for b, total in weight_sums.items()
        )
        expected += [
            (customer, rank, b, b) for rank, (_, b) in enumerate(scored[:5], start=1)
        ]

    rows_by_schema = {
        "customer_id string, tried array<bigint>": list(histories.items()),
        "product_id bigint, buyers bigint, place bigint": [
            (b, n, b) for b, n in buyer_counts.items()
        ],
        "a bigint, b bigint, weight bigint": [
            (*pair, weight) for pair, weight in weights.items()
        ],
    }
    tables = [
        spark.createDataFrame(rows, schema) for schema, rows in rows_by_schema.items()
    ]
    assert sorted(
        recommendations._rank_recommendations(*tables, 5, 2.0).collect()
    ) == sorted(expected)
    candidates = recommendations._score_candidates(*tables, 5, 2.0).collect()
    assert max(Counter(row.customer_id for row in candidates).values()) <= 10


def test_recommendations_fill_top_k_from_unpurchased_products(spark, awkward_dir):
    purchases, menu = inputs.load(spark, awkward_dir, "purchases", "menu")
    backtest = product_recommendations(purchases, menu, MODEL_CUTOFF)
    recommended = defaultdict(dict)
    for customer, rank, product in backtest.predictions.collect():
        recommended[customer][rank] = product

    product_ids = {row.product_id for row in menu.collect()}
    histories = fetch_sql_rows(
        awkward_dir,
        f"""
        SELECT customer_id, list(product_id) FROM {SALES}
        WHERE customer_id IS NOT NULL AND order_date < '{MODEL_CUTOFF}' GROUP BY ALL
        """,
    )
    assert recommended.keys() <= dict(histories).keys()
    for customer, purchased in histories:
        unpurchased = product_ids - set(purchased)
        assert sorted(recommended[customer]) == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len(unpurchased.intersection(recommended[customer].values())) == len(
            recommended[customer]
        )


def test_segments_form_converged_clusters(load):
    purchases, menu = load("purchases", "menu")
    segments = (
        customer_taste_segments(purchases, menu).toPandas().set_index("customer_id")
    )
    sales = (
        purchases.join(menu, "product_id")
        .select("customer_id", "product_id")
        .toPandas()
    )
    counts = sales.value_counts().unstack(fill_value=0)
    assert segments.n_items.to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    labels = segments.segment[counts.index].to_numpy()
    assert set(labels) == set(range(6))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.9 * total_sum_of_squares


@pytest.mark.parametrize("extra_visit_chance", [0.0, 0.1])
def test_simulated_membership_effect_is_recovered(table, extra_visit_chance):
    # Selection bias: frequent customers join more often, so members outspend non-members even with no effect.
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(120)]
    purchases, members = [], []
    for customer in map(str, range(3_000)):
        visit_chance = rng.choice([0.05, 0.3])
        join_date = None
        for day in days:
            in_effect_window = join_date and (day - join_date).days <= 28
            if rng.random() < visit_chance + (
                extra_visit_chance if in_effect_window else 0
            ):
                purchases.append((customer, day, 1))
                if not join_date and rng.random() < 0.02:
                    join_date = day
                    members.append((customer, day))

    estimates = membership_effect_model(
        table("purchases", purchases),
        table("menu", [(1, "soup", Decimal(10))]),
        table("members", members),
    )
    overall = estimates.where("cohort = 'all'").first()
    assert overall.standard_error < 1.5
    assert (
        abs(overall.effect - 28 * 10 * extra_visit_chance) < 3 * overall.standard_error
    )
    assert abs(overall.prior_gap) < 1


@pytest.mark.parametrize("extra_visit_chance", [0.0, 0.1])
def test_membership_effect_includes_members_without_join_date_visit(
    table, extra_visit_chance
):
    rng = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(120)]
    purchases, members = [("stray", date(2031, 1, 1), 1)], [
        ("undated", None),
        ("idle", days[60]),
    ]
    for customer in map(str, range(3_000)):
        visit_chance = rng.choice([0.05, 0.3])
        join_date = rng.choice(days) if rng.random() < 0.3 + visit_chance else None
        members += [(customer, join_date)] if join_date else []
        for day in days:
            in_effect_window = join_date and 0 < (day - join_date).days <= 28
            if rng.random() < visit_chance + (
                extra_visit_chance if in_effect_window else 0
            ):
                purchases.append((customer, day, 1))

    menu = table("menu", [(1, "soup", Decimal(10))])
    tables = table("purchases", purchases), menu, table("members", members)
    estimates = membership_effect_model(*tables)
    overall = estimates.where("cohort = 'all'").first()
    assert overall.standard_error < 1.5
    assert (
        abs(overall.effect - 28 * 10 * extra_visit_chance) < 3 * overall.standard_error
    )

    n_full_window = sum(
        days[28] <= join_date <= days[-29] for _, join_date in members[1:]
    )
    assert (overall.n_enrolled, overall.n_undated) == (len(members), 1)
    assert overall.n_short_window == len(members) - 1 - n_full_window
    assert overall.n_members + overall.n_unmatched == n_full_window
    assert 1 <= overall.n_unmatched < 0.02 * n_full_window


def brute_force_membership_effect(spend, join_dates, calendar, window_days):
    """Compute the overall membership effect by enumerating every customer-day."""
    strata = defaultdict(lambda: ([], []))
    for customer, visits in spend.items():
        for day in calendar[window_days:-window_days]:
            days_until_join = (join_dates.get(customer, date.max) - day).days
            if days_until_join == 0 or days_until_join > window_days:
                before = [
                    amount
                    for visit_day, amount in visits.items()
                    if 0 < (day - visit_day).days <= window_days
                ]
                after = [
                    amount
                    for visit_day, amount in visits.items()
                    if 0 < (visit_day - day).days <= window_days
                ]
                covariates = np.array(
                    [
                        len(before),
                        sum(before),
                        sum(visit_day <= day for visit_day in visits),
                    ]
                )
                bins = np.floor([2, 2, 1] * np.log2(1 + covariates))
                observation = customer, sum(before), sum(after) - sum(before)
                strata[(day.month, day in visits, *bins)][days_until_join == 0].append(
                    observation
                )

    contributions = defaultdict(float)
    prior_gaps = {}
    matched_controls = set()
    for controls, treated in filter(all, strata.values()):
        control_prior_spend, control_change = np.mean(
            [observation[1:] for observation in controls], axis=0
        )
        for customer, before, change in treated:
            prior_gaps[customer] = before - control_prior_spend
            contributions[customer] += change - control_change
        for customer, _, change in controls:
            matched_controls.add(customer)
            contributions[customer] -= (
                (change - control_change) * len(treated) / len(controls)
            )
    effect = sum(contributions.values()) / len(prior_gaps)
    sum_squares = sum(
        (value - effect * (customer in prior_gaps)) ** 2
        for customer, value in contributions.items()
    )
    return {
        "n_members": len(prior_gaps),
        "n_unmatched": sum(
            day in calendar[window_days:-window_days] for day in join_dates.values()
        )
        - len(prior_gaps),
        "n_non_members": len(matched_controls),
        "prior_gap": np.mean(list(prior_gaps.values())),
        "effect": effect,
        "standard_error": sum_squares**0.5 / len(prior_gaps),
    }


def test_membership_effect_matches_brute_force_over_all_control_days(table):
    rng = random.Random(6)
    calendar = [date(2024, 1, 10) + timedelta(days=n) for n in range(110)]
    spend = {
        str(customer): {
            day: rng.choice([10, 25]) for day in rng.sample(calendar, 1 + customer % 9)
        }
        for customer in range(120)
    }
    spend["regular"] = dict.fromkeys(calendar, 10)
    join_dates = {customer: rng.choice(calendar) for customer in list(spend)[1::2]}
    join_dates["idle"] = calendar[50]
    purchases = [
        (customer, *visit) for customer in spend for visit in spend[customer].items()
    ]
    estimates = membership_effect_model(
        table("purchases", purchases),
        table("menu", [(10, "soup", Decimal(10)), (25, "curry", Decimal(25))]),
        table("members", list(join_dates.items())),
        days=10,
    )
    overall = estimates.where("cohort = 'all'").first()
    expected = brute_force_membership_effect(spend, join_dates, calendar, 10)
    assert {name: overall[name] for name in expected} == pytest.approx(expected)
