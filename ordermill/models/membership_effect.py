"""Estimate the causal effect of loyalty membership on customer spend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    lit,
    log2,
    sequence,
    sqrt,
    trunc,
    unix_date,
    when,
)

from ordermill.loyalty.purchases import visit_spend
from ordermill.operators.joins import skew_join
from ordermill.operators.partitions import repartition_by_row_count
from ordermill.operators.periods import get_observed_date_range
from ordermill.sources.storage import materialize

_STRATUM_COLUMNS = [
    "month",
    "visited",
    "ever_buys",
    "visits_band",
    "spend_band",
    "history_band",
]
_MONTH_FORMAT = "yyyy-MM"


def membership_effect_model(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    days: int = 28,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate the incremental spend per member in the ``days`` after joining.

    A simple pre/post comparison is biased because customers join while they are active. Instead,
    each member's join date is matched to all non-member days in the same stratum: month, same-day
    visit, recent visits, recent spend and history length. ``effect`` is the
    difference-in-differences in spend between the ``days`` before and the ``days`` after.

    Returns one row per ``cohort`` (a join month or ``'all'``). The estimate uses ``n_members`` of
    the ``n_enrolled`` members. The rest have no join date (``n_undated``), joined too close to the
    start of the data or ``last_day`` (``n_short_window``), or have no controls (``n_unmatched``).
    ``prior_gap`` is the pre-period difference in spend, near zero when the groups are balanced.
    ``standard_error`` is clustered by customer. The estimate assumes parallel trends between
    members and their matched controls.
    """
    visits = materialize(visit_spend(purchases, menu))
    min_date, max_date = get_observed_date_range(visits, col("order_date"))

    def has_full_window(date_col: str) -> Column:
        bounds = [lit(bound).cast("date") for bound in (min_date, last_day or max_date)]
        in_range = col(date_col).between(
            date_add(bounds[0], days), date_sub(bounds[1], days)
        )
        return coalesce(in_range, lit(False))

    candidates = _build_matching_candidates(
        visits, members, days, min_date, last_day or max_date
    )
    candidates = materialize(
        candidates.filter(has_full_window("order_date")), instead_of=[visits]
    )

    cohorts = array_compact(array(date_format("join_date", _MONTH_FORMAT), lit("all")))
    has_join_date = isnotnull("join_date")
    members_by_cohort = members.withColumn("cohort", explode(cohorts)).groupBy("cohort")
    cohort_counts = members_by_cohort.agg(
        count("*").alias("n_enrolled"),
        count_if(~has_join_date).alias("n_undated"),
        count_if(has_join_date & ~has_full_window("join_date")).alias("n_short_window"),
        count_if(has_full_window("join_date")).alias("n_unmatched"),
    )
    return (
        cohort_counts.join(_estimate_cohort_effects(candidates), "cohort", "left")
        .fillna(0, ["n_members", "n_non_members"])
        .withColumn("n_unmatched", col("n_unmatched") - col("n_members"))
        .orderBy("cohort")
    )


def _estimate_cohort_effects(candidates: DataFrame) -> DataFrame:
    is_treated = col("joined")
    pre_spend = col("before")
    post_spend = col("after")
    n_days = col("n_days")
    control_days = F.sum(when(~is_treated, n_days))

    def control_mean(amount: Column) -> Column:
        return F.sum(when(~is_treated, n_days * amount)) / control_days

    strata = (
        candidates.groupBy(*_STRATUM_COLUMNS)
        .agg(
            (count_if(is_treated) / control_days).alias("match_weight"),
            control_mean(pre_spend).alias("usual_before"),
            control_mean(post_spend - pre_spend).alias("usual_rise"),
        )
        .filter(col("match_weight") > 0)
    )
    weight = when(is_treated, 1.0).otherwise(-col("match_weight") * n_days)
    per_customer = (
        skew_join(candidates, strata, _STRATUM_COLUMNS)
        .withColumn("cohort", explode(array("month", lit("all"))))
        .groupBy("cohort", "customer_id")
        .agg(
            count_if(is_treated).alias("joins"),
            bool_or(~is_treated).alias("is_match"),
            F.sum(when(is_treated, pre_spend)).alias("before"),
            F.sum(when(is_treated, post_spend)).alias("after"),
            F.sum(when(is_treated, pre_spend - col("usual_before"))).alias("gap"),
            F.sum(weight * (post_spend - pre_spend - col("usual_rise"))).alias(
                "excess"
            ),
        )
    )
    treatment = col("joins")
    excess = col("excess")
    n = F.sum(treatment)
    effect = F.sum(excess) / n
    # Expanded form of sum((excess - treatment * effect) ** 2), given that treatment is 0 or 1.
    residual_ss = (
        F.sum(excess * excess)
        - 2 * effect * F.sum(treatment * excess)
        + effect * effect * n
    )
    return per_customer.groupBy("cohort").agg(
        n.alias("n_members"),
        count_if("is_match").alias("n_non_members"),
        avg(pre_spend).alias("spend_before"),
        avg(post_spend).alias("spend_after"),
        avg("gap").alias("prior_gap"),
        effect.alias("effect"),
        when(n > 1, sqrt(greatest(residual_ss, lit(0.0))) / n).alias("standard_error"),
    )


def _build_matching_candidates(
    visits: DataFrame,
    members: DataFrame,
    days: int,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Build treated and control rows with their stratum columns.

    Treated rows are join dates. Controls are days on which a customer is not a member and does not
    join within ``days``. Each row represents ``n_days`` consecutive days starting at
    ``order_date`` that share the same values in all other columns.
    """
    epoch_day = unix_date("order_date")
    spend = col("spend").cast("double")
    customer_window = Window.partitionBy("customer_id")
    date_window = customer_window.orderBy(epoch_day)
    pre_window = date_window.rangeBetween(-days, -1)
    post_window = date_window.rangeBetween(1, days)
    days_until_join = datediff("join_date", "order_date")
    is_control = col("enrolled").isNull() | (days_until_join > days)
    return (
        _build_customer_intervals(visits, members, days, start_date, end_date)
        .withColumns(
            {
                "n_days": coalesce(
                    lead(epoch_day).over(date_window) - epoch_day, lit(1)
                ),
                "before": coalesce(F.sum(spend).over(pre_window), lit(0.0)),
                "after": coalesce(F.sum(spend).over(post_window), lit(0.0)),
                # Non-members only appear via purchases, so members who never buy have no controls.
                "ever_buys": count(spend).over(customer_window) > 0,
                "visits_band": _log_bucket(
                    count(spend).over(pre_window), per_doubling=2
                ),
                "history_band": _log_bucket(
                    count(spend).over(date_window), per_doubling=1
                ),
            }
        )
        .join(members.withColumn("enrolled", lit(True)), "customer_id", "left")
        .filter((days_until_join == 0) | (is_control & col("ever_buys")))
        .withColumns(
            {
                "joined": ~is_control,
                "month": date_format("order_date", _MONTH_FORMAT),
                "visited": spend.isNotNull(),
                "spend_band": _log_bucket(col("before"), per_doubling=2),
            }
        )
        .select(
            "customer_id",
            "order_date",
            "n_days",
            "joined",
            "before",
            "after",
            *_STRATUM_COLUMNS
        )
    )


def _build_customer_intervals(
    visits: DataFrame,
    members: DataFrame,
    days: int,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return the start date of each interval over which a customer's features are constant.

    An interval starts when a visit enters or leaves a window, ``days`` before the join date, on
    the join date, at each month start, and at both ends of the date range with full windows.
    ``spend`` is null on dates without a visit.
    """

    def explode_date_offsets(df: DataFrame, date_col: str, *offsets: int) -> DataFrame:
        shifted_dates = array(*(date_add(date_col, offset) for offset in offsets))
        return df.select("customer_id", explode(shifted_dates))

    start, end = (lit(bound).cast("date") for bound in (start_date, end_date))
    months = sequence(
        trunc(start, "month"), greatest(start, end), expr("INTERVAL 1 MONTH")
    )
    shared_boundaries = concat(
        months, array(date_add(start, days), date_sub(end, days - 1))
    )
    customers = visits.select("customer_id").distinct()
    boundary_days = (
        explode_date_offsets(visits, "order_date", -days, 1, days + 1)
        .union(explode_date_offsets(members, "join_date", -days, 0))
        .union(customers.select("customer_id", explode(shared_boundaries)))
    )
    visit_days = visits.select("customer_id", "order_date", "spend")
    all_days = visit_days.union(boundary_days.dropna().withColumn("spend", lit(None)))
    return (
        repartition_by_row_count(all_days, "customer_id", all_days.count())
        .groupBy("customer_id", "order_date")
        .agg(F.max("spend").alias("spend"))
    )


def _log_bucket(amount: Column, per_doubling: int) -> Column:
    return floor(per_doubling * log2(1 + greatest(amount, lit(0))))
