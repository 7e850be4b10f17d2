"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), in plain Spark SQL.

Each document gets a sampling rate: its expected number of copies. The rates are those closest to 1,
in relative entropy, that meet every source's target token count without exceeding the cap. By
convex duality they are ``min(cap, exp(tilt * size))``, with one Lagrange multiplier ``tilt`` per
source, solved for by Newton's method. The rates are then rounded to integer copy counts.

Documents with the same source and size are interchangeable, so the computation runs on a histogram
of these size classes. Only scalars are collected to the driver, however many sources there are.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log,
    map_from_arrays,
    nullif,
    pmod,
    row_number,
    signum,
    struct,
    substr,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ordermill.llm.texts import word_count
from ordermill.operators.hot_keys import with_range_blocks
from ordermill.operators.joins import skew_join
from ordermill.operators.windows import add_window_columns
from ordermill.sources.storage import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

# Salt each size class so that no single task has to number all duplicates of one text.
_SALT_BUCKETS = 2**16
_NAMED, _UNNAMED = "0", "1"
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_REPAIR_PASSES = 2
# A tilt at which every sampling rate is effectively 0.
_ZERO_RATE_TILT = -100.0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Weight sources by name. Unlisted sources, including the null source, get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        names = lit(list(weights))
        values = lit([float(w) for w in weights.values()])
        named_weight = try_element_at(map_from_arrays(names, values), col("source"))
        return sources.withColumn("weight", coalesce(named_weight, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        blocks = with_range_blocks(sources, ["origin"])
        numbered = add_window_columns(
            blocks, [], ["origin"], col("block"), totals={"nth": lit(1)}
        )
        index = ((col("nth") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([float(w) for w in weights]), index)
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weigh`` adds a non-negative ``weight`` column to a DataFrame with one row per ``source`` and
    its ``source_size``. The total budget, ``total_share`` times the corpus size, is allocated to
    sources by weight. No document is used more than ``max_copies`` times; any resulting shortfall
    is redistributed to the other sources by weight.
    """

    weigh: WeightFunction
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0


def mix_sources(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``. Copies keep their ``doc_id``."""
    plan = _assign_copy_counts(documents, struct("*"), config, size)
    return plan.select(inline(array_repeat("document", col("copies").cast("int"))))


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute the number of ``copies`` of each row to include in the mix.

    Also returns ``doc_id``, ``source``, ``size``, ``rate`` and the source's ``source_size`` and
    ``target``. ``size`` defaults to the word count. Rows with a null or zero size are used once,
    null is treated as its own source, and duplicate rows count as separate documents. The plan is
    deterministic and independent of input partitioning.
    """
    plan = _assign_copy_counts(documents, struct("doc_id", "source"), config, size)
    return plan.select("document.*", "size", "source_size", "target", "rate", "copies")


def _assign_copy_counts(
    documents: DataFrame, payload: Column, config: MixConfig, size: Column | None
) -> DataFrame:
    if config.max_copies < 1 or config.total_share < 0:
        raise ValueError(
            "max_copies must be positive, and total_share must not be negative"
        )
    row_hash = xxhash64(lit(config.seed), "doc_id", "text")
    # Encode the source as a null-safe join key that sorts nulls last.
    source_key = coalesce(
        concat(lit(_NAMED), col("source").cast("string")), lit(_UNNAMED)
    )
    salted = documents.select(
        payload.alias("document"),
        source_key.alias("origin"),
        greatest(word_count() if size is None else size.cast("bigint"), lit(0)).alias(
            "size"
        ),
        pmod(row_hash, lit(_SALT_BUCKETS)).alias("lot"),
        row_hash.alias("draw"),
    )
    class_keys = ["origin", "size"]
    bucket_keys = ["origin", "size", "lot"]
    buckets = materialize(salted.groupBy(*bucket_keys).count())
    classes = materialize(buckets.groupBy(*class_keys).agg(F.sum("count").alias("n")))

    tilts = _solve_tilts(
        classes, _allocate_source_targets(classes, config), config.max_copies
    )
    rates = skew_join(classes, tilts, "origin").withColumn(
        "rate", _sampling_rate(config.max_copies)
    )
    quotas = _round_class_quotas(rates, config.seed)
    offset = F.sum("count").over(Window.partitionBy(*class_keys).orderBy("lot")) - col(
        "count"
    )
    bucket_offsets = buckets.select(*bucket_keys, offset.alias("earlier")).join(
        quotas, class_keys
    )
    bucket_offsets = materialize(bucket_offsets, instead_of=[buckets, classes, tilts])

    # Split each class's quota evenly across its rows; the first rows get the remainder, one each.
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw")
    )
    copies = expr("quota div n") + (rank <= col("quota") % col("n")).cast("bigint")
    return salted.join(bucket_offsets, bucket_keys, "left").withColumn("copies", copies)


def _allocate_source_targets(classes: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each source a ``target`` proportional to its weight, capped at its capacity."""
    size = col("size")
    tokens = col("size") * col("n")
    sources = classes.groupBy("origin").agg(
        F.sum(tokens).alias("source_size"),
        F.min(nullif(size, lit(0))).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(F.sum(tokens.cast("double") * size), F.sum(tokens)).alias("typical"),
    )
    source_name = when(
        col("origin") != _UNNAMED, substr("origin", lit(len(_NAMED) + 1))
    )
    sources = materialize(config.weigh(sources.withColumn("source", source_name)))
    capacity = col("source_size") * float(config.max_copies)
    weight = col("weight")

    # Water-filling: the scale never decreases, and every pass but the last caps another source.
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= capacity
        n_capped, corpus_size, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, capacity))
        prev_n_capped = n_capped
        scale = max(
            scale, (config.total_share * corpus_size - capped_tokens) / uncapped_weight
        )


def _sampling_rate(cap: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(cap)))


def _solve_tilts(classes: DataFrame, sources: DataFrame, cap: int) -> DataFrame:
    """Maximise the dual by Newton's method, for all sources at once.

    The gradient is a source's target minus its expected token count, and the Hessian is diagonal.
    The cap makes the gradient non-smooth, so each multiplier is kept within a shrinking bracket,
    falling back to bisection when a Newton step would leave it.
    """
    tilt = col("tilt")
    size = col("size").cast("double")
    tokens = col("n") * size * _sampling_rate(cap)
    source_cols = ["origin", "source_size", "target"]
    residual = col("target") - col("tokens")
    converged = F.abs(residual) <= _TOLERANCE * greatest("target", lit(1.0))
    low = when(residual > 0, tilt).otherwise(col("low"))
    high = when(residual < 0, tilt).otherwise(col("high"))
    newton = tilt + try_divide(residual, col("curvature"))
    next_tilt = when(converged, tilt).when((newton > low) & (newton < high), newton)

    state = sources.select(*source_cols, *_initial_tilts(cap))
    for _ in range(_MAX_NEWTON_STEPS):
        totals = (
            skew_join(classes, state, "origin")
            .groupBy(*source_cols, "tilt", "low", "high")
            .agg(
                F.sum(tokens).alias("tokens"),
                F.sum(when(_sampling_rate(cap) < cap, tokens * size)).alias(
                    "curvature"
                ),
            )
        )
        next_state = totals.select(
            *source_cols,
            next_tilt.otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"),
            high.alias("high"),
            converged.alias("settled"),
        )
        state = materialize(next_state, instead_of=[state])
        if state.filter(~col("settled")).isEmpty():
            return state
    raise ArithmeticError(f"the mix did not balance in {_MAX_NEWTON_STEPS} steps")


def _initial_tilts(cap: int) -> list[Column]:
    """Return an initial ``tilt``, and ``low`` and ``high`` bounds from the min and max sizes."""
    log_ratio = log(try_divide("target", "source_size"))
    bounds = [try_divide(log_ratio, col(name)) for name in ("shortest", "longest")]
    tilt = (
        when(col("target") >= cap * col("source_size"), math.log(cap) + 1)
        .when(col("target") == 0, _ZERO_RATE_TILT)
        .otherwise(try_divide(log_ratio, col("typical")))
    )
    low, high = least(*bounds), greatest(*bounds)
    return [tilt.alias("tilt"), low.alias("low"), high.alias("high")]


def _round_class_quotas(rates: DataFrame, seed: int) -> DataFrame:
    """Round each class's expected copies to an integer ``quota``, staying near the source's target.

    Starts with seeded stochastic rounding, then flips the rounding direction of classes, shortest
    first, while that moves the source closer to its target. A final swap removes most of the
    remaining error. A source has at most one class per size up to its longest document, which
    bounds the window partitions.
    """
    size, quota = col("size"), col("quota")
    # Round so that floating-point summation order cannot affect the result.
    expected = F.round(col("n") * col("rate"), 4)
    uniform = pmod(xxhash64(lit(seed), "origin", "size"), lit(2**20)) / 2**20
    classes = rates.withColumns(
        {"expected": expected, "quota": floor(expected + uniform)}
    )

    source_window = Window.partitionBy("origin")
    shortfall = col("shortfall")
    new_quota = when(shortfall > 0, ceil("expected")).otherwise(floor("expected"))
    running_delta = F.sum(F.abs(new_quota - quota) * size).over(
        source_window.orderBy("size")
    )
    residual = F.round(col("target") - F.sum(quota * size).over(source_window), 2)
    for _ in range(_REPAIR_PASSES):
        classes = classes.withColumn("shortfall", residual).withColumn(
            "quota",
            when(running_delta - size / 2 < F.abs(shortfall), new_quota).otherwise(
                quota
            ),
        )
    classes = _swap_best_pair(classes.withColumn("shortfall", residual))
    return classes.select(
        "origin", "size", "n", "quota", "rate", "source_size", "target"
    )


def _swap_best_pair(classes: DataFrame) -> DataFrame:
    """Round one class per source up and another down if their sizes differ by about the shortfall.

    Adding the shortfall to the sizes of classes that can be rounded down makes the best pair
    adjacent in sort order.
    """
    delta = signum(col("expected") - col("quota")).cast("bigint")
    sort_key = col("size") + when(delta < 0, col("shortfall")).otherwise(0)
    window = Window.partitionBy("origin").orderBy(delta == 0, sort_key, "size")
    error = when(
        delta * lag(delta).over(window) < 0, sort_key - lag(sort_key).over(window)
    )
    error_window = Window.partitionBy("origin").orderBy(asc_nulls_last("miss"), "size")
    is_best = (row_number().over(error_window) == 1) & (
        col("miss") < F.abs("shortfall")
    )
    in_best_pair = col("best") | lead("best").over(window)
    return (
        classes.withColumn("miss", error)
        .withColumn("best", is_best)
        .withColumn("quota", col("quota") + when(in_best_pair, delta).otherwise(0))
    )
