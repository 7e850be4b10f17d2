"""Ridge regression on two crossed categorical factors, each with any number of levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ordermill.operators.joins import skew_join
from ordermill.sources.storage import materialize, release

_MAX_ITERATIONS = 1_000


def fit_crossed_effects(
    cells: DataFrame, penalty: float, tolerance: float = 1e-7
) -> DataFrame:
    """Fit ``value = effect[subject] + effect[rater]`` and return each ``subject``'s ``effect``.

    ``cells`` has one row per ``subject`` and ``rater``, with the count ``n`` and sum ``total`` of
    their values. The fit minimises the squared errors plus ``penalty`` times the squared effects,
    and every returned effect is within ``tolerance`` of the optimum.

    The rater effects are eliminated from the normal equations, and the reduced system is solved
    by preconditioned conjugate gradients. All vectors stay distributed; each iteration collects
    five scalars to the driver.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the effects to be unique")
    cells = materialize(_with_rater_shares(cells, penalty))
    state = checkpoint = _initial_state(cells, penalty)
    effect, residual, direction, matvec, diagonal = (
        col(name) for name in ("effect", "residual", "direction", "image", "diagonal")
    )
    for _ in range(_MAX_ITERATIONS):
        state = checkpoint = materialize(
            _with_matvec_product(state, cells), instead_of=[checkpoint]
        )
        max_residual, curvature, sq_norm, cross_term, matvec_sq_norm = state.agg(
            coalesce(F.max(F.abs(residual)), lit(0.0)),
            F.sum(direction * matvec),
            F.sum(residual * residual / diagonal),
            F.sum(residual * matvec / diagonal),
            F.sum(matvec * matvec / diagonal),
        ).first()
        # The matrix is diagonally dominant by at least the penalty, which bounds the error.
        if max_residual <= tolerance * penalty:
            release(cells)
            return state.select("subject", "effect")
        step_size = sq_norm / curvature
        next_sq_norm = (
            sq_norm - 2 * step_size * cross_term + step_size**2 * matvec_sq_norm
        )
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).withColumn(
            "direction", residual / diagonal + next_sq_norm / sq_norm * direction
        )
    raise ArithmeticError(
        f"the effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def _with_rater_shares(cells: DataFrame, penalty: float) -> DataFrame:
    """Add each cell's ``share`` of its rater's weight and its total centred on the rater's shrunk mean."""
    raters = cells.groupBy("rater").agg(
        (F.sum("n") + penalty).alias("rater_weight"),
        F.sum("total").alias("rater_total"),
    )
    share = col("n") / col("rater_weight")
    centred_total = col("total") - share * col("rater_total")
    return skew_join(cells, raters, "rater").select(
        "subject",
        "rater",
        "n",
        share.alias("share"),
        centred_total.alias("unexplained"),
    )


def _initial_state(cells: DataFrame, penalty: float) -> DataFrame:
    subjects = cells.groupBy("subject").agg(
        (F.sum("n") + penalty).alias("weight"),
        (F.sum(col("n") * (1 - col("share"))) + penalty).alias("diagonal"),
        F.sum("unexplained").alias("residual"),
    )
    return subjects.withColumns(
        {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
    )


def _with_matvec_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Multiply ``direction`` by the reduced system's matrix without forming the matrix."""
    rater_sums = (
        skew_join(cells, state.select("subject", "direction"), "subject")
        .groupBy("rater")
        .agg(F.sum(col("share") * col("direction")).alias("absorbed"))
    )
    subject_sums = (
        skew_join(cells, rater_sums, "rater")
        .groupBy("subject")
        .agg(F.sum(col("n") * col("absorbed")).alias("absorbed"))
    )
    matvec = col("weight") * col("direction") - col("absorbed")
    return (
        state.join(subject_sums, "subject").withColumn("image", matvec).drop("absorbed")
    )
