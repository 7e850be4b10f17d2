"""Mergeable sketches for estimating distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
_LOG2_REGISTERS = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate function: build a HyperLogLog sketch of a non-null column of any type."""
    # Hash first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(xxhash64(column), _LOG2_REGISTERS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate function: merge the sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
