"""Bucketing strategies that limit how much of a versioned table each batch reads and rewrites."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermill.functions.numbers import integer_divide
from ordermill.functions.times import period_number

# Target about one day's worth of ids, so that corrections to recent orders affect few buckets.
IDS_PER_RANGE = 2**20
DAYS_PER_PERIOD = 7


@dataclass(frozen=True)
class ByIdRange:
    """Range bucketing for increasing ids. Each bucket covers a fixed range as the table grows."""

    column: str
    ids_per_range: int = IDS_PER_RANGE

    def bucket(self) -> Column:
        return integer_divide(col(self.column), lit(self.ids_per_range))


@dataclass(frozen=True)
class ByPeriod:
    """Fixed-period bucketing on a non-null date or timestamp. Bucket ids are monotonic in time."""

    column: str
    days: int = DAYS_PER_PERIOD

    def bucket(self) -> Column:
        return period_number(col(self.column), self.days)


@dataclass(frozen=True)
class ByHash:
    """Hash bucketing, which evenly distributes keys that are not time-ordered."""

    column: str
    buckets: int

    def bucket(self) -> Column:
        return pmod(xxhash64(self.column), self.buckets)


Bucketing = ByIdRange | ByPeriod | ByHash
