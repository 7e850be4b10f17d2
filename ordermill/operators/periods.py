"""Detection of the date range covered by a dataset."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set

_OUTLIER_GAP_DAYS = 7


def get_observed_date_range(
    df: DataFrame, date_col: Column
) -> tuple[date | None, date | None]:
    """Return the first and last non-outlier dates, or ``(None, None)`` if there are none.

    A date with no other date within a week of it is treated as a data entry error and ignored.
    """
    dates = sorted(df.agg(collect_set(date_col)).first()[0])
    valid_pairs = [
        pair
        for pair in zip(dates, dates[1:])
        if (pair[1] - pair[0]).days <= _OUTLIER_GAP_DAYS
    ]
    return (valid_pairs[0][0], valid_pairs[-1][1]) if valid_pairs else (None, None)
