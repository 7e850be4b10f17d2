"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.plans import (
    audits,
    couriers,
    kitchen,
    loyalty,
    models,
    orders,
    report_runs,
    stored,
    streams,
)

_MODULES = (
    report_runs,
    loyalty,
    orders,
    couriers,
    kitchen,
    stored,
    audits,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
