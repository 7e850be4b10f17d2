"""Run parametrized test cases concurrently, since small jobs mostly wait for the scheduler."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` for each selected test that uses the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    executor = ThreadPoolExecutor(7)
    yield {name: executor.submit(check, name) for name in names}
    executor.shutdown(cancel_futures=True)
