"""Run a module's parametrised cases several at a time, since planning a small job keeps only one core busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def prefetch_results(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[tuple[str, str], Future]]:
    """For a module's fixture: the future of ``run(data, name)`` for each selected test with those parameters."""
    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run, *case) for case in cases}
    pool.shutdown(cancel_futures=True)
