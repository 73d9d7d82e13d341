"""Run test modules in parallel processes, since small Spark jobs mostly wait and leave cores idle."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor, as_completed
from itertools import pairwise

import pytest
from _pytest.runner import runtestprotocol

_CORES_PER_PROCESS = 2
_MAX_PROCESSES = 4

# Populated before the workers are forked. Each worker then starts its own Spark session.
_modules: list[list[pytest.Item]] = []


def _run_module(number: int) -> list[dict]:
    items = _modules[number]
    session = items[0].session
    config = items[0].config
    # Passing the session as the last test's nextitem tears down all but the session-scoped fixtures.
    return [
        config.hook.pytest_report_to_serializable(config=config, report=report)
        for item, next_item in pairwise([*items, session])
        for report in runtestprotocol(item, log=False, nextitem=next_item)
    ]


def run_modules(session: pytest.Session) -> bool | None:
    """Run the selected tests in parallel and report their results.

    Return None to fall back to pytest's default test loop, for example when ``TEST_PROCESSES=1``.
    """
    items_by_path, config = {}, session.config
    for item in session.items:
        items_by_path.setdefault(item.path, []).append(item)
    num_workers = int(
        os.environ.get(
            "TEST_PROCESSES", min(os.cpu_count() // _CORES_PER_PROCESS, _MAX_PROCESSES)
        )
    )
    if (
        min(num_workers, len(items_by_path)) < 2
        or session.testsfailed
        or config.option.collectonly
        or config.option.usepdb
    ):
        return None

    _modules[:] = sorted(items_by_path.values(), key=len, reverse=True)
    with ProcessPoolExecutor(num_workers, multiprocessing.get_context("fork")) as pool:
        for future in as_completed(
            [pool.submit(_run_module, number) for number in range(len(_modules))]
        ):
            for serialized_report in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=serialized_report
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True
