"""Run independent Spark jobs concurrently, so that one failure does not stop the others."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def run_concurrently[T](
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]], attempts: int = 1
) -> tuple[dict[str, T], dict[str, BaseException]]:
    """Run tasks concurrently, up to `attempts` times each, and return (results, final errors) by task name."""
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(_run_with_retries),
                name,
                task,
                attempts,
            )
            for name, task in tasks.items()
        }
    failures = {
        name: error
        for name, future in futures.items()
        if (error := future.exception()) is not None
    }
    return {
        name: future.result()
        for name, future in futures.items()
        if name not in failures
    }, failures


def _run_with_retries[T](name: str, task: Callable[[], T], attempts: int) -> T:
    for _ in range(attempts - 1):
        try:
            return task()
        except Exception:
            log.warning("%s failed and is tried again", name, exc_info=True)
    return task()


def raise_failures(failures: Mapping[str, BaseException]) -> None:
    """Raise any task failures as a single exception group."""
    if failures:
        raise BaseExceptionGroup(
            f"failed: {', '.join(failures)}", list(failures.values())
        )
