"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS_SETTING = "spark.tillcast.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 6


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool and return the results in input order.

    Each job is still distributed across the cluster. Running several at once uses executors that
    a single job leaves idle between stages. After a failure, pending jobs are cancelled.
    Working tables created by the jobs have the same lifetime as the caller's.
    """
    n_threads = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    with ThreadPoolExecutor(n_threads) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the given jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
