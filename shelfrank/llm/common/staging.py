"""Keeping the disk use of a job with many steps to what its current step needs."""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.workspace import materialize, new_folder_path, scratch_space

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Within the block, a step's shuffle files go when the step is done. Its staged tables go when it ends."""
    before = {name: spark.conf.get(name) for name in _SETTINGS}
    for name, value in _SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with scratch_space(spark):
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def staged_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a DataFrame in a working space, and keep only its result, as a table in the shared folder."""

    @functools.wraps(job)
    def run(frame: DataFrame, *arguments, **options) -> DataFrame:
        path = new_folder_path(frame.sparkSession, job.__name__.strip("_"))
        with working_space(frame.sparkSession):
            return materialize(job(frame, *arguments, **options), path)

    return run
